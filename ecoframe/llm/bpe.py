"""Byte-pair encoding of documents through tables of distinct words, and decoding."""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ecoframe.llm.common import documents, map_slices

#: Words of the texts that are put together at a time.
BLOCK_WORDS = 300_000
#: A task's table of distinct words starts afresh beyond this many.
TABLE_WORDS = 500_000

# Byte-level vocabularies always start a new word at a space before a printed character.
WORD_START = re.compile(r"(?= \S)")


def word_splitter(special: list[str]) -> Callable[[str], list[str]]:
    """Cut texts into words that can be encoded on their own.

    A word is a space and all up to the next such space. ``special`` tokens
    stand alone, because the tokenizer looks at the text on each side apart.
    """
    marks = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def split(text: str) -> list[str]:
        if marks is None or not marks.search(text):
            return WORD_START.split(text)
        return [w for part in marks.split(text) for w in ([part] if marks.fullmatch(part) else WORD_START.split(part))]

    return split


def pieces_of(tokenizer: str) -> dict[int, bytes]:
    """The bytes each id of a byte-level vocabulary stands for; ``tokenizer`` is its JSON."""
    # The alphabet prints bytes as themselves where they are visible, others from U+0100 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    content = json.loads(tokenizer)
    pieces = {i: bytes(byte[c] for c in piece) for piece, i in content["model"]["vocab"].items()}
    return pieces | {t["id"]: t["content"].encode() for t in content["added_tokens"]}


def _encoded(model: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in one array, and how many each word has."""
    ids, sizes = [np.empty(0, np.int32)], []
    for start in range(0, len(words), 10_000):
        found = [e.ids for e in model.encode_batch_fast(words[start : start + 10_000], add_special_tokens=False)]
        sizes += map(len, found)
        ids.append(np.fromiter(chain.from_iterable(found), np.int32))
    return np.concatenate(ids), np.array(sizes, np.int64)


def _by_word(tokenizer: str, special: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        model, split = Tokenizer.from_str(tokenizer), word_splitter(special)
        model.no_truncation()
        model.no_padding()
        known = pieces_of(tokenizer)
        pieces = [known.get(i, b"") for i in range(max(known, default=-1) + 1)]

        table: defaultdict[str, int] = defaultdict()
        table.default_factory = table.__len__  # a new word takes the next position
        no_words = np.empty(0, np.int32), np.empty(0, np.int64)
        word_ids, sizes = no_words

        def assembled(ids: list, positions: list[np.ndarray]) -> pd.DataFrame:
            nonlocal word_ids, sizes
            new_ids, new_sizes = _encoded(model, list(islice(table, len(sizes), None)))
            word_ids, sizes = np.concatenate([word_ids, new_ids]), np.concatenate([sizes, new_sizes])
            starts = np.cumsum(sizes) - sizes
            encoded, decoded = [], []
            for at in positions:
                n = sizes[at]
                first = np.repeat(starts[at] - (np.cumsum(n) - n), n)
                encoded.append(word_ids[first + np.arange(len(first))])
                decoded.append(b"".join(map(pieces.__getitem__, encoded[-1].tolist())).decode("utf-8", "replace"))
            if len(table) > TABLE_WORDS:
                table.clear()
                word_ids, sizes = no_words
            return pd.DataFrame({"id": pd.Series(ids, dtype=object), "ids": encoded, "decoded": decoded})

        ids, positions, count = [], [], 0
        for batch in batches:
            for i, text in zip(batch["id"], batch["text"]):
                words = split(text) if text else []
                ids.append(i)
                positions.append(np.fromiter(map(table.__getitem__, words), np.int64, len(words)))
                count += len(words)
                if count >= BLOCK_WORDS:
                    yield assembled(ids, positions)
                    ids, positions, count = [], [], 0
        if ids:
            yield assembled(ids, positions)

    return run


def tokenised(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, and the text that they decode to.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer. Texts are cut
    into words. Each task keeps a table of distinct words, every one of which
    is encoded once; each text takes its ids from there by the positions of
    its words. Ids are decoded through the table of the vocabulary's pieces.
    This needs no shuffle. Texts are put together in blocks of about
    ``BLOCK_WORDS`` words and the table is emptied beyond ``TABLE_WORDS``,
    which bounds what a task holds.

    Returns ``id_col``, ``ids`` (an int array, as encoding the whole text
    gives) and ``decoded``. A null or empty text has no ids and decodes to
    ''. Every row counts for itself: repeated and null ids are kept.
    """
    special = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    encoded = map_slices(rows, _by_word(tokenizer, special), f"id {id_type}, ids array<int>, decoded string")
    return encoded.withColumnRenamed("id", id_col)


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The JSON of tokenizer ``name`` in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and its decoded text."""
    return tokenised(docs, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents under the 50k byte-level vocabulary."""
    return token_digests(documents(spark, root), read_tokenizer())
