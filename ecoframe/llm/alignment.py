"""Which tokens of two tokenizers cover the same text."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ecoframe.llm.bpe import pieces_of, read_tokenizer
from ecoframe.llm.common import documents, stored

#: Characters of the texts that are aligned at a time.
BLOCK_CHARS = 4_000_000
#: A task's table of distinct words starts afresh beyond this many.
TABLE_WORDS = 500_000

# Between two printed characters, a single space starts a new word for both kinds of tokenizer.
WORD_START = re.compile(r"(?<=\S)(?= \S)")

# One row per text, and one per block of texts with the pairs of ids in it and the number of texts that have each.
ALIGNED = "block string, id {id}, n_a long, n_b long, n_groups long, n_links long, groups string, at array<int>, times array<int>, pairs array<long>, docs array<int>"


def common_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Which of the rising end offsets ``a`` also occur in ``b``, and the reverse. The last ones must be equal.

    Most tokens have a counterpart with the same end, a constant number of places
    further on. Stretches of such pairs are compared as slices of doubling length
    and jumped over. Where a slice differs it is halved down to the first token
    without a counterpart; from there both sides advance one by one to the next
    common end, which gives the new number of places.
    """
    in_a, in_b = bytearray(b"\1") * len(a), bytearray(b"\1") * len(b)
    i = shift = 0
    n = len(a)
    while i < n:
        width = 1
        while width and i < n:
            if a[i : i + width] == b[i + shift : i + shift + width]:
                i += width
                width *= 2
            else:
                width //= 2
        if i >= n:
            break
        j = i + shift
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                in_a[i] = 0
                i += 1
                x = a[i]
            else:
                in_b[j] = 0
                j += 1
                y = b[j]
        i += 1
        shift = j + 1 - i
    return np.frombuffer(in_a, bool), np.frombuffer(in_b, bool)


class _Words:
    """Ids and byte lengths of distinct words under one tokenizer, one after another in flat arrays."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], pieces: list[bytes]):
        self.encode, self.pieces, self.lengths = encode, pieces, np.array([len(p) for p in pieces], np.int64)
        self.clear()

    def clear(self) -> None:
        self.ids, self.sizes, self.whole = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    def add(self, words: list[str]) -> None:
        found = self.encode(words)
        same = [b"".join(map(self.pieces.__getitem__, ids)) == w.encode() for ids, w in zip(found, words)]
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int64)])
        self.sizes = np.concatenate([self.sizes, np.array([len(ids) for ids in found], np.int64)])
        self.whole = np.concatenate([self.whole, np.array(same, bool)])

    def of(self, at: np.ndarray) -> np.ndarray:
        """Ids of the words at these positions, in one array."""
        n = self.sizes[at]
        starts = np.cumsum(self.sizes) - self.sizes
        first = np.repeat(starts[at] - (np.cumsum(n) - n), n)
        return self.ids[first + np.arange(len(first))]


def _tokenizers(tokenizer: str, model: bytes) -> tuple[_Words, _Words]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
    a, b = Tokenizer.from_str(tokenizer), SentencePieceProcessor(model_proto=model)
    a.no_truncation()
    a.no_padding()
    a.encode_special_tokens = True  # their strings in a text are ordinary text
    known = pieces_of(tokenizer)
    printed = [b.id_to_piece(i).replace("\u2581", " ") for i in range(b.get_piece_size())]
    if any(WORD_START.search(p + "x") for p in printed):
        raise ValueError("the piece model has pieces that go on across a space")
    pieces = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.encode() for i, p in enumerate(printed)]
    return (
        _Words(lambda words: [e.ids for e in a.encode_batch_fast(words, add_special_tokens=False)], [known.get(i, b"") for i in range(max(known) + 1)]),
        _Words(lambda words: b.encode([w[1:] for w in words], num_threads=1), pieces),  # the model adds the first space
    )


def _numbers(count: int, end: str) -> np.ndarray:
    return np.array([f"{i}{end}" for i in range(count)], object)


def _aligned(tokenizer: str, model: bytes, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _tokenizers(tokenizer, model)
        table: defaultdict[str, int] = defaultdict()
        table.default_factory = table.__len__  # a new word takes the next position
        ends = {"a": [_numbers(len(a.pieces), e) for e in ",|"], "b": [_numbers(len(b.pieces), e) for e in ",;"]}

        def block(ids: list[pa.Array], texts: list[np.ndarray]) -> pa.Table:
            new = list(islice(table, len(a.sizes), None))
            a.add(new)
            b.add(new)
            at = np.concatenate([np.empty(0, np.int64), *texts])
            words = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
            # A text that one of the tokenizers alters has no tokens.
            altered = np.zeros(len(texts), bool)
            altered[words[~(a.whole[at] & b.whole[at])]] = True
            at, words = at[~altered[words]], words[~altered[words]]
            ia, ib = a.of(at), b.of(at)
            da, db = np.repeat(words, a.sizes[at]), np.repeat(words, b.sizes[at])
            ea, eb = np.cumsum(a.lengths[ia]), np.cumsum(b.lengths[ib])
            in_a, in_b = common_ends(ea.tolist(), eb.tolist())

            # Each stretch between two neighbouring ends, of whichever side, links the two tokens around it.
            only_a, only_b = ~in_a, ~in_b
            left = np.concatenate([ia[in_a], ia[only_a], ia[np.searchsorted(ea, eb[only_b])]])
            right = np.concatenate([ib[in_b], ib[np.searchsorted(eb, ea[only_a])], ib[only_b]])
            holder = np.concatenate([da[in_a], da[only_a], db[only_b]])
            codes, pairs = pd.factorize(left * len(b.pieces) + right)
            held, times = np.unique(holder * max(1, len(pairs)) + codes, return_counts=True)
            in_text, code = np.divmod(held, max(1, len(pairs)))

            # Written out, the tokens of a group follow each other, those of the first tokenizer in front.
            ga, gb = np.flatnonzero(in_a), np.flatnonzero(in_b)
            before_a, before_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
            written = np.empty(len(ia) + len(ib), object)
            written[np.arange(len(ia)) + np.append(0, gb + 1)[before_a]] = np.where(in_a, ends["a"][1][ia], ends["a"][0][ia])
            written[np.arange(len(ib)) + np.append(ga + 1, 0)[before_b]] = np.where(in_b, ends["b"][1][ib], ends["b"][0][ib])

            def each(owners: np.ndarray) -> np.ndarray:
                return np.bincount(owners, minlength=len(texts))

            n_a, n_b, n_pairs = each(da), each(db), each(in_text)
            stops, pair_stops = np.cumsum(n_a + n_b).tolist(), np.append(0, np.cumsum(n_pairs)).astype(np.int32)
            groups = ["".join(written[i:j].tolist())[:-1] for i, j in zip([0, *stops], stops)]
            name, one = os.urandom(16).hex(), len(texts)
            lists = [pa.ListArray.from_arrays(pair_stops, pa.array(v.astype(np.int32))) for v in (code, times)]
            found = [
                pa.array([name] * one), pa.chunked_array(ids).combine_chunks(), pa.array(n_a), pa.array(n_b), pa.array(each(da[in_a])), pa.array(each(holder)), pa.array(groups, pa.string()),
                *lists, pa.nulls(one, schema.field("pairs").type), pa.nulls(one, schema.field("docs").type),
            ]
            summary = {"block": [name], "pairs": [pairs], "docs": [np.bincount(code, minlength=len(pairs)).astype(np.int32)]}
            last = [pa.array(summary[f.name], f.type) if f.name in summary else pa.nulls(1, f.type) for f in schema]
            if len(table) > TABLE_WORDS:
                for side in (table, a, b):
                    side.clear()
            columns = [pa.chunked_array([x.cast(f.type), y]) for x, y, f in zip(found, last, schema)]
            return pa.Table.from_arrays(columns, schema=schema)

        ids, texts, chars = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                start = 0
                for row, text in enumerate(part.column("text").to_pylist()):
                    words = WORD_START.split(" " + text) if text else []
                    texts.append(np.fromiter(map(table.__getitem__, words), np.int64, len(words)))
                    chars += len(text or "")
                    if chars >= BLOCK_CHARS:
                        ids.append(part.column("id").slice(start, row + 1 - start))
                        yield from block(ids, texts).to_batches()
                        ids, texts, chars, start = [], [], 0, row + 1
                if start < part.num_rows:
                    ids.append(part.column("id").slice(start))
        if texts:
            yield from block(ids, texts).to_batches()

    return run


def aligned_tokens(docs: DataFrame, tokenizer: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of two tokenizers that cover the same part of each text.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer (A) and ``model`` the
    content of a piece model with byte fallback (B). A encodes the text with a space
    in front, as B adds one itself. Both cut at the byte offsets where a token of
    each ends; the tokens between two such offsets are a group. Words are encoded
    once per task, and texts are aligned in blocks of about ``BLOCK_CHARS``
    characters, which bounds what a task holds.

    Returns a row per text: ``id``, the numbers of tokens, groups and links (pairs
    of an A and a B token that share a byte), and ``groups``, written as
    ``a1,a2|b1;a3|b2,b3`` with the ids in order. Texts that are null or empty, or
    whose tokens don't spell the text (B reads the sign U+2581 as a space), have no
    tokens. The remaining columns and one more row per block hold the linked pairs of
    ids for :func:`with_pair_counts`.
    """
    schema = ALIGNED.format(id=docs.schema[id_col].dataType.simpleString())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_aligned(tokenizer, model, to_arrow_schema(StructType.fromDDL(schema))), schema)


def with_pair_counts(aligned: DataFrame, vocabulary: int) -> DataFrame:
    """Add what all texts together say about the links of each.

    A pair of ids counts the texts in which it is linked. ``n_best`` is the number of
    a text's links whose pair has the highest count of its A id, ties included, and
    ``count_sum`` the sum of the counts over its links. ``aligned`` comes from
    :func:`aligned_tokens`, and ``vocabulary`` is the size of B's.

    Blocks are counted inside their task, so the pairs are shuffled once per block
    and not once per text. The counts return to the blocks, where each text looks up
    its own; a task holds one block.
    """
    aligned = stored(aligned, "alignment")
    blocks = aligned.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("code", "x"))
    blocks = blocks.select("block", "code", F.col("x.pairs").alias("pair"), F.col("x.docs").alias("docs"))
    totals = blocks.groupBy("pair").agg(F.sum("docs").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.floor(F.col("pair") / vocabulary)))
    counts = blocks.select("block", "code", "pair").join(totals.withColumn("best", F.col("count") == highest), "pair").drop("pair")
    kept = [c for c in aligned.columns if c not in ("block", "at", "times", "pairs", "docs")]
    schema = StructType([aligned.schema[c] for c in kept]).add("n_best", "long").add("count_sum", "long")

    def look_up(texts: pa.Table, found: pa.Table) -> pa.Table:
        code = found["code"].to_numpy()
        at, times = (texts[c].combine_chunks() for c in ("at", "times"))
        held = np.repeat(np.arange(len(texts)), pc.list_value_length(at).to_numpy())
        for name, values in (("n_best", found["best"].cast(pa.int64())), ("count_sum", found["count"])):
            table = np.zeros(len(found), np.int64)
            table[code] = values.to_numpy()
            sums = np.zeros(len(texts), np.int64)
            np.add.at(sums, held, table[at.flatten().to_numpy()] * times.flatten().to_numpy())
            texts = texts.append_column(name, pa.array(sums))
        return texts.select([*kept, "n_best", "count_sum"])

    texts = aligned.where("pairs is null").select("block", *kept, "at", "times")
    return texts.groupBy("block").cogroup(counts.withColumnRenamed("block", "of").groupBy("of")).applyInArrow(look_up, schema)


def read_piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The content of piece model ``name`` in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def alignment_digests(docs: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """Counts of tokens, groups and links of each document, with a digest of its groups."""
    aligned = aligned_tokens(docs, tokenizer, model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = with_pair_counts(aligned.withColumn("groups", digest), SentencePieceProcessor(model_proto=model).get_piece_size())
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents under the 50k byte-level and the 32k piece vocabulary."""
    return alignment_digests(documents(spark, root), read_tokenizer(), read_piece_model())
