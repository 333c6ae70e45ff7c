"""Delete passages that an earlier document already holds, by pairwise alignment of lines."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoframe.llm.common import documents, stored


def common_blocks(later: list[int], earlier: list[int], words: list[int] | None = None, min_words: int = 1) -> list[list[int]]:
    """Runs of line positions of ``later`` that repeat consecutive lines of ``earlier``.

    Each line ends the longest run that stands anywhere in ``earlier``, found
    with a suffix automaton in time linear in both texts, however often lines
    repeat. Runs below ``min_words`` are left out (a line counts as one word
    without ``words``), and those that overlap are joined.
    """
    # Per state: the length of its longest run, the state of the longest shorter ending, and the next states.
    length, shorter, after = [0], [-1], [{}]
    last = 0
    for line in earlier:
        new, state = len(after), last
        length.append(length[last] + 1)
        shorter.append(0)
        after.append({})
        while state >= 0 and line not in after[state]:
            after[state][line] = new
            state = shorter[state]
        if state >= 0:
            old = after[state][line]
            if length[old] > length[state] + 1:
                part = len(after)
                length.append(length[state] + 1)
                shorter.append(shorter[old])
                after.append(dict(after[old]))
                shorter[old] = part
                while state >= 0 and after[state].get(line) == old:
                    after[state][line] = part
                    state = shorter[state]
                old = part
            shorter[new] = old
        last = new

    total = [0, *accumulate(words or [1] * len(later))]
    blocks: list[list[int]] = []
    state = size = 0
    for end, line in enumerate(later, 1):
        while state and line not in after[state]:
            state = shorter[state]
            size = length[state]
        if line not in after[state]:
            continue
        state, size = after[state][line], size + 1
        start = end - size
        if total[end] - total[start] < min_words:
            continue
        if blocks and start < blocks[-1][1]:
            blocks[-1][1] = end
        else:
            blocks.append([start, end])
    return [list(range(*block)) for block in blocks]


def _aligned(min_words: int):
    def run(later: pd.Series, words: pd.Series, earlier: pd.Series) -> pd.Series:
        found = (common_blocks(a.tolist(), b.tolist(), w.tolist(), min_words) for a, w, b in zip(later, words, earlier))
        return pd.Series([[i for block in blocks for i in block] for blocks in found], dtype=object)

    return run


# Multiplies the hash of a run once per line; odd, so that it has an inverse.
_BASE = 0x9E3779B97F4A7C15


def run_hashes(lines: np.ndarray, words: np.ndarray, min_words: int) -> np.ndarray:
    """Hashes of the shortest runs of lines with ``min_words`` words, from each line down and up.

    Every line of a passage that long lies in a run that the passage holds
    whole: the one down from its first line, or the one up from the line itself.
    """
    total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    at, need = np.flatnonzero(words), max(1, min_words)
    start = np.concatenate([at, np.searchsorted(total, total[at + 1] - need, "right") - 1])
    end = np.concatenate([np.searchsorted(total, total[at] + need), at + 1])
    whole = (start >= 0) & (end < len(total))
    start, end = start[whole], end[whole]
    power, inverse = (np.cumprod(np.full(len(lines), x, np.uint64)) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines.astype(np.uint64) * power)])
    return np.unique(((before[end] - before[start]) * inverse[start]).astype(np.int64))


def _runs(min_words: int):
    def run(lines: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([run_hashes(x, w, min_words) for x, w in zip(lines, words)], dtype=object)

    return run


def without_repeated_passages(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Delete from each document the blocks of lines that an earlier one holds.

    Through every run of lines that reaches ``min_words`` (see
    :func:`run_hashes`), a document meets the earliest document (smallest id)
    with that run, so each repeated passage is met whole; a run found in many
    documents gives one pair per document. Each pair is aligned (see
    :func:`common_blocks`), and common blocks of ``min_words`` words or more
    go from the later document.

    Returns ``docs`` with the shorter text and ``n_lines_removed``. The first
    occurrence always stays, and so do repeats inside one document. A copy of
    an earlier document is left with blank text. Null texts and rows with a
    null id are unchanged. Lines are compared without white space at their ends.
    """
    key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))  # tells rows with the same id apart
    lines = F.transform(F.split(F.col(text_col), "\n"), lambda x: F.trim(F.regexp_replace(x, r"[\t\r]", " ")))
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.struct(F.col(id_col).alias("id"), key.alias("key")).alias("doc"),
        F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"),
        F.transform(lines, lambda x: F.when(x == "", 0).otherwise(F.size(F.split(x, " +")))).alias("words"),
    )
    runs = F.pandas_udf(_runs(min_words), "array<long>")
    rows = stored(rows.where("lines is not null").withColumn("runs", runs("lines", "words")), "lines")
    held = rows.select("doc", F.explode("runs").alias("run"))
    first = held.groupBy("run").agg(F.min("doc").alias("earlier"), F.max("doc").alias("last")).where("earlier < last").select("run", "earlier")
    pairs = held.join(first, "run").where("earlier < doc").select("doc", "earlier").distinct()
    one = rows.drop("runs").dropDuplicates(["doc"])
    old = one.select(F.col("doc").alias("earlier"), F.col("lines").alias("earlier_lines"))
    align = F.pandas_udf(_aligned(min_words), "array<int>")
    repeats = (
        pairs.join(old, "earlier")
        .join(one, "doc")
        .select("doc", align("lines", "words", "earlier_lines").alias("repeats"))
        .where(F.size("repeats") > 0)
        .groupBy("doc")
        .agg(F.array_distinct(F.flatten(F.collect_list("repeats"))).alias("__repeats"))
        .select(F.col("doc.id").alias("__id"), F.col("doc.key").alias("__key"), "__repeats")
    )
    text = F.col(text_col)
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(F.col("__repeats"), i))
    return (
        docs.join(repeats, (F.col(id_col) == F.col("__id")) & (key == F.col("__key")), "left")
        .withColumns({
            text_col: F.when(F.col("__repeats").isNull(), text).otherwise(F.array_join(kept, "\n")),
            "n_lines_removed": F.coalesce(F.size("__repeats"), F.lit(0)),
        })
        .drop("__id", "__key", "__repeats")
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages of 50 words or more that earlier ones hold."""
    return without_repeated_passages(documents(spark, root).select("doc_id", "text"))
