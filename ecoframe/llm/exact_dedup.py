"""Exact deduplication by content hash with a byte comparison inside each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoframe.llm.common import ascii_lower, documents


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """Which row of each group of equal texts stays.

    Rows are grouped by a 128-bit hash of the normalised text and, inside one
    hash, by the text itself, so texts that merely collide stay apart. Copies
    are merged before the shuffle: each task sends one row per distinct text,
    however many copies it read. The groups then go back to the rows as slim
    records without text.

    Returns one row per input row: the id, ``keep_id`` (the smallest or, with
    ``keep="largest"``, the largest id of the group), ``group_size``, ``kept``
    and ``text_sha256`` of the normalised text. A null text counts as empty.
    Rows that repeat the kept id and text are all marked kept. A null id never
    wins over another id; a group with null ids only keeps them all.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    text = normalise(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.col(id_col).alias("__id"), text.alias("__text"))
    rows = rows.withColumn("__hash", content_hash("__text"))
    winner = (F.min if keep == "smallest" else F.max)("__id")
    groups = (
        rows.groupBy("__hash", "__text")
        .agg(winner.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("__hash", F.sha2("__text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    slim = rows.select("__id", "__hash", F.sha2("__text", 256).alias("text_sha256"))
    return slim.join(groups, ["__hash", "text_sha256"]).select(
        F.col("__id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("__id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal documents, of which the latest (largest id) stays."""
    return exact_duplicates(documents(spark, root), keep="largest")
