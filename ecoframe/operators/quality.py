"""Data-quality audits: missing-value profiles, key checks, duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoframe.functions.text import is_empty_text


def profile_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: NULL, empty (``''`` or only spaces) and filled counts.

    All counts come from a single aggregation pass over ``df``; the result
    is then unpivoted into ``COLUMN_NAME, N_NULL, N_EMPTY, N_FILLED``.
    """
    cols = list(cols or df.columns)
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"n{i}"),
            F.count_if(is_empty_text(v)).alias(f"e{i}"),
            F.count_if(v.isNotNull() & ~is_empty_text(v)).alias(f"f{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("COLUMN_NAME"),
                F.col(f"n{i}").alias("N_NULL"),
                F.col(f"e{i}").alias("N_EMPTY"),
                F.col(f"f{i}").alias("N_FILLED"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(rows))


def key_problems(df: DataFrame, key: str) -> DataFrame:
    """Primary-key audit on the raw ``key`` value: one row per group that is
    blank (NULL, ``''`` or only spaces) or occurs on more than one row.

    Output ``<key>, N_ROWS, PROBLEM`` with PROBLEM ``BLANK`` or ``DUPLICATE``.
    """
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias("N_ROWS"))
    blank = F.coalesce(F.trim(F.col(key)) == F.lit(""), F.lit(True))
    return g.filter(blank | (F.col("N_ROWS") > 1)).select(
        key, "N_ROWS", F.when(blank, F.lit("BLANK")).otherwise(F.lit("DUPLICATE")).alias("PROBLEM")
    )


def repeated_groups(df: DataFrame, keys: Sequence[str], count_col: str = "N_ROWS") -> DataFrame:
    """Groups of ``keys`` with more than one row, with their row count."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .filter(F.col(count_col) > 1)
    )


def rows_of_repeated_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row of ``df`` whose ``keys`` occur on more than one row.

    Keys are counted with a map-side partial aggregation first; the rows are
    then kept by a semi join on the repeated keys (NULL matching NULL). A hot
    key never has to fit in one task: the semi join streams its rows, and
    adaptive execution splits a skewed partition.
    """
    return rows_of_groups(df, repeated_groups(df, keys), keys)


def rows_of_groups(df: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row of ``df`` whose ``keys`` are in ``groups`` (NULL matching NULL)."""
    reps = groups.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)])
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"__k{i}"))
        cond = c if cond is None else cond & c
    return df.join(reps, cond, "left_semi")


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that two tables with the same columns hold a different number of times.

    ``N_BEFORE`` and ``N_AFTER`` are these numbers, 0 where a row is absent. NULL
    equals NULL. Repeats are counted in the map tasks, so a row with very many
    copies travels once per task. No rows mean that the tables are equal.
    """
    sides = before.select("*", F.lit(1).alias("__b"), F.lit(0).alias("__a")).unionByName(after.select("*", F.lit(0).alias("__b"), F.lit(1).alias("__a")))
    counts = sides.groupBy(*before.columns).agg(F.sum("__b").alias("N_BEFORE"), F.sum("__a").alias("N_AFTER"))
    return counts.where("N_BEFORE <> N_AFTER")
