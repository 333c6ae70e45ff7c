"""Row-level updates, deletes, set differences and top-k."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def update_where(df: DataFrame, sets: Mapping[str, Column], cond: Column | None = None) -> DataFrame:
    """``UPDATE df SET c = v, ... [WHERE cond]`` as one projection.

    Every new value is computed from the old row, as in SQL. A NULL
    condition leaves the row unchanged.
    """
    if cond is None:
        return df.withColumns(dict(sets))
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in sets.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """``DELETE FROM df WHERE cond``; a NULL condition keeps the row."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def fill_together(df: DataFrame, cols: Sequence[str], values: Iterable[str], label: str) -> DataFrame:
    """If any of ``cols`` holds one of ``values``, set all of them to ``label``."""
    values = list(values)
    hit = None
    for c in cols:
        h = F.col(c).isin(values)
        hit = h if hit is None else (hit | h)
    return update_where(df, {c: F.lit(label) for c in cols}, hit)


def labelled_difference(
    a: DataFrame, b: DataFrame, key: str, labels: tuple[str, str], side_col: str = "SIDE"
) -> DataFrame:
    """Distinct ``key`` values found in exactly one of ``a`` and ``b``.

    Rows from ``a`` only get ``labels[0]``, rows from ``b`` only ``labels[1]``;
    NULL matches NULL, as in a set difference. One full outer join on the
    distinct keys does both directions.
    """
    da = a.select(F.col(key).alias("__ka")).distinct().withColumn("__a", F.lit(True))
    db = b.select(F.col(key).alias("__kb")).distinct().withColumn("__b", F.lit(True))
    j = da.join(db, da["__ka"].eqNullSafe(db["__kb"]), "full_outer")
    return j.filter(F.col("__a").isNull() | F.col("__b").isNull()).select(
        F.coalesce(F.col("__ka"), F.col("__kb")).alias(key),
        F.when(F.col("__b").isNull(), F.lit(labels[0])).otherwise(F.lit(labels[1])).alias(side_col),
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``order``, optionally numbered 1..k in ``rank_col``.

    Spark plans sort-plus-limit as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition, so no full sort happens. The rank is
    computed after the limit, over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int")).orderBy(rank_col)
