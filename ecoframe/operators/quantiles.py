"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _middle(counts: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """The rows of ``counts`` (``n`` values each, in the order of ``by``) that hold one of the two middle values."""
    order = Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, 0)
    rows = counts.withColumn("upto", F.col("before") + F.sum("n").over(order))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    first = F.col("upto") - F.col("n")
    return rows.withColumns({
        "halves": F.when((first < low) & (low <= F.col("upto")), 1).otherwise(0) + F.when((first < high) & (high <= F.col("upto")), 1).otherwise(0),
        "before": first,
    }).where("halves > 0")


def group_medians(df: DataFrame, keys: Sequence[str], value: str, bucket: Column, name: str) -> DataFrame:
    """Median of ``value`` per ``keys`` in column ``name``; of an even number, the mean of the middle two.

    ``bucket`` is a whole number that never falls while ``value`` rises. Values are
    counted per bucket, the middle bucket is looked up, and only its distinct values
    are counted one by one, so no task needs all values of a group. NULL values
    don't count; keys must not be NULL.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("value"), bucket.alias("bucket"))
    counts = rows.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("n"))
    sized = counts.withColumns({"total": F.sum("n").over(Window.partitionBy(*keys)), "before": F.lit(0).cast("long")})
    middle = _middle(sized, keys, "bucket").select(*keys, "bucket", "total", "before")
    values = rows.groupBy(*keys, "bucket", "value").agg(F.count(F.lit(1)).alias("n")).join(middle, [*keys, "bucket"])
    ranked = _middle(values, [*keys, "bucket"], "value")
    return ranked.groupBy(*keys).agg((F.sum(F.col("value") * F.col("halves")) / 2).alias(name))
