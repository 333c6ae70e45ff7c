"""Exploding packed lists, pivoting, row totals and list packing."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def zip_explode(df: DataFrame, cols: Sequence[str], sep: str, out: Sequence[str]) -> DataFrame:
    """Split each of ``cols`` on the literal ``sep`` and emit one row per shared
    position, up to the shortest list's length; each element is trimmed of
    spaces. ``''`` splits into one empty element; a NULL list gives no rows.

    Elements are paired by index with ``arrays_zip``, so a row with n
    elements yields n rows, never a cross product of exploded lists.
    """
    pattern = re.escape(sep)
    arrays = [F.split(F.col(c), pattern).alias(o) for c, o in zip(cols, out)]
    shortest = F.least(*[F.size(F.split(F.col(c), pattern)) for c in cols])
    zipped = F.slice(F.arrays_zip(*arrays), F.lit(1), shortest)
    exploded = df.withColumn("__elem", F.explode(zipped))
    return exploded.withColumns(
        {o: F.trim(F.col("__elem")[o]) for o in out}
    ).drop("__elem")


def pivot_fixed(
    df: DataFrame,
    keys: Sequence[str],
    on: str,
    value: str | Column,
    aliases: Mapping[str, str],
) -> DataFrame:
    """One row per ``keys`` with one column per listed value of ``on``.

    ``aliases`` maps the values of ``on`` to output column names, in output
    order. Each cell is the sum of ``value`` over the rows with that value;
    absent cells are NULL, unlisted values are ignored, and a key whose
    values are all unlisted is still kept. Written as one conditional
    aggregation, so it runs as a single hash aggregation with map-side
    partial sums and one shuffle on ``keys``.
    """
    v = F.col(value) if isinstance(value, str) else value
    cells = [F.sum(F.when(F.col(on) == F.lit(src), v)).alias(dst) for src, dst in aliases.items()]
    return df.groupBy(*keys).agg(*cells)


def row_total(cols: Sequence[str]) -> Column:
    """Left-to-right sum of ``cols`` with NULL counted as 0."""
    total = None
    for c in cols:
        term = F.coalesce(F.col(c), F.lit(0.0))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def join_packed(arr: Column, field: str, sep: str = "; ") -> Column:
    """Join one field of an array of structs into ``sep``-separated text."""
    return F.array_join(F.transform(arr, lambda x: x[field].cast("string")), sep)


def sum_field(arr: Column, field: str) -> Column:
    """Sum of one long field of an array of structs (0 for an empty array)."""
    return F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x[field], F.lit(0)).cast("long"))
