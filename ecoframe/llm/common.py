"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ecoframe.sources.tables import read_input, work_dir

# Spark's setting to delete the shuffle files of a query when it ends, not when the driver next collects garbage.
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Long texts fill a batch by their bytes long before they do by their number; each task holds a few batches, in the JVM and in Python.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_WHILE_STORING = {_REMOVE_SHUFFLES: "true", _BATCH_BYTES: "1m"}


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of folder ``root``."""
    return read_input(spark, root, "documents")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder on the cluster's shared storage and read it back.

    Later plans start from the files, so they neither recompute ``df`` nor
    depend on the executors that made it. Its shuffle files are no longer
    needed then, and are removed at once. Python functions in ``df`` get their
    rows in batches of about a megabyte.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    before = {name: spark.conf.get(name, None) for name in _WHILE_STORING}
    for name, value in _WHILE_STORING.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def with_row_numbers(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a number of its own for each row in column ``name``.

    It tells rows apart whose ids are repeated or null. ``df`` must give the same
    rows in the same order each time it is read, as stored tables do.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def map_slices(df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str, rows: int = 500) -> DataFrame:
    """``df.mapInPandas(function, schema)`` with small data frames.

    Whole Arrow batches of long texts would take several times their size as
    Python objects; only ``rows`` of them are unpacked at a time.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (b.slice(at, rows).to_pandas(integer_object_nulls=True) for b in batches for at in range(0, b.num_rows, rows))
        for out in function(slices):
            yield from pa.Table.from_pandas(out, schema=arrow, preserve_index=False).to_batches()

    return df.mapInArrow(run, schema)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def numbered(df: DataFrame, group: str, order: list[str], position: str, buckets: int = 4096) -> DataFrame:
    """Number the rows of each ``group`` value from 0 without gaps, in column ``position``.

    Rows are spread over ``buckets`` by a hash of ``order`` and numbered inside
    their bucket; a bucket starts where the ones before it end. No task holds a
    whole group, and the table of bucket sizes has at most ``buckets`` rows per
    group. ``df`` must give the same rows each time it is read.
    """
    rows = df.withColumn("__bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    sizes = rows.groupBy(F.col(group).alias("__group"), F.col("__bucket").alias("__b")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("__group").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__group", "__b", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    inside = Window.partitionBy(group, "__bucket").orderBy(*order)
    return (
        rows.withColumn("__row", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts), F.col(group).eqNullSafe(F.col("__group")) & (F.col("__bucket") == F.col("__b")))
        .withColumn(position, F.col("__start") + F.col("__row"))
        .drop("__bucket", "__row", "__group", "__b", "__start")
    )
