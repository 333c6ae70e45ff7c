"""CSV sources and sinks for exchanging tables with desktop tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_text_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a UTF-8 CSV with a header as text; an empty field is ``''``, not NULL."""
    df = spark.read.schema(schema).csv(
        path, header=True, escape='"', multiLine=True, encoding="UTF-8"
    )
    return df.fillna("")


def read_typed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header, inferring column types (for small side files)."""
    return spark.read.csv(path, header=True, inferSchema=True, escape='"')


def write_csv(df: DataFrame, path: str, columns: list[str], order_by: list | None = None) -> None:
    """Write ``df`` as CSV with a header and a fixed column order into a new folder ``path``.

    NULL is written as an empty field and values are not trimmed. With
    ``order_by`` the rows are range-partitioned on those keys, so the part
    files read in name order give the rows in that order without funnelling
    the data through one task.
    """
    out = df.select(*columns)
    if order_by:
        out = out.orderBy(*order_by)
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
