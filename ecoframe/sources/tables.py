"""Reading inputs and writing result tables.

Inputs are Parquet tables named ``<root>/<name>.parquet``; they are read
with the explicit schemas of :mod:`ecoframe.sources.schemas`, so only the
columns a plan uses are scanned and filters reach the Parquet reader.

Result tables are written as tables of the session catalog, with their
files in the cluster's shared folder: ``spark.ecoframe.tableRoot`` when set,
else the checkpoint folder (``spark.checkpoint.dir``), else the warehouse.
Each run writes under its own subfolder (keyed by the Spark application
id) and every version of a table a folder of its own, so no written data is
ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ecoframe.sources.schemas import SCHEMAS

TABLE_ROOT_CONF = "spark.ecoframe.tableRoot"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from folder ``root`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def _run_root(spark: SparkSession) -> str:
    root = spark.conf.get(TABLE_ROOT_CONF, None) or _checkpoint_dir(spark)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/ecoframe-{spark.sparkContext.applicationId}"


def table_location(spark: SparkSession, name: str) -> str:
    """Folder that holds the data of result table ``name`` in this run."""
    return f"{_run_root(spark)}/{name}"


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Create or replace table ``name`` with ``df`` and return the stored table.

    Every version has a fresh folder, so results that were read from an
    earlier one stay readable; clear old folders when the run has ended.
    Reading the stored table back cuts the lineage: later plans start from
    the written files instead of recomputing ``df``.
    """
    spark = df.sparkSession
    (
        df.write.mode("overwrite")
        .format("parquet")
        .option("path", f"{table_location(spark, name)}-{uuid.uuid4().hex}")
        .saveAsTable(name)
    )
    return spark.table(name)


def update_table(df: DataFrame, name: str) -> DataFrame:
    """Replace table ``name`` by ``df``, which may itself read that table.

    The new version is written whole before the name moves on to it, so a job
    that fails half-way leaves the table as it was.
    """
    spark = df.sparkSession
    location = f"{table_location(spark, name)}-{uuid.uuid4().hex}"
    df.write.parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")  # the files of the version before stay
    return spark.catalog.createTable(name, path=location, source="parquet", schema=df.schema)


def create_table(df: DataFrame, name: str) -> DataFrame:
    """Create table ``name`` from ``df``; fail if the table already exists."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        raise FileExistsError(f"table {name} already exists")
    # A fresh folder per creation: files of a dropped table are never reused.
    location = f"{table_location(spark, name)}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").format("parquet").option("path", location).saveAsTable(name)
    return spark.table(name)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for ``purpose`` under the cluster's checkpoint folder.

    The checkpoint folder is the one named by ``spark.checkpoint.dir`` (shared
    storage on a cluster). Where the session has none, one is set under the
    warehouse folder.
    """
    sc = spark.sparkContext
    base = _checkpoint_dir(spark)
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(f"{warehouse.rstrip('/')}/_checkpoints")
        base = sc.getCheckpointDir()
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
