"""Species extraction from detail pages as a crawler lands them.

The crawler drops Parquet files of fetched pages (``id, fetched_at, html``)
into a landing folder. A Structured Streaming query parses each new page
once and appends one row per page version (id, fetch time, species array)
to a Parquet table through the file sink, whose commit log together with
the query checkpoint makes every micro-batch land exactly once: after a stop
or a lost executor the query resumes from the last committed batch.

The current species table is read from that version table: for each id the
version with the greatest ``fetched_at`` counts, however late or out of
order it arrived. No watermark is set, so no page is ever dropped; a failed
(NULL) fetch that is the latest version gives the id no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ecoframe.plans.taxa import DETAIL_COLUMNS, page_taxa
from ecoframe.sources.schemas import TREE_DETAIL_PAGES
from ecoframe.sources.tables import replace_table, work_dir

VERSIONS = "id string, fetched_at timestamp, taxa array<struct<POS: int, taxon_cz: string, taxon_lat: string, taxon_cnt: bigint>>"


def start_taxa_stream(
    spark: SparkSession,
    landing: str,
    versions: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``landing`` into the version table at ``versions``.

    With ``available_now`` the query processes everything that has landed,
    in batches of at most ``max_files_per_trigger`` files, and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    reader = spark.readStream.schema(TREE_DETAIL_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    pages = reader.parquet(landing)
    writer = (
        page_taxa(pages)
        .writeStream.format("parquet")
        .option("path", versions)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_taxa(spark: SparkSession, versions: str) -> DataFrame:
    """Species rows of the latest stored version of every page id."""
    stored = spark.read.schema(VERSIONS).parquet(versions)
    latest = stored.groupBy("id").agg(
        F.max_by(F.struct(F.col("taxa")), F.col("fetched_at")).alias("__t")
    )
    return latest.select("id", F.inline(F.coalesce(F.col("__t.taxa"), F.array()))).select(*DETAIL_COLUMNS)


def run_taxa_stream(
    spark: SparkSession,
    landing: str,
    versions: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process all landed pages (resuming from ``checkpoint``) and return the
    current species table."""
    query = start_taxa_stream(spark, landing, versions, checkpoint, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_taxa(spark, versions)


def materialize_current_taxa(spark: SparkSession, versions: str, name: str = "TAXA_CURRENT") -> DataFrame:
    """Write the current species table as table ``name`` (replaced whole).

    Meant to run periodically beside the stream, so batch jobs read one row
    per species of the latest page instead of regrouping the whole version
    history.
    """
    return replace_table(current_taxa(spark, versions), name)


def taxa_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored detail pages of ``root``; writes table TAXA_CURRENT.

    The pages are read where they are, as one file or a folder of files.
    """
    base = work_dir(spark, "taxa_stream")
    query = start_taxa_stream(spark, f"{root.rstrip('/')}/tree_detail_pages.parquet*", f"{base}/versions", f"{base}/checkpoint")
    query.awaitTermination()
    return materialize_current_taxa(spark, f"{base}/versions")
