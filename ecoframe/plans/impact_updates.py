"""Keep the stored clean impacts up to date with new deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoframe.operators.quality import changed_rows
from ecoframe.plans.impacts import code_list_df, impact_clean_df, impact_inputs
from ecoframe.sources.tables import replace_table, update_table

STORED_IMPACTS = "IMPACT_CURRENT"


def with_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """``stored`` after ``changes`` (:func:`changed_rows`): rows that changed get their new number, others stay."""
    row = F.struct(*stored.columns)
    changed = changes.select(row.alias("__changed"))
    kept = stored.join(changed, row.eqNullSafe(F.col("__changed")), "left_anti")
    new = changes.where("N_AFTER > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), "N_AFTER")))
    return kept.unionByName(new.select(*stored.columns))


def refresh_stored(table: str, fresh: DataFrame) -> DataFrame:
    """Bring stored ``table`` up to ``fresh`` and return what changed.

    Rows are compared by all their columns and by how often they occur. Only if
    something changed is a new version of the table written; earlier versions stay
    readable. The result has the columns of ``fresh``, ``N_BEFORE`` and ``N_AFTER``.
    """
    stored = fresh.sparkSession.table(table)
    changes = replace_table(changed_rows(stored, fresh), f"{table}_CHANGES")
    if not changes.isEmpty():
        update_table(with_changes(stored, changes), table)
    return changes


def refreshed_impacts(spark: SparkSession, root: str, delivery: DataFrame, table: str = STORED_IMPACTS) -> DataFrame:
    """Bring the clean impacts stored in ``table`` up to the next full ``delivery`` of reported impacts.

    Where the table does not exist yet, it is first made from the delivery in ``root``.
    """
    first, codes, sites = impact_inputs(spark, root)
    listed = code_list_df(codes)
    if not spark.catalog.tableExists(table):
        replace_table(impact_clean_df(first, listed, sites), table)
    return refresh_stored(table, impact_clean_df(delivery, listed, sites))
