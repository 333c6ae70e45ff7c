"""Polluter-pressure index of protected sites.

The overlay table holds one row per piece of a polluter's buffer zone
intersected with a national protected site. Each piece is weighted by the
polluter's size class, read from its buffer layer name (large 3, medium 2,
small and anything else 1); the weighted intersected area is summed per
site and divided by the site area. Overlapping buffers add up, so the index
can exceed 1.

The sum is a plain grouped aggregation with map-side partial aggregation,
so a site with very many buffer pieces never has to be held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoframe.functions.codes import pattern_weight
from ecoframe.functions.numbers import safe_ratio
from ecoframe.functions.text import norm
from ecoframe.operators.relational import top_k
from ecoframe.plans.impacts import code_list_df, coded_impacts_df, impact_inputs
from ecoframe.sources.tables import create_table, read_input

HABITAT_SITES = "EVL"
BIRD_AREAS = "PO"


def pressure_index(overlays: DataFrame, dataset: str) -> DataFrame:
    """``SITECODE, NAZEV, ROZL, VAHA_AREA, TLAK_INDEX`` per distinct
    (SITECODE, NAZEV, ROZL) of one overlay dataset.

    NULL intersected areas add nothing; a site whose areas are all NULL has
    a NULL weighted area. A zero or NULL site area gives a NULL index.
    """
    rows = overlays.filter(F.col("dataset") == F.lit(dataset))
    weighted = pattern_weight("layer") * F.col("AREA_IMPACT")
    agg = rows.groupBy("SITECODE", "NAZEV", "ROZL").agg(F.sum(weighted).alias("VAHA_AREA"))
    return agg.select(
        "SITECODE", "NAZEV", "ROZL", "VAHA_AREA", safe_ratio("VAHA_AREA", "ROZL").alias("TLAK_INDEX")
    )


def pressure_index_habitats(spark: SparkSession, root: str) -> DataFrame:
    """Pressure index of habitat sites; creates table TLAK_EVL (fails if it exists)."""
    df = pressure_index(read_input(spark, root, "site_overlays"), HABITAT_SITES)
    return create_table(df, "TLAK_EVL")


def pressure_index_birds(spark: SparkSession, root: str) -> DataFrame:
    """Pressure index of bird areas; creates table TLAK_PTACI_OBLASTI (fails if it exists)."""
    df = pressure_index(read_input(spark, root, "site_overlays"), BIRD_AREAS)
    return create_table(df, "TLAK_PTACI_OBLASTI")


def most_pressured_habitat_sites(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` habitat sites with the highest index, ranked 1..k."""
    idx = pressure_index(read_input(spark, root, "site_overlays"), HABITAT_SITES)
    idx = idx.filter(F.col("TLAK_INDEX").isNotNull())
    order = [F.col("TLAK_INDEX").desc(), F.col("SITECODE").asc(), F.col("NAZEV").asc()]
    return top_k(idx, order, k, "RANK").select("SITECODE", "NAZEV", "TLAK_INDEX", "RANK")


def overlay_unmatched_sites(spark: SparkSession, root: str) -> DataFrame:
    """Overlay (dataset, SITECODE) whose normalised code is not a register site code."""
    overlays = read_input(spark, root, "site_overlays")
    sites = read_input(spark, root, "natura_sites").select(norm("SITECODE").alias("__code"))
    per_site = overlays.groupBy("dataset", "SITECODE").agg(F.count(F.lit(1)).alias("N_ROWS"))
    return per_site.join(sites, norm(per_site["SITECODE"]) == sites["__code"], "left_anti")


def pressure_vs_reported_impacts(spark: SparkSession, root: str) -> DataFrame:
    """Each habitat site's index beside the distinct pressures reported for it.

    The clean impacts are reduced to one row per (site, code) before the join,
    so the join sees at most one row per code and site whatever the skew.
    """
    idx = pressure_index(read_input(spark, root, "site_overlays"), HABITAT_SITES)
    impacts, codes, _ = impact_inputs(spark, root)
    per_code = coded_impacts_df(impacts, code_list_df(codes), ["IMPACT_TYPE", "INTENSITY"]).groupBy("SITECODE", "IMPACTCODE").agg(
        F.max(F.coalesce(F.col("L1_CODE") == F.lit("H"), F.lit(False))).alias("h"),
        F.max((F.col("IMPACT_TYPE") == F.lit("N")) & (F.col("INTENSITY") == F.lit("HIGH"))).alias("nh"),
    )
    per_site = per_code.groupBy(F.col("SITECODE").alias("__site")).agg(
        F.count(F.lit(1)).alias("N_IMPACT_CODES"),
        F.count_if("h").alias("N_POLLUTION_CODES"),
        F.count_if("nh").alias("N_HIGH_NEGATIVE"),
    )
    j = idx.join(per_site, norm(idx["SITECODE"]) == per_site["__site"], "left")
    zero = F.lit(0).cast("long")
    return j.select(
        "SITECODE", "NAZEV", "TLAK_INDEX",
        F.coalesce("N_IMPACT_CODES", zero).alias("N_IMPACT_CODES"),
        F.coalesce("N_POLLUTION_CODES", zero).alias("N_POLLUTION_CODES"),
        F.coalesce("N_HIGH_NEGATIVE", zero).alias("N_HIGH_NEGATIVE"),
    )


# ---------------------------------------------------------------- reference SQL


OVERLAY_UNMATCHED_SITES_SQL = """
SELECT dataset, SITECODE, count(*) AS N_ROWS
FROM site_overlays o
WHERE NOT EXISTS (SELECT 1 FROM natura_sites s
                  WHERE upper(trim(s.SITECODE)) = upper(trim(o.SITECODE)))
GROUP BY dataset, SITECODE
"""
