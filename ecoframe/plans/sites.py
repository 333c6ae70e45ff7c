"""Protected sites enriched with their country's total and land area.

The area statistics export has one row per country, land-use class and
year. Two lookups are cut from it (total area including inland water, and
land area) and joined to the site register on the upper-cased country code.
Both lookups are small, bounded by the number of countries and years, and
are broadcast after a row-count check, so the site register is never
shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoframe.functions.numbers import plain_number
from ecoframe.functions.text import recode, split_part
from ecoframe.operators.quality import key_problems
from ecoframe.sources.tables import read_input, replace_table

TOTAL_AREA = "TOTAL:Total area"
LAND_AREA = "L0008:Land area - total"

# The export writes Greece as EL; the site register uses GR.
COUNTRY_RECODE = {"EL": "GR"}

# Czech national parks and one landscape area, by their register names.
NATIONAL_PARK_NAMES = ("ŠUMAVA", "KRKONOŠE", "ČESKÉ ŠVÝCARSKO", "PODYJÍ", "LABSKÉ PÍSKOVCE")

SITES_CLEAN_COLUMNS = [
    "COUNTRY_CODE_INC", "COUNTRY_NAME", "COUNTRY_AREA_INC_FRESH_KM2",
    "COUNTRY_AREA_EXC_FRESH_KM2", "SITE_CODE", "SITE_NAME", "SITE_TYPE",
    "SITE_AREA_HA", "SITE_LENGTH_KM", "SITE_MARINE_PER", "SITE_LATITUDE",
    "SITE_LONGITUDE", "SITE_MARINE_PER_0",
]


def country_areas(areas: DataFrame, landuse: str, code_col: str, area_col: str, keep_period: bool = False) -> DataFrame:
    """Rows of one land-use class with country code, name and area.

    ``geo`` reads ``code:name``; code and name are upper-cased and ``EL``
    becomes ``GR`` in ``code_col``. Repeated countries and all years stay.
    """
    rows = areas.filter(F.col("landuse") == F.lit(landuse))
    code = F.upper(split_part("geo", ":", 1))
    cols = [
        code.alias("ZEME_ZKRATKA_PRAC"),
        F.upper(split_part("geo", ":", 2)).alias("COUNTRY_NAME"),
        recode(code, COUNTRY_RECODE).alias(code_col),
        F.col("OBS_VALUE").cast("double").alias(area_col),
    ]
    if keep_period:
        cols.append(F.col("TIME_PERIOD"))
    return rows.select(*cols)


def country_areas_total_df(areas: DataFrame, keep_period: bool = False) -> DataFrame:
    """Country total areas including inland water (optionally with the year)."""
    return country_areas(areas, TOTAL_AREA, "COUNTRY_CODE_INC", "COUNTRY_AREA_INC_FRESH_KM2", keep_period)


def country_areas_land_df(areas: DataFrame) -> DataFrame:
    """Country land areas without inland water."""
    return country_areas(areas, LAND_AREA, "COUNTRY_CODE_EXC", "COUNTRY_AREA_EXC_FRESH_KM2")


def sites_clean_df(sites: DataFrame, areas: DataFrame) -> DataFrame:
    """Each site row with the country's total-area and land-area rows.

    Both are left joins on ``upper(COUNTRY_CODE)``: a country listed for two
    years on both sides gives four rows per site, and a site of an unlisted
    country is kept once with NULL country columns.
    """
    return _sites_clean_from(sites, country_areas_total_df(areas), country_areas_land_df(areas))


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, root, "natura_sites"), read_input(spark, root, "country_areas")


# ---------------------------------------------------------------- jobs


def country_areas_total(spark: SparkSession, root: str) -> DataFrame:
    """Country code, name and total area (with inland water); table COUNTRY_AREA_INC_FRESH."""
    df = country_areas_total_df(read_input(spark, root, "country_areas"))
    return replace_table(df, "COUNTRY_AREA_INC_FRESH")


def country_areas_land(spark: SparkSession, root: str) -> DataFrame:
    """Country code, name and land area (without inland water); table COUNTRY_AREA_EXC_FRESH."""
    df = country_areas_land_df(read_input(spark, root, "country_areas"))
    return replace_table(df, "COUNTRY_AREA_EXC_FRESH")


def sites_clean(spark: SparkSession, root: str) -> DataFrame:
    """Analysis-ready site table; builds both area tables and writes NATURA2000SITES_CLEAN."""
    sites, _ = _inputs(spark, root)
    total = country_areas_total(spark, root)
    land = country_areas_land(spark, root)
    df = _sites_clean_from(sites, total, land)
    return replace_table(df, "NATURA2000SITES_CLEAN")


def _sites_clean_from(sites: DataFrame, total: DataFrame, land: DataFrame) -> DataFrame:
    total = total.drop("ZEME_ZKRATKA_PRAC")
    land = land.select("COUNTRY_CODE_EXC", "COUNTRY_AREA_EXC_FRESH_KM2")
    s = sites.withColumn("__cc", F.upper(F.col("COUNTRY_CODE")))
    j = s.join(total, s["__cc"] == total["COUNTRY_CODE_INC"], "left").join(
        land, s["__cc"] == land["COUNTRY_CODE_EXC"], "left"
    )
    marine = F.col("MARINE_AREA_PERCENTAGE")
    return j.select(
        "COUNTRY_CODE_INC", "COUNTRY_NAME", "COUNTRY_AREA_INC_FRESH_KM2", "COUNTRY_AREA_EXC_FRESH_KM2",
        F.upper("SITECODE").alias("SITE_CODE"),
        F.upper("SITENAME").alias("SITE_NAME"),
        F.upper("SITETYPE").alias("SITE_TYPE"),
        F.col("AREAHA").alias("SITE_AREA_HA"),
        F.col("LENGTHKM").alias("SITE_LENGTH_KM"),
        marine.alias("SITE_MARINE_PER"),
        F.col("LATITUDE").alias("SITE_LATITUDE"),
        F.col("LONGITUDE").alias("SITE_LONGITUDE"),
        F.when(marine == F.lit(""), F.lit("0")).otherwise(marine).alias("SITE_MARINE_PER_0"),
    )


def czech_sites(spark: SparkSession, root: str) -> DataFrame:
    """All Czech sites of the clean site table, ordered by name (NULL last)."""
    df = sites_clean_df(*_inputs(spark, root))
    return df.filter(F.col("COUNTRY_CODE_INC") == F.lit("CZ")).orderBy(F.col("SITE_NAME").asc_nulls_last())


def national_park_sites(spark: SparkSession, root: str, names: tuple[str, ...] = NATIONAL_PARK_NAMES) -> DataFrame:
    """Sites whose clean name is exactly one of the national-park names."""
    df = sites_clean_df(*_inputs(spark, root))
    return df.filter(F.col("SITE_NAME").isin(list(names))).orderBy(
        F.col("SITE_NAME").asc_nulls_last(), F.col("SITE_TYPE").asc_nulls_last()
    )


def site_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Raw site codes that are blank or on more than one row."""
    return key_problems(read_input(spark, root, "natura_sites"), "SITECODE")


def sites_per_country_type(spark: SparkSession, root: str) -> DataFrame:
    """Distinct site codes and rows per (country, site type)."""
    sites = read_input(spark, root, "natura_sites")
    code = F.upper(F.trim("SITECODE"))
    rows = sites.select(
        code.alias("code"),
        F.upper(F.trim("COUNTRY_CODE")).alias("COUNTRY_CODE"),
        F.upper(F.trim("SITETYPE")).alias("SITE_TYPE"),
    ).filter(F.coalesce(F.col("code") != F.lit(""), F.lit(False)))
    return rows.groupBy("COUNTRY_CODE", "SITE_TYPE").agg(
        F.count_distinct("code").alias("N_SITES"), F.count(F.lit(1)).alias("N_ROWS")
    )


def sites_unmatched_country(spark: SparkSession, root: str) -> DataFrame:
    """Site country codes (upper-cased, untrimmed) with no total-area row."""
    sites, areas = _inputs(spark, root)
    per_code = sites.groupBy(F.upper("COUNTRY_CODE").alias("COUNTRY_CODE")).agg(
        F.count(F.lit(1)).alias("N_ROWS")
    )
    total = country_areas_total_df(areas).select("COUNTRY_CODE_INC").distinct()
    return per_code.join(total, per_code["COUNTRY_CODE"] == total["COUNTRY_CODE_INC"], "left_anti")


def protected_area_share_df(sites: DataFrame, areas: DataFrame) -> DataFrame:
    """Sites per country and the share of the country's total area they cover.

    A site's area is the largest plain-decimal, non-negative AREAHA among its
    rows; sites are summed per country and divided by the total area of the
    latest year. Aggregation runs per site first (map-side partial
    aggregation), then per country over the much smaller site table.
    """
    code = F.upper(F.trim("SITECODE"))
    ha = plain_number("AREAHA")
    per_site = (
        sites.select(code.alias("code"), F.when(ha >= 0, ha).alias("ha"))
        .filter(F.coalesce(F.col("code") != F.lit(""), F.lit(False)))
        .groupBy("code")
        .agg(F.max("ha").alias("ha"))
    )
    per_country = per_site.groupBy(F.substring("code", 1, 2).alias("COUNTRY_CODE")).agg(
        F.count(F.lit(1)).alias("N_SITES"), (F.sum("ha") / F.lit(100.0)).alias("SITES_AREA_KM2")
    )
    latest = (
        country_areas_total_df(areas, keep_period=True)
        .groupBy("COUNTRY_CODE_INC")
        .agg(F.max(F.struct("TIME_PERIOD", "COUNTRY_AREA_INC_FRESH_KM2")).alias("m"))
        .select("COUNTRY_CODE_INC", F.col("m.COUNTRY_AREA_INC_FRESH_KM2").alias("COUNTRY_AREA_KM2"))
    )
    j = per_country.join(
        latest, per_country["COUNTRY_CODE"] == latest["COUNTRY_CODE_INC"], "left"
    )
    share = F.try_divide(F.lit(100.0) * F.col("SITES_AREA_KM2"), F.nullif(F.col("COUNTRY_AREA_KM2"), F.lit(0.0)))
    return j.select("COUNTRY_CODE", "N_SITES", "SITES_AREA_KM2", "COUNTRY_AREA_KM2", share.alias("SHARE_PCT"))


def protected_area_share(spark: SparkSession, root: str) -> DataFrame:
    """Sites per country and the share of the country's total area they cover."""
    return protected_area_share_df(*_inputs(spark, root))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables (registered as views under their names)
# stating what the jobs above return; the tests compare both.


SITE_KEY_CHECK_SQL = """
SELECT SITECODE, count(*) AS N_ROWS,
       CASE WHEN coalesce(trim(SITECODE), '') = '' THEN 'BLANK' ELSE 'DUPLICATE' END AS PROBLEM
FROM natura_sites
GROUP BY SITECODE
HAVING coalesce(trim(SITECODE), '') = '' OR count(*) > 1
"""

SITES_PER_COUNTRY_TYPE_SQL = """
SELECT upper(trim(COUNTRY_CODE)) AS COUNTRY_CODE, upper(trim(SITETYPE)) AS SITE_TYPE,
       count(DISTINCT upper(trim(SITECODE))) AS N_SITES, count(*) AS N_ROWS
FROM natura_sites
WHERE upper(trim(SITECODE)) <> ''
GROUP BY 1, 2
"""
