"""Memorial-tree register: cleaning, national-grid and WGS 84 positions,
municipalities, and the final tree table.

The register export ends with a ``COUNT:`` footer row and delivers every
field as padded, mixed-case text. Each object's position is the first point
of its coordinate list, in the national grid (S-JTSK / Krovak), and is
reprojected to WGS 84 with built-in column functions. Species come from
the tree website (:mod:`ecoframe.plans.taxa`) and municipality positions
from a small lookup that is broadcast after a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoframe.functions.coords import first_point, reproject_krovak
from ecoframe.functions.numbers import parse_int
from ecoframe.functions.text import norm
from ecoframe.operators.quality import profile_missing
from ecoframe.operators.relational import delete_where, labelled_difference
from ecoframe.sources.schemas import TREE_REGISTER_COLUMNS
from ecoframe.sources.tables import read_input, replace_table

FOOTER = "COUNT:"
UNKNOWN_DATE = "NEZNÁMÉ"
SINGLE_TREE = "JEDNOTLIVÝ STROM"

# Register columns kept in the clean table (input name -> output name), in
# output order; the declaration date is handled separately.
REGISTER_COLUMNS = [
    ("Kod", "Kod"),
    ("Stary_kod", "STARY_KOD"),
    ("Typ_objektu", "TYP_OBJEKTU"),
    ("Nazev", "NAZEV"),
    ("Datum_vyhlaseni", "DATUM_VYHLASENI_EDIT"),
    ("Datum_zruseni_vyrazeni", "DATUM_ZRUSENI_VYRAZENI"),
    ("Ochranne_pasmo_Typ", "OCHRANNE_PASMO_TYP"),
    ("Ochranne_pasmo_Popis", "OCHRANNE_PASMO_POPIS"),
    ("Pocet_vyhlaseny", "POCET_VYHLASENY"),
    ("Pocet_skutecny", "POCET_SKUTECNY"),
    ("Poznamka", "POZNAMKA"),
    ("Souradnice", "SOURADNICE"),
    ("Zpusob_urceni_souradnic", "ZPUSOB_URCENI_SOURADNIC"),
    ("Puvod_souradnic", "PUVOD_SOURADNIC"),
    ("Kraj", "KRAJ"),
    ("Okres", "OKRES"),
    ("Obec_s_rozsirenou_pusobnosti", "OBEC_S_ROZSIRENOU_PUSOBNOSTI"),
    ("Organ_ochrany_prirody", "ORGAN_OCHRANY_PRIRODY"),
    ("Ostatni_informace", "OSTATNI_INFORMACE"),
]

MUNICIPALITY_COLUMNS = ["OBEC_S_ROZSIRENOU_PUSOBNOSTI", "OBEC", "OKRES", "KRAJ", "LAT_OBEC", "LONG_OBEC"]


def register_rows(register: DataFrame) -> DataFrame:
    """The register without its export footer (raw ``Kod`` equal to ``COUNT:``)."""
    return delete_where(register, F.col("Kod") == F.lit(FOOTER))


def trees_sjtsk_df(register: DataFrame) -> DataFrame:
    """Normalised register with the national-grid X (``LONGITUDE_KROVAK``) and
    Y (``LATITUDE_KROVAK``) of each object's first point."""
    rows = register_rows(register)
    x, y = first_point("Souradnice")
    cols = []
    for src, dst in REGISTER_COLUMNS:
        v = norm(src)
        if dst == "DATUM_VYHLASENI_EDIT":
            v = F.when(v == F.lit(""), F.lit(UNKNOWN_DATE)).otherwise(v)
        cols.append(v.alias(dst))
    return rows.select(*cols, x.alias("LONGITUDE_KROVAK"), y.alias("LATITUDE_KROVAK"))


def trees_wgs84_df(trees: DataFrame) -> DataFrame:
    """Add WGS 84 ``lat`` and ``long``; the register's X is southing and Y westing."""
    return reproject_krovak(trees, southing="LONGITUDE_KROVAK", westing="LATITUDE_KROVAK")


def municipalities_gps_df(names: DataFrame, gps: DataFrame) -> DataFrame:
    """Municipalities with extended powers joined to their coordinates (inner)."""
    g = gps
    j = names.join(g, names["STROMY_KEY"] == g["GPS_KEY"], "inner")
    return j.select(*MUNICIPALITY_COLUMNS)


def tree_inputs(spark: SparkSession, root: str) -> DataFrame:
    """The raw memorial-tree register."""
    return read_input(spark, root, "tree_register")


def municipality_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Municipality names and their coordinates."""
    return read_input(spark, root, "municipality_trees"), read_input(spark, root, "municipality_gps")


# ---------------------------------------------------------------- jobs


def trees_sjtsk(spark: SparkSession, root: str) -> DataFrame:
    """Clean register with grid coordinates; writes table STROMY_SJTSK."""
    return replace_table(trees_sjtsk_df(tree_inputs(spark, root)), "STROMY_SJTSK")


def trees_wgs84(spark: SparkSession, root: str) -> DataFrame:
    """Register with WGS 84 positions; writes tables STROMY_SJTSK and STROMY_WGS84."""
    sjtsk = trees_sjtsk(spark, root)
    return replace_table(trees_wgs84_df(sjtsk), "STROMY_WGS84")


def municipalities_gps(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities with coordinates; writes table OBCE_STROMY_OBCE_GPS."""
    return replace_table(municipalities_gps_df(*municipality_inputs(spark, root)), "OBCE_STROMY_OBCE_GPS")


def register_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL, empty and filled counts of every register column (footer excluded)."""
    return profile_missing(register_rows(tree_inputs(spark, root)), list(TREE_REGISTER_COLUMNS))


def coordinate_conservation(spark: SparkSession, root: str) -> DataFrame:
    """Missing positions before and after reprojection, in one pass."""
    t = trees_wgs84_df(trees_sjtsk_df(tree_inputs(spark, root)))
    s = F.col("SOURADNICE")
    return t.agg(
        F.count(F.lit(1)).alias("N_OBJECTS"),
        F.count_if(s.isNull() | (s == F.lit(""))).alias("N_SOURADNICE_EMPTY"),
        F.count_if(F.coalesce(s.startswith("{X:, Y:}"), F.lit(False))).alias("N_FIRST_BLOCK_EMPTY"),
        F.count_if(F.col("LONGITUDE_KROVAK").isNull() | F.col("LATITUDE_KROVAK").isNull()).alias("N_GRID_MISSING"),
        F.count_if(F.col("lat").isNull() | F.col("long").isNull()).alias("N_WGS84_MISSING"),
    )


def trees_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Objects, declared living trees and groups per (region, district)."""
    t = trees_sjtsk_df(tree_inputs(spark, root))
    return t.groupBy("KRAJ", "OKRES").agg(
        F.count(F.lit(1)).alias("N_OBJECTS"),
        F.coalesce(F.sum(parse_int("POCET_SKUTECNY")), F.lit(0).cast("long")).alias("N_TREES"),
        F.count_if(F.coalesce(F.col("TYP_OBJEKTU") != F.lit(SINGLE_TREE), F.lit(True))).alias("N_GROUPS"),
    )


DECLARATION_DATE = r"^[0-9]{1,2}\.[0-9]{1,2}\.([0-9]{4})$"


def trees_declared_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Objects and declared living trees per region and decade of declaration.

    The decade comes from a ``D.M.YYYY`` declaration date; unknown or
    malformed dates form the NULL decade.
    """
    t = trees_sjtsk_df(tree_inputs(spark, root))
    year = F.nullif(F.regexp_extract("DATUM_VYHLASENI_EDIT", DECLARATION_DATE, 1), F.lit("")).cast("int")
    return t.groupBy("KRAJ", (F.floor(year / 10) * 10).cast("int").alias("DECADE")).agg(
        F.count(F.lit(1)).alias("N_OBJECTS"),
        F.coalesce(F.sum(parse_int("POCET_SKUTECNY")), F.lit(0).cast("long")).alias("N_TREES"),
    )


def register_municipality_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Register municipality names with no municipality position, with object counts."""
    t = trees_sjtsk_df(tree_inputs(spark, root))
    per_name = t.groupBy("OBEC_S_ROZSIRENOU_PUSOBNOSTI").agg(F.count(F.lit(1)).alias("N_OBJECTS"))
    known = (
        municipalities_gps_df(*municipality_inputs(spark, root)).select(
            F.col("OBEC_S_ROZSIRENOU_PUSOBNOSTI").alias("__name")
        ).distinct()
    )
    return per_name.join(known, per_name["OBEC_S_ROZSIRENOU_PUSOBNOSTI"] == known["__name"], "left_anti")


def register_listing_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Tree codes only in the register (REGISTER_ONLY) or only on the website listing (LISTING_ONLY)."""
    from ecoframe.plans.taxa import listing_records_df

    register = trees_sjtsk_df(tree_inputs(spark, root)).select(F.col("Kod").alias("KOD"))
    listing = listing_records_df(read_input(spark, root, "tree_listing_pages")).select(
        F.upper("kod").alias("KOD")
    )
    return labelled_difference(register, listing, "KOD", ("REGISTER_ONLY", "LISTING_ONLY"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables stating what the jobs above return.


def _grid_sql(axis: str) -> str:
    block = r"regexp_extract(Souradnice, '\{X:[^}]*\}', 0)"
    return (
        f"TRY_CAST(replace(NULLIF(regexp_extract({block}, '{axis}:([0-9]+,[0-9]+)', 1), ''), ',', '.') AS DOUBLE)"
    )


def _register_select() -> str:
    cols = []
    for src, dst in REGISTER_COLUMNS:
        v = f"upper(trim({src}))"
        if dst == "DATUM_VYHLASENI_EDIT":
            v = f"CASE WHEN {v} = '' THEN '{UNKNOWN_DATE}' ELSE {v} END"
        cols.append(f"{v} AS {dst}")
    cols += [f"{_grid_sql('X')} AS LONGITUDE_KROVAK", f"{_grid_sql('Y')} AS LATITUDE_KROVAK"]
    return ",\n       ".join(cols)


TREES_SJTSK_SQL = f"""
SELECT {_register_select()}
FROM tree_register
WHERE Kod IS DISTINCT FROM '{FOOTER}'
"""

MUNICIPALITIES_GPS_SQL = """
SELECT t.OBEC_S_ROZSIRENOU_PUSOBNOSTI, t.OBEC, t.OKRES, t.KRAJ, g.LAT_OBEC, g.LONG_OBEC
FROM municipality_trees t JOIN municipality_gps g ON t.STROMY_KEY = g.GPS_KEY
"""

REGISTER_MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS COLUMN_NAME, count_if({c} IS NULL) AS N_NULL,
       count_if(trim({c}) = '') AS N_EMPTY, count_if(trim({c}) <> '') AS N_FILLED
FROM tree_register WHERE Kod IS DISTINCT FROM '{FOOTER}'"""
    for c in TREE_REGISTER_COLUMNS
)

COORDINATE_CONSERVATION_SQL = f"""
SELECT count(*) AS N_OBJECTS,
       count_if(SOURADNICE IS NULL OR SOURADNICE = '') AS N_SOURADNICE_EMPTY,
       count_if(starts_with(SOURADNICE, '{{X:, Y:}}')) AS N_FIRST_BLOCK_EMPTY,
       count_if(LONGITUDE_KROVAK IS NULL OR LATITUDE_KROVAK IS NULL) AS N_GRID_MISSING,
       count_if(LONGITUDE_KROVAK IS NULL OR LATITUDE_KROVAK IS NULL) AS N_WGS84_MISSING
FROM ({TREES_SJTSK_SQL}) t
"""

TREES_BY_REGION_SQL = f"""
SELECT KRAJ, OKRES, count(*) AS N_OBJECTS,
       coalesce(sum(CASE WHEN regexp_full_match(POCET_SKUTECNY, '[+-]?[0-9]+')
                         THEN CAST(POCET_SKUTECNY AS BIGINT) END), 0) AS N_TREES,
       count_if(TYP_OBJEKTU IS DISTINCT FROM '{SINGLE_TREE}') AS N_GROUPS
FROM ({TREES_SJTSK_SQL}) t GROUP BY KRAJ, OKRES
"""

REGISTER_MUNICIPALITY_RECONCILE_SQL = f"""
SELECT OBEC_S_ROZSIRENOU_PUSOBNOSTI, count(*) AS N_OBJECTS
FROM ({TREES_SJTSK_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM ({MUNICIPALITIES_GPS_SQL}) m
                  WHERE m.OBEC_S_ROZSIRENOU_PUSOBNOSTI = t.OBEC_S_ROZSIRENOU_PUSOBNOSTI)
GROUP BY OBEC_S_ROZSIRENOU_PUSOBNOSTI
"""

TREES_DECLARED_BY_DECADE_SQL = f"""
SELECT KRAJ,
       CAST(floor(CAST(NULLIF(regexp_extract(DATUM_VYHLASENI_EDIT, '{DECLARATION_DATE}', 1), '')
                       AS INTEGER) / 10) * 10 AS INTEGER) AS DECADE,
       count(*) AS N_OBJECTS,
       coalesce(sum(CASE WHEN regexp_full_match(POCET_SKUTECNY, '[+-]?[0-9]+')
                         THEN CAST(POCET_SKUTECNY AS BIGINT) END), 0) AS N_TREES
FROM ({TREES_SJTSK_SQL}) t GROUP BY 1, 2
"""
