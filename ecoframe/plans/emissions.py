"""Industrial releases to air, one row per facility for mapping.

Releases are reported per facility, year, release type and substance with
decimal-comma amounts. The air-release table has one row per facility with
its coordinates, one column per listed substance (summed over all years)
and a total over those columns.

A facility listed twice in the register multiplies its releases, because
the reported amounts are joined to every matching register row before they
are summed. The job keeps that result but gets it without the fan-out: the
releases are pivoted and summed per facility in one conditional
aggregation (map-side partial sums, one shuffle on the facility key), the
register is reduced to one row per facility (row count and largest
coordinates), and each sum is multiplied by the facility's row count. The
join is then many-to-one on (ICP, name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecoframe.functions.numbers import decimal_comma, safe_ratio
from ecoframe.functions.text import map_labels
from ecoframe.operators.relational import top_k
from ecoframe.operators.reshape import pivot_fixed, row_total
from ecoframe.sources.tables import read_input, replace_table

AIR = "Úniky do ovzduší"
KG_PER_UNIT = {"kg/rok": 1.0, "t/rok": 1000.0}

# Output column and reported substance name of the 59 pivoted substances,
# in output order.
SUBSTANCES: tuple[tuple[str, str], ...] = (
    ("AMONIAK_NH3", "Amoniak (NH3)"),
    ("ARSEN_SLOUCENINY", "Arsen a sloučeniny (jako As)"),
    ("AZBEST", "Azbest"),
    ("BENZEN", "Benzen"),
    ("BENZO_GHI_PERYLEN", "Benzo(g,h,i)perylen"),
    ("CELKOVY_DUSIK", "Celkový dusík"),
    ("CELKOVY_FOSFOR", "Celkový fosfor"),
    ("TOC", "Celkový organický uhlík (TOC) (jako celkové C nebo COD/3)"),
    ("DEHP", "Di-(2-ethyl hexyl) ftalát (DEHP)"),
    ("DCM", "Dichloromethan (DCM)"),
    ("ETHYLBENZEN", "Ethylbenzen"),
    ("FENOLY", "Fenoly (jako celkové C)"),
    ("HF", "Fluor a anorganické sloučeniny (jako HF)"),
    ("FLUORANTHEN", "Fluoranthen"),
    ("SF6", "Fluorid sírový (SF6)"),
    ("F", "Fluoridy (jako celkové F)"),
    ("HFC", "Fluorované uhlovodíky (HFC)"),
    ("FORMALDEHYD", "Formaldehyd"),
    ("AOX", "Halogenované organické sloučeniny (jako AOX)"),
    ("HCB", "Hexachlorbenzen (HCB)"),
    ("HCFC", "Hydrochlorofluorouhlovodíky (HCFC)"),
    ("HCL", "Chlor a anorganické sloučeniny (jako HCl)"),
    ("CL", "Chloridy (jako celkové Cl)"),
    ("CFC", "Chlorofluorouhlovodíky (CFC)"),
    ("CR", "Chrom a sloučeniny (jako Cr)"),
    ("CD", "Kadmium a sloučeniny (jako Cd)"),
    ("CN", "Kyanidy (jako celkové CN)"),
    ("HCN", "Kyanovodík (HCN)"),
    ("CU", "Měď a sloučeniny (jako Cu)"),
    ("CH4", "Methan (CH4)"),
    ("NAFTALEN", "Naftalen"),
    ("NMVOC", "Nemethanové těkavé organické sloučeniny (NMVOC)"),
    ("NENALEZENO", "Nenalezeno"),
    ("NI", "Nikl a sloučeniny (jako Ni)"),
    ("PB", "Olovo a sloučeniny (jako Pb)"),
    ("N2O", "Oxid dusný (N2O)"),
    ("CO", "Oxid uhelnatý (CO)"),
    ("CO2", "Oxid uhličitý (CO2)"),
    ("CO2_BEZ_SPALOVANI", "Oxid uhličitý (CO2) bez spalování biomasy"),
    ("NOX_NO2", "Oxidy dusíku (NOx/NO2)"),
    ("SOX_SO2", "Oxidy síry (SOx/SO2)"),
    ("PCDD_PCDF", "PCDD+PCDF (dioxiny+furany) (jako Teq)"),
    ("PFAS", "Per- a polyfluorované uhlovodíky (PFAS)"),
    ("PFC", "Perfluorouhlovodíky (PFC)"),
    ("PM10", "Polétavý prach (PM10)"),
    ("PAH", "Polycyklické aromatické uhlovodíky (PAH)"),
    ("PCB", "Polychlorované bifenyly (PCB)"),
    ("PCN", "Polychlorované naftaleny (PCN)"),
    ("HG", "Rtuť a sloučeniny (jako Hg)"),
    ("STYREN", "Styren"),
    ("PER_TETRACHLORETHYLEN", "Tetrachlorethylen (PER)"),
    ("TCM", "Tetrachlormethan (TCM)"),
    ("TOLUEN", "Toluen"),
    ("TRICHLORETHYLEN", "Trichlorethylen"),
    ("TRICHLORMETHAN", "Trichlormethan"),
    ("VINYLCHLORID", "Vinylchlorid"),
    ("XYLENY", "Xyleny"),
    ("ZN", "Zinek a sloučeniny (jako Zn)"),
    ("DCE", "1,2-dichlorethan (DCE)"),
)
SUBSTANCE_COLUMNS = [c for c, _ in SUBSTANCES]
SUBSTANCE_NAMES = [n for _, n in SUBSTANCES]

COORDINATES = {
    "JTSK_X_PROVOZOVNA": "jtskX",
    "JTSK_Y_PROVOZOVNA": "jtskY",
    "WGS84_X_PROVOZOVNA": "wgs84X",
    "WGS84_Y_PROVOZOVNA": "wgs84Y",
}

AIR_EMISSIONS_COLUMNS = ["ICP", "PROVOZOVNA", "UNIK", *COORDINATES, *SUBSTANCE_COLUMNS, "CELKEM_MNOZSTVI"]

KEYS = ["ICP", "Nazev_provozovny"]


def emission_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The release reports and the facility register."""
    return read_input(spark, root, "emission_releases"), read_input(spark, root, "emission_facilities")


def facility_positions(facilities: DataFrame) -> DataFrame:
    """One row per (ICP, name): register rows and the largest of each coordinate."""
    return facilities.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("__listed"),
        *[F.max(decimal_comma(src)).alias(dst) for dst, src in COORDINATES.items()],
    )


def air_emissions_df(releases: DataFrame, facilities: DataFrame) -> DataFrame:
    """One row per facility releasing to air: ICP, PROVOZOVNA, UNIK, four
    coordinates, the 59 substances and CELKEM_MNOZSTVI.

    Unlisted substances are left out of the columns but still keep their
    facility's row (then all 59 are NULL and the total is 0).
    """
    air = releases.filter(F.col("Nazev_typu_uniku") == F.lit(AIR))
    sums = pivot_fixed(
        air, [*KEYS, "Nazev_typu_uniku"], "Nazev_latky", decimal_comma("Mnozstvi_celkem"),
        dict(zip(SUBSTANCE_NAMES, SUBSTANCE_COLUMNS)),
    )
    pos = facility_positions(facilities)
    j = sums.join(pos, on=KEYS, how="left")
    listed = F.coalesce(F.col("__listed"), F.lit(1)).cast("double")
    wide = j.select(
        F.col("ICP"),
        F.col("Nazev_provozovny").alias("PROVOZOVNA"),
        F.col("Nazev_typu_uniku").alias("UNIK"),
        *COORDINATES,
        *[(F.col(c) * listed).alias(c) for c in SUBSTANCE_COLUMNS],
    )
    return wide.select(*AIR_EMISSIONS_COLUMNS[:-1], row_total(SUBSTANCE_COLUMNS).alias("CELKEM_MNOZSTVI"))


# ---------------------------------------------------------------- jobs


def air_emissions(spark: SparkSession, root: str) -> DataFrame:
    """Per-facility releases to air; writes table ZNECISTOVATELE_VZDUCH_PRO_GIS."""
    return replace_table(air_emissions_df(*emission_inputs(spark, root)), "ZNECISTOVATELE_VZDUCH_PRO_GIS")


def facility_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """(ICP, name) listed more than once, with the number of distinct positions."""
    facilities = read_input(spark, root, "emission_facilities")
    return (
        facilities.groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).alias("N_ROWS"),
            F.count_distinct(F.struct("jtskX", "jtskY")).alias("N_POSITIONS"),
        )
        .filter(F.col("N_ROWS") > 1)
    )


def unlisted_substances(spark: SparkSession, root: str) -> DataFrame:
    """Air-release substances outside the 59 pivoted ones (NULL is a value)."""
    releases = read_input(spark, root, "emission_releases")
    name = F.col("Nazev_latky")
    rows = releases.filter(
        (F.col("Nazev_typu_uniku") == F.lit(AIR)) & F.coalesce(~name.isin(SUBSTANCE_NAMES), F.lit(True))
    )
    return rows.groupBy("Nazev_latky").agg(
        F.count(F.lit(1)).alias("N_ROWS"),
        F.count_distinct("ICP").alias("N_FACILITIES"),
        F.sum(decimal_comma("Mnozstvi_celkem")).alias("TOTAL"),
    )


def substance_totals(spark: SparkSession, root: str) -> DataFrame:
    """Reported totals, rows and facilities per release type and substance."""
    releases = read_input(spark, root, "emission_releases")
    return releases.groupBy("Nazev_typu_uniku", "Nazev_latky").agg(
        F.sum(decimal_comma("Mnozstvi_celkem")).alias("TOTAL"),
        F.count(F.lit(1)).alias("N_ROWS"),
        F.count_distinct("ICP").alias("N_FACILITIES"),
    )


def top_emitting_facilities(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` facilities with the largest total release to air, ranked."""
    air = air_emissions_df(*emission_inputs(spark, root)).select("ICP", "PROVOZOVNA", "CELKEM_MNOZSTVI")
    order = [F.col("CELKEM_MNOZSTVI").desc(), F.col("ICP").asc(), F.col("PROVOZOVNA").asc()]
    return top_k(air, order, k, "RANK")


def facilities_without_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Air-releasing facilities with no coordinates, and whether the register lists them."""
    releases, facilities = emission_inputs(spark, root)
    air = air_emissions_df(releases, facilities)
    missing = air.filter(
        F.col("JTSK_X_PROVOZOVNA").isNull() & F.col("JTSK_Y_PROVOZOVNA").isNull()
        & F.col("WGS84_X_PROVOZOVNA").isNull() & F.col("WGS84_Y_PROVOZOVNA").isNull()
    ).select("ICP", "PROVOZOVNA")
    listed = facilities.select(
        F.col("ICP").alias("__icp"), F.col("Nazev_provozovny").alias("__name")
    ).distinct().withColumn("__m", F.lit(True))
    j = missing.join(
        listed, (missing["ICP"] == listed["__icp"]) & (missing["PROVOZOVNA"] == listed["__name"]), "left"
    )
    return j.select("ICP", "PROVOZOVNA", F.coalesce("__m", F.lit(False)).alias("MATCHED"))


def releases_without_facility(spark: SparkSession, root: str) -> DataFrame:
    """Release (ICP, name) pairs with no register row, and whether the ICP is known."""
    releases, facilities = emission_inputs(spark, root)
    per_key = releases.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("N_ROWS"))
    fac_keys = facilities.select(*KEYS).distinct()
    orphans = per_key.join(fac_keys, on=KEYS, how="left_anti")
    icps = facilities.select(F.col("ICP").alias("__icp")).distinct().withColumn("__k", F.lit(True))
    j = orphans.join(icps, orphans["ICP"] == icps["__icp"], "left")
    return j.select("ICP", "Nazev_provozovny", "N_ROWS", F.coalesce("__k", F.lit(False)).alias("ICP_KNOWN"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables stating what the jobs above return.


def _amount(c: str) -> str:
    return f"TRY_CAST(NULLIF(replace({c}, ',', '.'), '') AS DOUBLE)"


def _q(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


FACILITY_DUPLICATES_SQL = """
SELECT ICP, Nazev_provozovny, count(*) AS N_ROWS,
       (SELECT count(*) FROM (SELECT DISTINCT g.jtskX, g.jtskY FROM emission_facilities g
                              WHERE g.ICP = f.ICP AND g.Nazev_provozovny = f.Nazev_provozovny) d) AS N_POSITIONS
FROM emission_facilities f
GROUP BY ICP, Nazev_provozovny HAVING count(*) > 1
"""

UNLISTED_SUBSTANCES_SQL = f"""
SELECT Nazev_latky, count(*) AS N_ROWS, count(DISTINCT ICP) AS N_FACILITIES,
       sum({_amount("Mnozstvi_celkem")}) AS TOTAL
FROM emission_releases
WHERE Nazev_typu_uniku = {_q(AIR)}
  AND (Nazev_latky IS NULL OR Nazev_latky NOT IN ({", ".join(_q(n) for n in SUBSTANCE_NAMES)}))
GROUP BY Nazev_latky
"""

SUBSTANCE_TOTALS_SQL = f"""
SELECT Nazev_typu_uniku, Nazev_latky, sum({_amount("Mnozstvi_celkem")}) AS TOTAL,
       count(*) AS N_ROWS, count(DISTINCT ICP) AS N_FACILITIES
FROM emission_releases GROUP BY 1, 2
"""


RELEASES_WITHOUT_FACILITY_SQL = """
SELECT r.ICP, r.Nazev_provozovny, count(*) AS N_ROWS,
       EXISTS (SELECT 1 FROM emission_facilities f WHERE f.ICP = r.ICP) AS ICP_KNOWN
FROM emission_releases r
WHERE NOT EXISTS (SELECT 1 FROM emission_facilities f
                  WHERE f.ICP = r.ICP AND f.Nazev_provozovny = r.Nazev_provozovny)
GROUP BY r.ICP, r.Nazev_provozovny
"""


def facility_release_changes_df(releases: DataFrame) -> DataFrame:
    """Release to air per facility, substance and year in kilograms, beside the last earlier year with an amount.

    Rows with another unit or no amount add nothing. Years are few per
    facility and substance, so the window holds little.
    """
    key = ["ICP", "Nazev_latky"]
    kilograms = decimal_comma("Mnozstvi_celkem") * map_labels("Jednotka", KG_PER_UNIT)
    years = releases.where(F.col("Nazev_typu_uniku") == AIR).groupBy(*key, "Rok").agg(F.sum(kilograms).alias("AMOUNT_KG"))
    earlier = Window.partitionBy(*key).orderBy("Rok").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("AMOUNT_KG").isNotNull(), F.struct("Rok", "AMOUNT_KG"))
    return years.withColumn("before", F.last(known, ignorenulls=True).over(earlier)).select(
        *key, "Rok", "AMOUNT_KG",
        F.col("before.Rok").alias("PREV_ROK"), F.col("before.AMOUNT_KG").alias("PREV_KG"),
        safe_ratio("AMOUNT_KG", "before.AMOUNT_KG").alias("RATIO"),
    )


def facility_release_changes(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year change of each facility's releases to air per substance."""
    return facility_release_changes_df(read_input(spark, root, "emission_releases"))


def air_releases_by_year_df(releases: DataFrame) -> DataFrame:
    """Releases to air per reporting year and substance: total amount, rows
    and reporting facilities."""
    air = releases.filter(F.col("Nazev_typu_uniku") == F.lit(AIR))
    return air.groupBy("Rok", "Nazev_latky").agg(
        F.sum(decimal_comma("Mnozstvi_celkem")).alias("TOTAL"),
        F.count(F.lit(1)).alias("N_ROWS"),
        F.count_distinct("ICP").alias("N_FACILITIES"),
    )


def air_releases_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly trend of releases to air per substance (units as reported)."""
    return air_releases_by_year_df(read_input(spark, root, "emission_releases"))


AIR_RELEASES_BY_YEAR_SQL = f"""
SELECT Rok, Nazev_latky, sum({_amount("Mnozstvi_celkem")}) AS TOTAL, count(*) AS N_ROWS,
       count(DISTINCT ICP) AS N_FACILITIES
FROM emission_releases WHERE Nazev_typu_uniku = {_q(AIR)}
GROUP BY Rok, Nazev_latky
"""
