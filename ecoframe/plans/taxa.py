"""Tree records and species extracted from stored pages of the tree website.

Listing pages give one record per table row (code, web id, name, actual
tree count); a record's detail page lists its species (Czech and Latin
name, count). Each page is parsed once, in an Arrow UDF that
returns its table rows; selecting, numbering and typing the cells is done
with Spark higher-order functions on that array, so no window or shuffle is
needed to number the rows of a page.

A record's species are packed per page into ``"; "``-separated lists with a
check of the summed counts against the declared count; the clean species
table explodes those lists again, pairing elements by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ecoframe.functions.html import table_rows
from ecoframe.functions.numbers import parse_int
from ecoframe.functions.text import norm
from ecoframe.operators.relational import fill_together
from ecoframe.operators.reshape import join_packed, sum_field, zip_explode
from ecoframe.sources.csv import read_text_csv, write_csv
from ecoframe.sources.tables import read_input, replace_table, work_dir

SPECIES_FORM = "frm_strom_druhy"
DATA_TABLE_CLASS = "table-body"
ID_PARAMETER = "ID="
NOT_STATED = "NEUVEDENO"
LIST_SEP = "; "

LISTING_COLUMNS = ["page_id", "ROW_NO", "kod", "id", "nazev", "pocet_skutecny"]
EXPORT_COLUMNS = ["kod", "id", "nazev", "pocet_skutecny"]
PAGE_ORDER = ["page_offset", "page_id", "ROW_NO"]
DETAIL_COLUMNS = ["id", "POS", "taxon_cz", "taxon_lat", "taxon_cnt"]
TAXA_FULL_COLUMNS = [
    "kod", "id", "nazev", "taxon_cz", "taxon_lat", "taxon_cnt", "taxon_cnt_sum",
    "pocet_skutecny", "taxon_confirmed", "taxon_warning",
]
TAXA_CLEAN_COLUMNS = [
    "KOD", "ID_WEB", "NAZEV", "TAXON_CZ", "TAXON_LAT", "POCET_STROMU_NA_TENTO_TAXON",
    "POCET_VSECH_STROMU_NA_STANOVISTI", "POCET_SKUTECNY", "POCET_CONFIRMED", "TAXON_WARNING",
]


def _cell(arr: Column, i: int) -> Column:
    """0-based element ``i`` of an array, NULL when out of range."""
    return F.try_element_at(arr, F.lit(i + 1))


def listing_records_df(pages: DataFrame, keep_order: bool = False) -> DataFrame:
    """Records of the listing pages: ``page_id, ROW_NO, kod, id, nazev, pocet_skutecny``.

    ROW_NO numbers every ``tr`` of the page's data table from 1. A row is a
    record when it has at least 7 cells and its second cell links to an
    ``ID=`` address; the id is the text after the first ``ID=`` up to the
    next one, later parameters included. Repeated records stay.
    """
    rows = pages.select("page_id", "page_offset", "html").select(
        "page_id", "page_offset", F.posexplode(table_rows("html", DATA_TABLE_CLASS)).alias("pos", "row")
    )
    cells, hrefs = F.col("row.cells"), F.col("row.hrefs")
    link = _cell(hrefs, 1)
    kept = rows.filter(
        (F.size(cells) >= 7) & link.isNotNull() & F.coalesce(link.contains(ID_PARAMETER), F.lit(False))
    )
    out = kept.select(
        "page_id",
        (F.col("pos") + 1).cast("int").alias("ROW_NO"),
        _cell(cells, 2).alias("kod"),
        F.split_part(link, F.lit(ID_PARAMETER), F.lit(2)).alias("id"),
        _cell(cells, 3).alias("nazev"),
        F.nullif(_cell(cells, 6), F.lit("")).alias("pocet_skutecny"),
        "page_offset",
    )
    return out if keep_order else out.drop("page_offset")


def page_taxa(pages: DataFrame) -> DataFrame:
    """Per detail page: ``id, fetched_at`` and ``taxa``, the kept species rows
    as ``array<struct<POS, taxon_cz, taxon_lat, taxon_cnt>>`` in page order.

    The species table is the first ``table-body`` table of the species form
    (its ``tbody`` when present). Rows need 3 cells and a Czech or Latin
    name; a count that is not an integer is 0. ``taxa`` is NULL for a
    failed fetch and empty when the page has no form or table.
    """
    rows = table_rows("html", DATA_TABLE_CLASS, form_name=SPECIES_FORM, prefer_tbody=True)
    kept = F.filter(
        rows,
        lambda r: (F.size(r["cells"]) >= 3)
        & ~((_cell(r["cells"], 0) == F.lit("")) & (_cell(r["cells"], 1) == F.lit(""))),
    )
    numbered = F.transform(
        kept,
        lambda r, i: F.struct(
            (i + 1).cast("int").alias("POS"),
            _cell(r["cells"], 0).alias("taxon_cz"),
            _cell(r["cells"], 1).alias("taxon_lat"),
            parse_int(_cell(r["cells"], 2), 0).alias("taxon_cnt"),
        ),
    )
    taxa = F.when(F.col("html").isNotNull(), F.coalesce(numbered, F.array()))
    return pages.select("id", "fetched_at", taxa.alias("taxa"))


def detail_taxa_df(pages: DataFrame) -> DataFrame:
    """Species rows of the detail pages: ``id, POS, taxon_cz, taxon_lat, taxon_cnt``."""
    pages = pages.filter(F.col("html").isNotNull())
    return page_taxa(pages).select(
        "id", F.inline("taxa")
    ).select(*DETAIL_COLUMNS)


def latest_page_taxa(pages: DataFrame) -> DataFrame:
    """Species of the most recently fetched page of each id (NULL if that fetch failed)."""
    return (
        page_taxa(pages)
        .groupBy("id")
        .agg(F.max_by(F.struct(F.col("taxa")), F.col("fetched_at")).alias("__t"))
        .select("id", F.col("__t.taxa").alias("taxa"))
    )


def taxa_full_df(listing_pages: DataFrame, detail_pages: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per listing record with its species packed into lists.

    ``taxon_cnt_sum`` sums the counts; ``taxon_confirmed`` compares it with
    the declared count (NULL when none is declared); ``taxon_warning`` is
    ``MULTIPLE_TAXON`` and/or ``COUNT_MISMATCH`` joined by ``+``, or ``OK``.
    """
    records = listing_records_df(listing_pages, keep_order=True)
    taxa = latest_page_taxa(detail_pages).withColumnRenamed("id", "__id")
    j = records.join(taxa, records["id"] == taxa["__id"], "left")
    t = F.coalesce(F.col("taxa"), F.array())
    declared = parse_int("pocet_skutecny")
    total = sum_field(t, "taxon_cnt")
    out = j.select(
        "kod", "id", "nazev",
        join_packed(t, "taxon_cz", LIST_SEP).alias("taxon_cz"),
        join_packed(t, "taxon_lat", LIST_SEP).alias("taxon_lat"),
        join_packed(t, "taxon_cnt", LIST_SEP).alias("taxon_cnt"),
        total.alias("taxon_cnt_sum"),
        declared.alias("pocet_skutecny"),
        F.when(declared.isNotNull(), total == declared).alias("taxon_confirmed"),
        F.coalesce(
            F.nullif(
                F.concat_ws(
                    "+",
                    F.when(F.size(t) > 1, F.lit("MULTIPLE_TAXON")),
                    F.when(declared.isNotNull() & (total != declared), F.lit("COUNT_MISMATCH")),
                ),
                F.lit(""),
            ),
            F.lit("OK"),
        ).alias("taxon_warning"),
        "page_offset", "page_id", "ROW_NO",
    )
    return out if keep_order else out.select(*TAXA_FULL_COLUMNS)


def taxa_clean_df(taxa_full: DataFrame) -> DataFrame:
    """One row per record and species position, with NEUVEDENO for missing
    names or counts; a record without species gives one NEUVEDENO row."""
    t = fill_together(taxa_full, ["taxon_cz", "taxon_lat"], [""], NOT_STATED)
    t = zip_explode(t, ["taxon_cz", "taxon_lat", "taxon_cnt"], ";", ["__cz", "__lat", "__cnt"])
    t = t.select(
        F.col("kod").alias("KOD"),
        F.col("id").alias("ID_WEB"),
        F.col("nazev").alias("NAZEV"),
        F.col("__cz").alias("TAXON_CZ"),
        F.col("__lat").alias("TAXON_LAT"),
        F.col("__cnt").alias("POCET_STROMU_NA_TENTO_TAXON"),
        F.col("taxon_cnt_sum").cast("string").alias("POCET_VSECH_STROMU_NA_STANOVISTI"),
        F.col("pocet_skutecny").alias("POCET_SKUTECNY"),
        F.col("taxon_confirmed").alias("POCET_CONFIRMED"),
        F.col("taxon_warning").alias("TAXON_WARNING"),
    )
    return fill_together(
        t, ["POCET_STROMU_NA_TENTO_TAXON", "POCET_VSECH_STROMU_NA_STANOVISTI"], ["", "0"], NOT_STATED
    )


def taxa_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The stored listing pages and detail pages."""
    return read_input(spark, root, "tree_listing_pages"), read_input(spark, root, "tree_detail_pages")


TREES_CLEAN_UPPER = {
    "KOD": "Kod", "NAZEV": "NAZEV", "TYP_OBJEKTU": "TYP_OBJEKTU", "TAXON_CZ": "TAXON_CZ",
    "TAXON_LAT": "TAXON_LAT", "TAXON_WARNING": "TAXON_WARNING", "POZNAMKA": "POZNAMKA",
    "OBEC": "OBEC", "OKRES": "__OKRES", "KRAJ": "__KRAJ",
    "ORGAN_OCHRANY_PRIRODY": "ORGAN_OCHRANY_PRIRODY", "OCHRANNE_PASMO_TYP": "OCHRANNE_PASMO_TYP",
    "OCHRANNE_PASMO_POPIS": "OCHRANNE_PASMO_POPIS", "OSTATNI_INFORMACE": "OSTATNI_INFORMACE",
    "ZPUSOB_URCENI_SOURADNIC": "ZPUSOB_URCENI_SOURADNIC", "PUVOD_SOURADNIC": "PUVOD_SOURADNIC",
}
TREES_CLEAN_TRIM = {
    "POCET_STROMU_NA_TENTO_TAXON": "POCET_STROMU_NA_TENTO_TAXON",
    "POCET_VSECH_STROMU_NA_STANOVISTI": "POCET_VSECH_STROMU_NA_STANOVISTI",
    "POCET_VYHLASENY": "POCET_VYHLASENY", "POCET_SKUTECNY": "__POCET_SKUTECNY",
    "LAT_WGS84_OBEC": "LAT_OBEC", "LONG_WGS84_OBEC": "LONG_OBEC",
    "DATUM_VYHLASENI": "DATUM_VYHLASENI_EDIT", "DATUM_ZRUSENI_VYRAZENI": "DATUM_ZRUSENI_VYRAZENI",
    "PUVODNI_SOURADNICE": "SOURADNICE", "ID_WEB": "ID_WEB",
}
TREES_CLEAN_DOUBLE = {
    "LAT_WGS84_STROM": "lat", "LONG_WGS84_STROM": "long",
    "LAT_KROVAK_STROM": "LATITUDE_KROVAK", "LONG_KROVAK_STROM": "LONGITUDE_KROVAK",
}
TREES_CLEAN_COLUMNS = [
    "KOD", "NAZEV", "TYP_OBJEKTU", "TAXON_CZ", "TAXON_LAT", "POCET_STROMU_NA_TENTO_TAXON",
    "POCET_VSECH_STROMU_NA_STANOVISTI", "POCET_VYHLASENY", "POCET_SKUTECNY", "TAXON_WARNING",
    "LAT_WGS84_STROM", "LONG_WGS84_STROM", "POZNAMKA", "OBEC", "LAT_WGS84_OBEC", "LONG_WGS84_OBEC",
    "OKRES", "KRAJ", "ORGAN_OCHRANY_PRIRODY", "DATUM_VYHLASENI", "DATUM_ZRUSENI_VYRAZENI",
    "OCHRANNE_PASMO_TYP", "OCHRANNE_PASMO_POPIS", "OSTATNI_INFORMACE", "LAT_KROVAK_STROM",
    "LONG_KROVAK_STROM", "PUVODNI_SOURADNICE", "ZPUSOB_URCENI_SOURADNIC", "PUVOD_SOURADNIC", "ID_WEB",
]


def trees_clean_df(trees_wgs84: DataFrame, taxa_clean: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Register objects with their species rows and municipality (left joins),
    text trimmed and upper-cased, counts, dates, coordinate text and web id
    only trimmed."""
    trees = trees_wgs84.drop("KRAJ", "OKRES").withColumnRenamed("POCET_SKUTECNY", "__POCET_SKUTECNY")
    taxa = taxa_clean.drop("NAZEV", "POCET_SKUTECNY").withColumnRenamed("KOD", "__KOD")
    muni = (
        municipalities.select(
            F.col("OBEC_S_ROZSIRENOU_PUSOBNOSTI").alias("__OBEC_KEY"), "OBEC",
            F.col("OKRES").alias("__OKRES"), F.col("KRAJ").alias("__KRAJ"), "LAT_OBEC", "LONG_OBEC",
        )
    )
    j = trees.join(taxa, trees["Kod"] == taxa["__KOD"], "left").join(
        muni, F.col("OBEC_S_ROZSIRENOU_PUSOBNOSTI") == muni["__OBEC_KEY"], "left"
    )
    exprs = {}
    exprs.update({dst: norm(src) for dst, src in TREES_CLEAN_UPPER.items()})
    exprs.update({dst: F.trim(F.col(src)) for dst, src in TREES_CLEAN_TRIM.items()})
    exprs.update({dst: F.col(src) for dst, src in TREES_CLEAN_DOUBLE.items()})
    return j.select(*[exprs[c].alias(c) for c in TREES_CLEAN_COLUMNS])


# ---------------------------------------------------------------- jobs


def listing_records(spark: SparkSession, root: str, csv_path: str | None = None) -> DataFrame:
    """Records of the listing pages; writes table LISTING_RECORDS and a CSV.

    The CSV (kod, id, nazev, pocet_skutecny) is in page-offset and row order, in
    the new folder ``csv_path`` or else in a fresh one under the checkpoint
    folder. It is written from the stored table, so pages are parsed once.
    """
    listing, _ = taxa_inputs(spark, root)
    records = replace_table(listing_records_df(listing, keep_order=True), "LISTING_RECORDS")
    write_csv(records, csv_path or work_dir(spark, "stromy_kod_id_nazev_pocet"), EXPORT_COLUMNS, order_by=PAGE_ORDER)
    return records.select(*LISTING_COLUMNS)


def listing_export_check(spark: SparkSession, root: str) -> DataFrame:
    """Read the exported listing back and count the records that only one side holds."""
    path = work_dir(spark, "stromy_kod_id_nazev_pocet")
    records = listing_records(spark, root, path)
    read = read_text_csv(spark, path, StructType.fromDDL(", ".join(f"{c} string" for c in EXPORT_COLUMNS)))
    sides = records.select(*EXPORT_COLUMNS, F.lit(1).alias("a"), F.lit(0).alias("b")).union(read.select("*", F.lit(0), F.lit(1)))
    counts = sides.fillna("").groupBy(*EXPORT_COLUMNS).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    totals = {
        "N_RECORDS": F.col("a"),
        "N_READ": F.col("b"),
        "N_ONLY_RECORDS": F.greatest(F.col("a") - F.col("b"), F.lit(0)),
        "N_ONLY_READ": F.greatest(F.col("b") - F.col("a"), F.lit(0)),
    }
    return counts.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(name) for name, n in totals.items()])


def detail_taxa(spark: SparkSession, root: str) -> DataFrame:
    """Species rows of the stored detail pages."""
    _, detail = taxa_inputs(spark, root)
    return detail_taxa_df(detail)


def taxa_full(spark: SparkSession, root: str, csv_path: str | None = None) -> DataFrame:
    """Records with packed species and count check; writes table TAXONY_FULL
    and from it a CSV in listing order (see :func:`listing_records`)."""
    full = replace_table(taxa_full_df(*taxa_inputs(spark, root), keep_order=True), "TAXONY_FULL")
    write_csv(full, csv_path or work_dir(spark, "stromy_taxony_FULL"), TAXA_FULL_COLUMNS, order_by=PAGE_ORDER)
    return full.select(*TAXA_FULL_COLUMNS)


def taxa_clean(spark: SparkSession, root: str) -> DataFrame:
    """One row per record and species; writes table TAXONY_CLEAN."""
    return replace_table(taxa_clean_df(taxa_full_df(*taxa_inputs(spark, root))), "TAXONY_CLEAN")


def taxon_warning_counts(spark: SparkSession, root: str) -> DataFrame:
    """Listing records per (warning, confirmed) outcome."""
    full = taxa_full_df(*taxa_inputs(spark, root))
    return full.groupBy("taxon_warning", "taxon_confirmed").agg(F.count(F.lit(1)).alias("N_RECORDS"))


def duplicate_listing_records(spark: SparkSession, root: str) -> DataFrame:
    """(kod, id) shown more than once on the listing, with the first page id."""
    records = listing_records_df(taxa_inputs(spark, root)[0])
    return (
        records.groupBy("kod", "id")
        .agg(F.count(F.lit(1)).alias("N_ROWS"), F.min("page_id").alias("FIRST_PAGE_ID"))
        .filter(F.col("N_ROWS") > 1)
    )


def missing_detail_pages_df(listing_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Distinct listed (kod, id) with no fetched page (NOT_FETCHED) or only
    failed fetches (FAILED)."""
    pairs = listing_records_df(listing_pages).select("kod", "id").distinct()
    fetched = detail_pages.groupBy(F.col("id").alias("__id")).agg(
        F.max(F.col("html").isNotNull()).alias("__ok")
    )
    j = pairs.join(fetched, pairs["id"] == fetched["__id"], "left")
    reason = F.when(F.col("__id").isNull(), F.lit("NOT_FETCHED")).when(~F.col("__ok"), F.lit("FAILED"))
    return j.select("kod", "id", reason.alias("REASON")).filter(F.col("REASON").isNotNull())


def missing_detail_pages(spark: SparkSession, root: str) -> DataFrame:
    """Listed records whose detail page was never fetched or only failed."""
    return missing_detail_pages_df(*taxa_inputs(spark, root))


def taxa_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the clean taxa table with NEUVEDENO names, counts or both."""
    t = taxa_clean_df(taxa_full_df(*taxa_inputs(spark, root)))
    name = F.col("TAXON_CZ") == F.lit(NOT_STATED)
    cnt = F.col("POCET_STROMU_NA_TENTO_TAXON") == F.lit(NOT_STATED)
    return t.agg(
        F.count(F.lit(1)).alias("N_ROWS"),
        F.count_distinct("KOD").alias("N_RECORDS"),
        F.count_if(name).alias("N_NAME_NEUVEDENO"),
        F.count_if(cnt).alias("N_COUNT_NEUVEDENO"),
        F.count_if(name & cnt).alias("N_BOTH"),
    )


def trees_clean_plan(spark: SparkSession, root: str) -> DataFrame:
    """The final tree table as a lazy plan (no table written)."""
    from ecoframe.plans.trees import (
        municipalities_gps_df,
        municipality_inputs,
        tree_inputs,
        trees_sjtsk_df,
        trees_wgs84_df,
    )

    wgs = trees_wgs84_df(trees_sjtsk_df(tree_inputs(spark, root)))
    taxa = taxa_clean_df(taxa_full_df(*taxa_inputs(spark, root)))
    return trees_clean_df(wgs, taxa, municipalities_gps_df(*municipality_inputs(spark, root)))


def final_trees(spark: SparkSession, root: str, trees: DataFrame | None) -> DataFrame:
    """``trees`` if given, such as the stored table of :func:`trees_clean`; else the tree table made anew.

    Making it parses all stored web pages, so a caller of several summaries should
    store the table once and pass it to each.
    """
    return trees_clean_plan(spark, root) if trees is None else trees


def trees_clean(spark: SparkSession, root: str) -> DataFrame:
    """The final memorial-tree table; writes table PAMATNE_STROMY_CLEAN."""
    return replace_table(trees_clean_plan(spark, root), "PAMATNE_STROMY_CLEAN")


def trees_of_species(spark: SparkSession, root: str, text: str = "lípa", trees: DataFrame | None = None) -> DataFrame:
    """Memorial trees whose Czech or Latin species name contains ``text``, in any case, with their positions."""
    wanted = F.upper(F.lit(text))
    named = F.contains(F.upper("TAXON_CZ"), wanted) | F.contains(F.upper("TAXON_LAT"), wanted)
    rows = final_trees(spark, root, trees).where(named).dropDuplicates(["KOD", "TAXON_CZ", "TAXON_LAT"])
    return rows.select("KOD", "TAXON_CZ", "TAXON_LAT", "NAZEV", "LAT_WGS84_STROM", "LONG_WGS84_STROM")


def taxon_counts(spark: SparkSession, root: str, trees: DataFrame | None = None) -> DataFrame:
    """Rows per species of the final tree table, most common first."""
    t = final_trees(spark, root, trees)
    return (
        t.groupBy("TAXON_CZ")
        .agg(F.count(F.lit(1)).alias("N_ROWS"))
        .orderBy(F.col("N_ROWS").desc(), F.col("TAXON_CZ").asc_nulls_last())
    )


def taxon_counts_like(spark: SparkSession, root: str, pattern: str = "LÍPA", trees: DataFrame | None = None) -> DataFrame:
    """Rows per species whose Czech name contains ``pattern`` (binary match)."""
    t = final_trees(spark, root, trees).filter(F.col("TAXON_CZ").contains(pattern))
    return (
        t.groupBy("TAXON_CZ")
        .agg(F.count(F.lit(1)).alias("N_ROWS"))
        .orderBy(F.col("N_ROWS").desc(), F.col("TAXON_CZ").asc())
    )


def trees_per_municipality(spark: SparkSession, root: str, trees: DataFrame | None = None) -> DataFrame:
    """Objects and distinct named species per municipality position."""
    t = final_trees(spark, root, trees)
    species = F.when(F.col("TAXON_CZ") != F.lit(NOT_STATED), F.col("TAXON_CZ"))
    return t.groupBy("OBEC", "LAT_WGS84_OBEC", "LONG_WGS84_OBEC").agg(
        F.count_distinct("KOD").alias("N_OBJECTS"), F.count_distinct(species).alias("N_SPECIES")
    )


def species_by_region(spark: SparkSession, root: str, trees: DataFrame | None = None) -> DataFrame:
    """Memorial-tree objects and trees per region and species of the final
    tree table; species rows labelled NEUVEDENO and objects without species
    form their own groups."""
    t = final_trees(spark, root, trees)
    return t.groupBy("KRAJ", "TAXON_CZ").agg(
        F.count_distinct("KOD").alias("N_OBJECTS"),
        F.coalesce(F.sum(parse_int("POCET_STROMU_NA_TENTO_TAXON")), F.lit(0).cast("long")).alias("N_TREES"),
    )
