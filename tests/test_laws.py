"""Invariants that hold between the jobs' results on the given tables."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from ecoframe.plans import pressure, taxa, trees

ROOTS = ["sf0.001", "odd"]


def root_of(sf):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.mark.parametrize("sf", ROOTS)
def test_coordinate_conservation(spark, sf):
    c = trees.coordinate_conservation(spark, root_of(sf)).first()
    assert c["N_GRID_MISSING"] == c["N_WGS84_MISSING"]
    assert c["N_GRID_MISSING"] >= c["N_SOURADNICE_EMPTY"] + c["N_FIRST_BLOCK_EMPTY"]


@pytest.mark.parametrize("sf", ROOTS)
def test_positions_fall_in_the_country(spark, sf):
    w = trees.trees_wgs84(spark, root_of(sf)).filter(F.col("lat").isNotNull())
    b = w.agg(F.min("lat"), F.max("lat"), F.min("long"), F.max("long")).first()
    if w.count():
        assert 47.5 < b[0] and b[1] < 51.5 and 11.5 < b[2] and b[3] < 19.5


@pytest.mark.parametrize("sf", ROOTS)
def test_taxa_laws(spark, sf):
    root = root_of(sf)
    p = taxa.taxa_missing_profile(spark, root).first()
    assert p["N_BOTH"] <= p["N_NAME_NEUVEDENO"] and p["N_BOTH"] <= p["N_COUNT_NEUVEDENO"]
    records = taxa.listing_records_df(spark.read.parquet(os.path.join(root, "tree_listing_pages.parquet")))
    full = taxa.taxa_full_df(*taxa.taxa_inputs(spark, root))
    assert full.count() == records.count()
    counts = taxa.taxon_warning_counts(spark, root).agg(F.sum("N_RECORDS")).first()[0] or 0
    assert counts == records.count()
    clean = taxa.trees_clean_plan(spark, root)
    assert clean.select("KOD").distinct().count() == trees.trees_sjtsk_df(trees.tree_inputs(spark, root)).count()


def test_listing_csv_written_in_order(spark, sample_root):
    records = taxa.listing_records(spark, sample_root)
    base = spark.sparkContext.getCheckpointDir().replace("file:", "")
    folders = sorted(glob.glob(os.path.join(base, "stromy_kod_id_nazev_pocet-*")), key=os.path.getmtime)
    csv = spark.read.option("header", True).csv(folders[-1])
    assert csv.columns == ["kod", "id", "nazev", "pocet_skutecny"]
    assert csv.count() == records.count()


@pytest.mark.parametrize("sf", ROOTS)
def test_most_pressured_is_top_of_index(spark, sf):
    root = root_of(sf)
    top = pressure.most_pressured_habitat_sites(spark, root).collect()
    idx = pressure.pressure_index(spark.read.parquet(os.path.join(root, "site_overlays.parquet")), "EVL")
    best = sorted((-r["TLAK_INDEX"], r["SITECODE"], r["NAZEV"]) for r in idx.collect() if r["TLAK_INDEX"] is not None)[:10]
    assert [(-b[0], b[1]) for b in best] == [(r["TLAK_INDEX"], r["SITECODE"]) for r in top]


@pytest.mark.parametrize("sf", ROOTS)
def test_species_by_region_matches_brute_force(spark, sf):
    import re

    root = root_of(sf)
    rows = taxa.trees_clean_plan(spark, root).select("KRAJ", "TAXON_CZ", "KOD", "POCET_STROMU_NA_TENTO_TAXON").collect()
    objects, counts = {}, {}
    for r in rows:
        key = (r["KRAJ"], r["TAXON_CZ"])
        objects.setdefault(key, set()).add(r["KOD"])
        c = r["POCET_STROMU_NA_TENTO_TAXON"]
        counts[key] = counts.get(key, 0) + (int(c) if c is not None and re.fullmatch(r"[+-]?[0-9]+", c) else 0)
    got = {(r["KRAJ"], r["TAXON_CZ"]): (r["N_OBJECTS"], r["N_TREES"]) for r in taxa.species_by_region(spark, root).collect()}
    assert got == {k: (len({x for x in v if x is not None}), counts[k]) for k, v in objects.items()}


def test_changed_rows_counts_repeats_and_nulls(spark):
    from ecoframe.operators.quality import changed_rows

    a = spark.createDataFrame([(1, None), (1, None), (2, "x"), (4, "z")], "k int, v string")
    b = spark.createDataFrame([(1, None), (3, "y"), (4, "z")], "k int, v string")
    assert sorted(tuple(r) for r in changed_rows(a, b).collect()) == [(1, None, 2, 1), (2, "x", 1, 0), (3, "y", 0, 1)]


@pytest.mark.parametrize("sf", ROOTS)
def test_trees_clean_fan_out(spark, sf):
    """Each register object appears once per species row (at least once),
    times its municipality matches (at least once)."""
    root = root_of(sf)
    objects = trees.trees_sjtsk_df(trees.tree_inputs(spark, root)).select("Kod", "OBEC_S_ROZSIRENOU_PUSOBNOSTI").collect()
    taxa_rows = {}
    for r in taxa.taxa_clean_df(taxa.taxa_full_df(*taxa.taxa_inputs(spark, root))).select("KOD").collect():
        taxa_rows[r["KOD"]] = taxa_rows.get(r["KOD"], 0) + 1
    muni = {}
    for r in trees.municipalities_gps_df(*trees.municipality_inputs(spark, root)).collect():
        muni[r["OBEC_S_ROZSIRENOU_PUSOBNOSTI"]] = muni.get(r["OBEC_S_ROZSIRENOU_PUSOBNOSTI"], 0) + 1
    expected = sum(max(1, taxa_rows.get(o["Kod"], 0)) * max(1, muni.get(o["OBEC_S_ROZSIRENOU_PUSOBNOSTI"], 0)) for o in objects)
    clean = taxa.trees_clean_plan(spark, root)
    assert clean.count() == expected
    kods = {o["Kod"] for o in objects}
    assert {r["KOD"] for r in clean.select("KOD").distinct().collect()} == {k.strip(" ").upper() if k else k for k in kods}
