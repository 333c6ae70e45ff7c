"""Summaries of the page-derived tables against plain-Python counts over
their (separately checked) input tables."""

import os
from collections import Counter, defaultdict

import pytest

from ecoframe.plans import taxa

ROOTS = ["sf0.001", "odd"]


def root_of(sf):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.mark.parametrize("sf", ROOTS)
def test_tree_table_summaries(spark, sf):
    root = root_of(sf)
    rows = taxa.trees_clean_plan(spark, root).select(
        "KOD", "TAXON_CZ", "OBEC", "LAT_WGS84_OBEC", "LONG_WGS84_OBEC"
    ).collect()
    counts = Counter(r["TAXON_CZ"] for r in rows)
    got = [(r["TAXON_CZ"], r["N_ROWS"]) for r in taxa.taxon_counts(spark, root).collect()]
    assert got == sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    like = {k: v for k, v in counts.items() if k is not None and "LÍPA" in k}
    got = [(r["TAXON_CZ"], r["N_ROWS"]) for r in taxa.taxon_counts_like(spark, root).collect()]
    assert got == sorted(like.items(), key=lambda kv: (-kv[1], kv[0]))
    objects, species = defaultdict(set), defaultdict(set)
    for r in rows:
        key = (r["OBEC"], r["LAT_WGS84_OBEC"], r["LONG_WGS84_OBEC"])
        if r["KOD"] is not None:
            objects[key].add(r["KOD"])
        if r["TAXON_CZ"] not in (None, "NEUVEDENO"):
            species[key].add(r["TAXON_CZ"])
    got = {(r["OBEC"], r["LAT_WGS84_OBEC"], r["LONG_WGS84_OBEC"]): (r["N_OBJECTS"], r["N_SPECIES"])
           for r in taxa.trees_per_municipality(spark, root).collect()}
    assert got == {k: (len(objects[k]), len(species[k])) for k in {(r["OBEC"], r["LAT_WGS84_OBEC"], r["LONG_WGS84_OBEC"]) for r in rows}}


@pytest.mark.parametrize("sf", ROOTS)
def test_listing_and_taxa_summaries(spark, sf):
    root = root_of(sf)
    full = taxa.taxa_full_df(*taxa.taxa_inputs(spark, root)).collect()
    want = Counter((r["taxon_warning"], r["taxon_confirmed"]) for r in full)
    got = {(r["taxon_warning"], r["taxon_confirmed"]): r["N_RECORDS"] for r in taxa.taxon_warning_counts(spark, root).collect()}
    assert got == dict(want)

    records = taxa.listing_records_df(taxa.taxa_inputs(spark, root)[0]).collect()
    pairs = defaultdict(list)
    for r in records:
        pairs[(r["kod"], r["id"])].append(r["page_id"])
    want = {k: (len(v), min(v)) for k, v in pairs.items() if len(v) > 1}
    got = {(r["kod"], r["id"]): (r["N_ROWS"], r["FIRST_PAGE_ID"]) for r in taxa.duplicate_listing_records(spark, root).collect()}
    assert got == want

    clean = taxa.taxa_clean_df(taxa.taxa_full_df(*taxa.taxa_inputs(spark, root))).collect()
    name = [r["TAXON_CZ"] == "NEUVEDENO" for r in clean]
    cnt = [r["POCET_STROMU_NA_TENTO_TAXON"] == "NEUVEDENO" for r in clean]
    p = taxa.taxa_missing_profile(spark, root).first()
    assert tuple(p) == (len(clean), len({r["KOD"] for r in clean if r["KOD"] is not None}), sum(name), sum(cnt),
                        sum(a and b for a, b in zip(name, cnt)))
