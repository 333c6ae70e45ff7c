"""Reports on impacts, releases and the listing against rows worked out by hand."""

import csv
import os

import pytest

from ecoframe.plans import emissions, taxa
from rows import table


@pytest.fixture(scope="module")
def clean(spark):
    """A site listed twice in the register, with one impact many times; a site not listed; an unlisted code."""
    rows = [("CZ1", " a01 ", "N", "HIGH")] * 50 + [("CZ1", "B01", "P", None), ("CZ2", "A01", "N", "LOW"), ("AT9", "A01", "N", "LOW"), ("CZ2", "X", "N", "LOW")]
    seen = table(spark, "site_impacts", [dict(zip(["SITECODE", "IMPACTCODE", "IMPACT_TYPE", "INTENSITY"], r)) for r in rows])
    codes = table(spark, "impact_codes", [{"code": c, "level1_code": c[0], "description_use_for_reporting": c} for c in ("A01", "B01", "C01")])
    sites = table(spark, "natura_sites", [{"SITECODE": "CZ1"}, {"SITECODE": "CZ1"}, {"SITECODE": "CZ2"}])
    return seen, codes, sites


def test_changes_skip_years_without_an_amount(spark):
    rows = [("2001", "1,5", "t/rok"), ("2001", "500", "kg/rok"), ("2003", "", "kg/rok"), ("2004", "1000", "kg/rok"), ("2005", "0", "kg/rok"), ("2006", "7", "g/rok"), ("2007", "3", "kg/rok")]
    releases = [
        {"ICP": "1", "Nazev_latky": "x", "Nazev_typu_uniku": emissions.AIR, "Rok": y, "Mnozstvi_celkem": m, "Jednotka": u} for y, m, u in rows
    ]
    found = emissions.facility_release_changes_df(table(spark, "emission_releases", releases)).orderBy("Rok").collect()
    assert [tuple(r)[2:] for r in found] == [
        ("2001", 2000.0, None, None, None),
        ("2003", None, "2001", 2000.0, None),
        ("2004", 1000.0, "2001", 2000.0, 0.5),
        ("2005", 0.0, "2004", 1000.0, 0.0),
        ("2006", None, "2005", 0.0, None),
        ("2007", 3.0, "2005", 0.0, None),
    ]


def test_exported_listing(spark, sample_root, tmp_path):
    path = str(tmp_path / "listing")
    records = taxa.listing_records(spark, sample_root, path)
    offsets = {r["page_id"]: r["page_offset"] for r in taxa.taxa_inputs(spark, sample_root)[0].collect()}
    want = sorted(records.collect(), key=lambda r: (offsets[r["page_id"]], r["page_id"], r["ROW_NO"]))
    read = []
    for name in sorted(n for n in os.listdir(path) if n.endswith(".csv")):
        with open(os.path.join(path, name), encoding="utf-8", newline="") as f:
            read += list(csv.reader(f))[1:]
    assert read == [[r["kod"], r["id"], r["nazev"], r["pocet_skutecny"] or ""] for r in want]
    check = taxa.listing_export_check(spark, sample_root).first()
    assert tuple(check) == (len(want), len(want), 0, 0)


def test_species_in_any_case(spark, sample_root):
    found = [sorted(map(str, taxa.trees_of_species(spark, sample_root, t).collect())) for t in ("lípa", "LÍPA")]
    assert found[0] and found[0] == found[1]
    assert taxa.trees_of_species(spark, sample_root, "%").count() == 0
