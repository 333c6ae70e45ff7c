"""Extraction from stored pages of the tree website, on made-up pages."""

import datetime as dt
import tracemalloc

import pyarrow as pa

from ecoframe.functions.html import parse_pages, parse_table_rows
from ecoframe.plans import taxa
from rows import table

T0 = dt.datetime(2025, 3, 3, 12, 0, 0)


def listing_page(rows_html: str) -> str:
    return (
        "<html><body><table class='filtr'><tr><td>a</td><td>b</td><td>c</td><td>d</td><td>e</td><td>f</td><td>g</td></tr></table>"
        "<table class='table-body wide'><tr><th>#</th><th>Detail</th><th>Kód</th></tr>" + rows_html + "</table></body></html>"
    )


def record(n, href, kod, name, count, cells=7):
    link = f"<a href='{href}'>detail</a>" if href is not None else "detail"
    tds = [f"{n}.", link, f" {kod} ", name, "jednotlivý strom", "Obec", count][:cells]
    return "<tr>" + "".join(f"<td>{c}</td>" for c in tds) + "</tr>"


def detail_page(species_rows, form=True, tbody=True):
    body = "".join(f"<tr><td>{cz}</td><td>{lat}</td><td>{cnt}</td></tr>" for cz, lat, cnt in species_rows)
    head = "<tr><th>Druh česky</th><th>Druh latinsky</th><th>Počet</th></tr>"
    inner = f"<thead>{head}</thead><tbody>{body}</tbody>" if tbody else head + body
    tbl = f"<table class='table-body'>{inner}</table>"
    info = "<table class='table-body info'><tr><td>Kód</td><td>1</td><td>x</td></tr></table>"
    return f"<html><body>{info}" + (f"<form name='frm_strom_druhy'>{tbl}</form>" if form else "<p>none</p>") + "</body></html>"


def test_cell_text_and_links():
    rows = parse_table_rows(listing_page(record(1, "p?SHOW_ONE=1&amp;ID=7", "100", "Dub <b>letní</b> &amp; lípa", "1")))
    assert rows[0] == {"cells": [], "hrefs": []}
    assert rows[1]["cells"][3] == "Dubletní& lípa"
    assert rows[1]["hrefs"][1] == "p?SHOW_ONE=1&ID=7"
    assert parse_table_rows("<p>error page</p>") is None
    assert parse_table_rows(None) is None


def test_listing_records_rules(spark):
    html = listing_page(
        record(1, "p?SHOW_ONE=1&ID=7", "100", "Dub <b>letní</b>", "1")
        + record(2, "p?ID=8&x=1", "101", "Lípa", "")
        + record(3, "p?x=1", "102", "No id", "1")
        + record(4, None, "103", "No link", "1")
        + record(5, "p?ID=9", "104", "Six cells", "1", cells=6)
        + record(6, "p?ID=10ID=11", "105", "Two ids", " 3 ")
    )
    pages = table(spark, "tree_listing_pages", [
        {"page_id": 5, "page_offset": 0, "fetched_at": T0, "html": html},
        {"page_id": 6, "page_offset": 25, "fetched_at": T0, "html": "<html>error</html>"},
    ])
    rows = [tuple(r) for r in taxa.listing_records_df(pages).orderBy("ROW_NO").collect()]
    assert rows == [
        (5, 2, "100", "7", "Dubletní", "1"),
        (5, 3, "101", "8&x=1", "Lípa", None),
        (5, 7, "105", "10", "Two ids", "3"),
    ]


def _pages(spark):
    listing = listing_page(
        record(1, "p?ID=1", "A1", "One species", "3")
        + record(2, "p?ID=2", "A2", "Two species", "3")
        + record(3, "p?ID=3", "A3", "Never fetched", "")
        + record(4, "p?ID=4", "A4", "Failed fetch", "1")
        + record(5, "p?ID=5", "A5", "No form", "1")
        + record(6, "p?ID=1", "A1", "One species", "3")
    )
    lp = table(spark, "tree_listing_pages", [{"page_id": 1, "page_offset": 0, "fetched_at": T0, "html": listing}])
    dp = table(spark, "tree_detail_pages", [
        {"id": "1", "fetched_at": T0, "html": detail_page([("lípa malolistá", "Tilia cordata", "3")])},
        {"id": "2", "fetched_at": T0, "html": detail_page([("dub", "Quercus", "1"), ("", "", "5"), ("buk", "", "cca 5"), ("jasan", "Fraxinus", "1")], tbody=False)},
        {"id": "4", "fetched_at": T0, "html": None},
        {"id": "5", "fetched_at": T0, "html": detail_page([("x", "y", "1")], form=False)},
    ])
    return lp, dp


def test_detail_taxa(spark):
    _, dp = _pages(spark)
    rows = sorted(tuple(r) for r in taxa.detail_taxa_df(dp).collect())
    assert rows == [
        ("1", 1, "lípa malolistá", "Tilia cordata", 3),
        ("2", 1, "dub", "Quercus", 1),
        ("2", 2, "buk", "", 0),
        ("2", 3, "jasan", "Fraxinus", 1),
    ]


def test_taxa_full_checks_counts(spark):
    lp, dp = _pages(spark)
    rows = {}
    for r in taxa.taxa_full_df(lp, dp).collect():
        rows.setdefault(r["kod"], []).append(r)
    assert len(rows["A1"]) == 2
    one = rows["A1"][0]
    assert (one["taxon_cz"], one["taxon_cnt"], one["taxon_cnt_sum"], one["taxon_confirmed"], one["taxon_warning"]) == (
        "lípa malolistá", "3", 3, True, "OK")
    two = rows["A2"][0]
    assert two["taxon_cz"] == "dub; buk; jasan" and two["taxon_lat"] == "Quercus; ; Fraxinus"
    assert (two["taxon_cnt_sum"], two["taxon_confirmed"], two["taxon_warning"]) == (2, False, "MULTIPLE_TAXON+COUNT_MISMATCH")
    never = rows["A3"][0]
    assert (never["taxon_cz"], never["taxon_cnt_sum"], never["pocet_skutecny"], never["taxon_confirmed"], never["taxon_warning"]) == (
        "", 0, None, None, "OK")
    failed = rows["A4"][0]
    assert (failed["taxon_confirmed"], failed["taxon_warning"]) == (False, "COUNT_MISMATCH")


def test_taxa_clean_labels_missing_values(spark):
    lp, dp = _pages(spark)
    rows = {}
    for r in taxa.taxa_clean_df(taxa.taxa_full_df(lp, dp)).collect():
        rows.setdefault(r["KOD"], []).append(tuple(r)[3:7])
    assert rows["A3"] == [("NEUVEDENO", "NEUVEDENO", "NEUVEDENO", "NEUVEDENO")]
    # The packed Latin list is not '' as a whole, so names pair by position;
    # the zero count of the second species labels both of its counts.
    assert rows["A2"] == [("dub", "Quercus", "1", "2"), ("buk", "", "NEUVEDENO", "NEUVEDENO"), ("jasan", "Fraxinus", "1", "2")]
    assert len(rows["A1"]) == 2 and rows["A1"][0] == ("lípa malolistá", "Tilia cordata", "3", "3")


def test_missing_detail_pages(spark):
    lp, dp = _pages(spark)
    reasons = {r["kod"]: r["REASON"] for r in taxa.missing_detail_pages_df(lp, dp).collect()}
    assert reasons == {"A3": "NOT_FETCHED", "A4": "FAILED"}


def test_latest_fetch_wins(spark):
    dp = table(spark, "tree_detail_pages", [
        {"id": "1", "fetched_at": T0, "html": detail_page([("dub", "Quercus", "1")])},
        {"id": "1", "fetched_at": T0 + dt.timedelta(days=3), "html": detail_page([("buk", "Fagus", "2")])},
        {"id": "2", "fetched_at": T0, "html": detail_page([("jilm", "Ulmus", "1")])},
        {"id": "2", "fetched_at": T0 + dt.timedelta(days=1), "html": None},
    ])
    got = {r["id"]: r["taxa"] for r in taxa.latest_page_taxa(dp).collect()}
    assert [t["taxon_cz"] for t in got["1"]] == ["buk"]
    assert got["2"] is None


def test_deeply_nested_and_scripted_cells():
    # Made-up malformed page: thousands of unclosed tags inside one cell.
    deep = "<table class='table-body'><tr><td>" + "<b>" * 5000 + "x" + "</td><td>y</td><td>z</td></tr></table>"
    assert parse_table_rows(deep)[0]["cells"] == ["x", "y", "z"]
    rows = parse_table_rows("<table class='table-body'><tr><td>a<script>var x=1;</script> b <!-- c --></td></tr></table>")
    assert rows == [{"cells": ["ab"], "hrefs": [None]}]


def test_marked_sections_do_not_stop_parsing():
    # Made-up page with markup the standard parser rejects.
    page = "<![foo[ x ]]><table class='table-body'><tr><td><![ bogus ]]>x</td><td>y</td></tr></table>"
    assert parse_table_rows(page) == [{"cells": ["<![ bogus ]]>x", "y"], "hrefs": [None, None]}]


def test_memory_of_parsing_does_not_grow_with_the_number_of_pages():
    row = [("dub letní", "Quercus robur", str(n)) for n in range(20)]

    def peak(count):
        pages = pa.array([detail_page(row), None] * (count // 2))
        tracemalloc.start()
        rows = parse_pages(pages, form_name="frm_strom_druhy", prefer_tbody=True)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows.to_pylist() == [parse_table_rows(p, form_name="frm_strom_druhy", prefer_tbody=True) for p in pages.to_pylist()]
        return most

    assert peak(1000) < 1.5 * peak(200)
