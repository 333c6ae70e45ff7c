"""Page-derived jobs on the given tables against a plain-Python version of
the same rules (using the same HTML parser, which test_pages checks)."""

import os
import re

import pyarrow.parquet as pq
import pytest

from ecoframe.functions.html import parse_table_rows
from ecoframe.plans import taxa

ROOTS = ["sf0.001", "odd"]
INT = re.compile(r"[+-]?[0-9]+")


def root_of(sf):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def py_listing(root):
    pages = pq.read_table(os.path.join(root, "tree_listing_pages.parquet")).to_pylist()
    out = []
    for p in pages:
        rows = parse_table_rows(p["html"]) or []
        for i, r in enumerate(rows, 1):
            cells, hrefs = r["cells"], r["hrefs"]
            if len(cells) < 7 or hrefs[1] is None or "ID=" not in hrefs[1]:
                continue
            out.append((p["page_id"], i, cells[2], hrefs[1].split("ID=")[1], cells[3], cells[6] or None, p["page_offset"]))
    return out


def py_detail(root):
    pages = pq.read_table(os.path.join(root, "tree_detail_pages.parquet")).to_pylist()
    latest, out = {}, {}
    for p in pages:
        if p["id"] not in latest or p["fetched_at"] > latest[p["id"]]["fetched_at"]:
            latest[p["id"]] = p
    for p in pages:
        if p["html"] is None:
            continue
        kept = []
        for r in parse_table_rows(p["html"], form_name="frm_strom_druhy", prefer_tbody=True) or []:
            c = r["cells"]
            if len(c) < 3 or (c[0] == "" and c[1] == ""):
                continue
            kept.append((c[0], c[1], int(c[2]) if INT.fullmatch(c[2]) else 0))
        out[(p["id"], p["fetched_at"])] = kept
    return latest, out


@pytest.mark.parametrize("sf", ROOTS)
def test_listing_records(spark, sf):
    root = root_of(sf)
    expected = sorted(r[:6] for r in py_listing(root))
    got = sorted(tuple(r) for r in taxa.listing_records(spark, root).collect())
    assert got == expected


@pytest.mark.parametrize("sf", ROOTS)
def test_detail_taxa(spark, sf):
    root = root_of(sf)
    _, pages = py_detail(root)
    expected = sorted((pid, i, *t) for (pid, _), kept in pages.items() for i, t in enumerate(kept, 1))
    assert sorted(tuple(r) for r in taxa.detail_taxa(spark, root).collect()) == expected


@pytest.mark.parametrize("sf", ROOTS)
def test_taxa_full_and_clean(spark, sf):
    root = root_of(sf)
    latest, pages = py_detail(root)
    full = []
    for page_id, row_no, kod, id_, nazev, pocet, _ in py_listing(root):
        page = latest.get(id_)
        kept = pages.get((id_, page["fetched_at"]), []) if page is not None and page["html"] is not None else []
        total = sum(t[2] for t in kept)
        declared = int(pocet) if pocet is not None and INT.fullmatch(pocet) else None
        warn = []
        if len(kept) > 1:
            warn.append("MULTIPLE_TAXON")
        if declared is not None and total != declared:
            warn.append("COUNT_MISMATCH")
        full.append((kod, id_, nazev, "; ".join(t[0] for t in kept), "; ".join(t[1] for t in kept),
                     "; ".join(str(t[2]) for t in kept), total, declared,
                     None if declared is None else total == declared, "+".join(warn) or "OK"))
    got_full = [tuple(r) for r in taxa.taxa_full(spark, root).collect()]
    assert sorted(map(repr, got_full)) == sorted(map(repr, full))

    clean = []
    for kod, id_, nazev, cz, lat, cnt, total, declared, confirmed, warn in full:
        if cz == "" or lat == "":
            cz = lat = "NEUVEDENO"
        parts = [cz.split(";"), lat.split(";"), cnt.split(";")]
        for a, b, c in zip(*parts):
            n, s = c.strip(" "), str(total)
            if n in ("", "0") or s in ("", "0"):
                n = s = "NEUVEDENO"
            clean.append((kod, id_, nazev, a.strip(" "), b.strip(" "), n, s, declared, confirmed, warn))
    got = [tuple(r) for r in taxa.taxa_clean(spark, root).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, clean))
