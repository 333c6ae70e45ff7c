"""Archives written by Spark and read back, against plain Python."""

import base64
import hashlib

from ecoframe.llm.warc import read_archives, resolved, write_archives

COLUMNS = "record_id string, target_uri string, payload binary, order long"
# Made-up pages: one without content, two with equal content, one without an address.
PAGES = [("urn:1", "http://a.example/1", b"<p>one</p>", 1), ("urn:2", "http://a.example/2", None, 2), ("urn:3", None, b"<p>one</p>", 3), ("urn:4", "http://a.example/4", b"", 4), ("urn:5", "http://a.example/5", "ž".encode() * 90_000, 5)]


def test_few_pages_over_many_partitions(spark):
    pages = spark.createDataFrame(PAGES, COLUMNS).repartition(16)
    got = {r["record_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in resolved(read_archives(write_archives(pages, "2026-01-01T00:00:00Z"))).collect()}
    last = {}
    for name, _, payload, _ in PAGES:
        last[payload or b""] = name
    expected = {}
    for name, _, payload, _ in PAGES:
        payload = payload or b""
        held = last[payload]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[name] = (len(payload), digest, "response", None) if held == name else (len(payload), digest, "revisit", held)
    assert got == expected


def test_no_pages(spark):
    assert resolved(read_archives(write_archives(spark.createDataFrame([], COLUMNS), "2026-01-01T00:00:00Z"))).count() == 0
