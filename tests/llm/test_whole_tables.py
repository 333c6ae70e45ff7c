"""Corpus jobs over a whole folder of tables with odd rows, against plain Python."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ecoframe.llm import decontamination, exact_dedup, jaccard, language, sharding
from ecoframe.llm.common import documents
from ecoframe.sources.tables import read_input

LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def rows(spark, odd_root):
    return [(r["doc_id"], r["text"]) for r in documents(spark, odd_root).select("doc_id", "text").collect()]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("part", [decontamination.BENCHMARK_CHARS, 20_000])
def test_benchmark_windows(spark, odd_root, rows, part, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_CHARS", part)

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    owners = defaultdict(set)
    for item in read_input(spark, odd_root, "benchmark").collect():
        held = words(item["text"])
        for at in range(max(1, len(held) - 9) if held else 0):
            owners[tuple(held[at : at + 10])].add(item["item_id"])
    lengths = {len(w) for w in owners}
    expected = Counter()
    for doc, text in rows:
        held, hit, items = words(text), set(), set()
        for n in lengths:
            for at in range(len(held) - n + 1):
                if found := owners.get(tuple(held[at : at + n])):
                    hit.update(range(at, at + n))
                    items |= found
        names = sorted(str(i) for i in items if i is not None)
        expected[doc, len(held), len(hit), len(names), sha256(",".join(names)), bool(hit)] += 1
    assert Counter(map(tuple, decontamination.contaminated_documents(spark, odd_root).collect())) == expected
    assert any(row[-1] for row in expected)


def test_latest_copy_stays(spark, odd_root, rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[(text or "").translate(LOWER)].append(doc)
    expected = Counter()
    for text, ids in groups.items():
        last = max((i for i in ids if i is not None), default=None)
        expected.update((i, last, len(ids), i == last, sha256(text)) for i in ids)
    found = exact_dedup.document_copies(spark, odd_root).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert Counter(map(tuple, found.collect())) == expected


def test_even_shards(spark, odd_root, rows):
    found = sharding.document_shards(spark, odd_root).collect()
    expected = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == expected
    slots = [sorted(r["slot"] for r in found if r["shard"] == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    missing = {i for i, t in rows if t is None} - {i for i, t in rows if t is not None}
    assert len({r["shard"] for r in found if r["doc_id"] in missing}) == 1


def test_near_copy_without_id(spark):
    words = [f"w{i}" for i in range(100)]
    docs = spark.createDataFrame([(None, " ".join(words)), (7, " ".join([*words, "end"])), (8, "apart")], "doc_id long, text string")
    assert {(r["doc_id"], r["component_id"]) for r in jaccard.similarity_groups(docs).collect()} == {(None, 7), (7, 7), (8, 8)}


def test_markup(spark):
    # Made-up pages.
    pages = ['<!DOCTYPE html><HTML class="x" lang="de-AT"><style>p{}</style><p>Gr&uuml;n <!-- <b>no</b> -->ja</p><script>"<p>"</script>', "<p>plain", "", None]
    rows = spark.createDataFrame([(p,) for p in pages], "html string").select(language.declared_language("html"), F.trim(language.visible_text("html"))).collect()
    assert [(r[0], r[1] and r[1].split()) for r in rows] == [("de", ["Gr", "n", "ja"]), ("", ["plain"]), ("", ""), (None, None)]


def test_pages(spark, sample_root):
    found = language.page_languages(spark, sample_root)
    pages = read_input(spark, sample_root, "pages").select("page_id", language.declared_language("html").alias("declared"))
    assert found.count() == pages.count()
    assert found.join(pages, "page_id").where("language = declared").count() >= 0.95 * pages.count()
