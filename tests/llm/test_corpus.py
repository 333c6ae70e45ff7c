"""Corpus operators against brute force on small made-up texts with odd rows."""

import hashlib
import io
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ecoframe.llm import bpe, decontamination, exact_dedup, jaccard, language, line_dedup, pseudonyms, sharding, warc
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, shard string, id string"


def sentence(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeou") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = sentence(1, 200)
    words = base.split()
    near = " ".join([*words[:100], "changed", *words[101:]])
    return [
        (1, base), (2, base.upper()), (3, near), (4, None), (5, ""), (6, " \n\t "), (7, "one"), (7, "one"), (8, "Ünï-code 1"),
        (9, sentence(2, 3000)), (10, sentence(3, 60) + "\n" + sentence(4, 70)), (11, "other\n" + sentence(4, 70)), (None, "no id"),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last columns clash with names that operators use inside.
    return spark.createDataFrame([(i, t, "en", "a.example", "x", "y") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups(docs, empty, texts):
    for content_hash in (F.md5, lambda c: F.lit("every hash collides")):
        rows = exact_dedup.exact_duplicates(docs, content_hash=content_hash).collect()
        assert len(rows) == len(texts)
        kept = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in rows}
        assert {(1, 1, 2, True), (2, 1, 2, False), (4, 4, 2, True), (5, 4, 2, False), (7, 7, 2, True), (3, 3, 1, True)} <= kept
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_similar_groups(docs, empty):
    rows = {r["doc_id"]: r for r in jaccard.similarity_groups(docs).collect()}
    assert [rows[i]["component_id"] for i in (1, 2, 3)] == [1, 1, 1]
    assert all(rows[i]["component_id"] == i for i in (4, 5, 6, 7, 8, 9))
    assert [rows[i]["n_shingles"] for i in (4, 5, 6, 7, 1)] == [0, 0, 0, 1, 196]
    assert jaccard.similarity_groups(empty).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_one_of_their_rarest_ngrams(percent):
    rng = np.random.default_rng(percent)
    counts = rng.integers(0, 9, jaccard.BUCKETS)
    for _ in range(300):
        n = int(rng.integers(3, 400))
        both = rng.integers(0, 2**64, n, np.uint64)
        extra = int(n * (100 - percent) / percent)
        cut = int(rng.integers(0, extra + 1))
        more = rng.integers(0, 2**64, extra, np.uint64)
        a, b = np.unique(np.concatenate([both, more[:cut]])), np.unique(np.concatenate([both, more[cut:]]))
        if len(a) + len(b) > 2 * n:
            assert np.intersect1d(jaccard.rarest(a, counts, percent), jaccard.rarest(b, counts, percent)).size


def test_repeated_passages(docs, empty):
    rows = {r["doc_id"]: r for r in line_dedup.without_repeated_passages(docs).collect()}
    assert rows[11]["text"] == "other" and rows[11]["n_lines_removed"] == 1
    assert rows[10]["n_lines_removed"] == 0 and rows[4]["text"] is None and rows[None]["text"] == "no id"
    assert line_dedup.without_repeated_passages(empty).count() == 0
    assert line_dedup.common_blocks([1, 2, 3, 9], [7, 9, 1, 2, 3]) == [[0, 1, 2], [3]]


def test_passage_whose_lines_stood_apart_before(spark):
    a, b = sentence(5, 30), sentence(6, 30)
    rows = spark.createDataFrame([(1, a), (2, b), (3, f"{a}\n{b}"), (4, f"{a}\n{b}\nend")], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_passages(rows).collect()}
    assert found == {1: a, 2: b, 3: f"{a}\n{b}", 4: "end"}


def test_repeats_are_found_wherever_lines_stand():
    assert line_dedup.common_blocks([1, 2], [1, 9, 2, 1, 2], [30, 30], 50) == [[0, 1]]
    rng = random.Random(7)
    for _ in range(3000):
        kinds = rng.randint(1, 5)
        size = {k: rng.choice([0, 5, 20, 30, 60]) for k in range(kinds)}
        later, *earlier = ([rng.randrange(kinds) for _ in range(rng.randint(1, 9))] for _ in range(3))
        words = [size[k] for k in later]
        runs = [(s, e) for e in range(len(later) + 1) for s in range(e) if sum(words[s:e]) >= 50]
        for other in earlier:
            held = [(s, e) for s, e in runs if any(other[i : i + e - s] == later[s:e] for i in range(len(other)))]
            found = [i for block in line_dedup.common_blocks(later, other, words, 50) for i in block]
            assert found == sorted({i for s, e in held for i in range(s, e)})
            a, b = (line_dedup.run_hashes(np.array(x), np.array([size[k] for k in x]), 50) for x in (later, other))
            assert bool(held) == bool(np.intersect1d(a, b).size)


def test_tokens_equal_the_librarys(docs, texts):
    content = bpe.read_tokenizer()
    model = Tokenizer.from_str(content)
    found = sorted((str(r["doc_id"]), r["ids"], r["decoded"]) for r in bpe.tokenised(docs, content).collect())
    assert found == sorted((str(i), model.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in texts)
    split = bpe.word_splitter(["<|endoftext|>"])
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice([" ", "  ", "\n", "\t", " ", " ", "a", "É", "1", "'s", "!", "🙂", "<|endoftext|>"]) for _ in range(8))
        ids = [i for w in split(text) for i in model.encode(w, add_special_tokens=False).ids]
        assert ids == model.encode(text, add_special_tokens=False).ids, repr(text)


def test_benchmark_passages(spark, docs, empty):
    passage = sentence(2, 3000).split()[50:70]
    bench = spark.createDataFrame([("a", " ".join(passage)), ("b", "ONE"), ("c", None), ("d", "absent words"), (None, "code")], "item_id string, text string")
    rows = {r["doc_id"]: r for r in decontamination.benchmark_hits(docs, bench).withColumn("clean", decontamination.without_spans("text", "found_spans")).collect()}
    assert rows[9]["found_items"] == ["a"] and len(rows[9]["clean"].split()) == 2980
    assert rows[7]["found_items"] == ["b"] and rows[7]["clean"] == ""
    assert rows[8]["found_items"] == [] and rows[8]["clean"] == "Ünï- 1"
    assert rows[1]["found_items"] == [] and rows[4]["n_words"] == 0
    large = spark.createDataFrame([(2**60 + 1, "x"), (None, "y")], "doc_id long, text string").coalesce(1)
    assert {r["doc_id"] for r in decontamination.benchmark_hits(large, bench).collect()} == {2**60 + 1, None}
    assert decontamination.benchmark_hits(empty, bench).count() == 0
    assert decontamination.benchmark_hits(docs, bench.limit(0)).count() == docs.count()


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    text = rng.integers(0, 4, 500)
    phrases = rng.integers(1, 5, (60, 3))
    number, at = decontamination.FmIndex(text).find(phrases)
    want = {(p, i) for p, x in enumerate(phrases.tolist()) for i in range(498) if text[i : i + 3].tolist() == x}
    assert set(zip(number.tolist(), at.tolist())) == want and len(at) == len(want)


def test_shards(docs, empty):
    links = docs.select(F.col("doc_id").alias("id"), F.md5(F.lower("text")).alias("link"))
    rows = sharding.balanced_shards(docs, links, shards=3).collect()
    by = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(3)}
    assert sorted(map(len, by.values())) == [4, 4, 5] and all(v == list(range(len(v))) for v in by.values())
    assert len({r["shard"] for r in rows if r["doc_id"] in (1, 2)}) == 1
    assert sharding.balanced_shards(empty, links.limit(0)).count() == 0


@pytest.mark.parametrize("large", [0, 1300])
def test_linked_rows_stay_together_on_full_shards(spark, large):
    # Pairs of copies fill all shards, beside one group that is larger than two of them.
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < large, -1).otherwise(F.floor(F.col("id") / 2)).cast("string").alias("text"))
    found = sharding.balanced_shards(rows, rows.select(F.col("doc_id").alias("id"), F.col("text").alias("link"))).join(rows, "doc_id")
    groups = {r["text"]: r["n"] for r in found.groupBy("text").agg(F.count_distinct("shard").alias("n")).collect()}
    assert groups.pop("-1", 1) <= 4
    assert sum(n > 1 for n in groups.values()) <= 0.02 * len(groups)
    assert {r["count"] for r in found.groupBy("shard").count().collect()} == {500}


def test_pseudonyms(spark):
    # Invented personal data; the card number and IBAN are published test values.
    values = ["4111111111111111", "GB82 WEST 1234 5698 7654 32", "192.168.10.7", "1984-02-29", "29.02.1984", "+1 (555) 010-9999", "jo.doe@mail.example.com"]
    rows = [(1, f"a {' b '.join(values)} c"), (2, f"x {values[0]}, y"), (3, "nothing in 2024"), (4, None), (5, "")]
    found = {r["doc_id"]: r for r in pseudonyms.pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), "secret").collect()}
    new = found[1]["text"][2:-2].split(" b ")
    assert found[1]["n_replaced"] == 7 and not set(new) & set(values)
    assert [len(v) for v in new[:2]] == [16, 27] and new[5].startswith("+1 (") and new[1].startswith("GB")
    assert found[2]["text"] == f"x {new[0]}, y"
    assert [found[i]["text"] for i in (3, 4, 5)] == ["nothing in 2024", None, ""]
    spread = spark.range(1000).select(pseudonyms.permuted_digits(F.lpad(F.col("id").cast("string"), 3, "0"), F.lit("k")).alias("x"))
    assert spread.distinct().count() == 1000


def test_languages(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    rows = spark.read.parquet(base)
    model = language.train_text_model(rows.where("doc_id % 2 = 0"))
    held_out = rows.where("doc_id % 2 = 1")
    found = language.identified(held_out, model).join(held_out, "doc_id")
    assert found.where("language = lang").count() >= 0.97 * held_out.count()
    # The text says nothing: the address and the declared language decide, and no letters mean no language.
    odd = held_out.select("doc_id", "text", F.lit(None).cast("string").alias("lang"), F.lit("https://a.b.fr/x").alias("url")).where(held_out["lang"] == "fr")
    odd = odd.union(spark.createDataFrame([(-1, "xq", None, "http://a.b.fr/"), (-2, "12", "fr", None), (-3, None, None, None)], "doc_id long, text string, lang string, url string"))
    rows = {r["doc_id"]: r for r in language.identified(odd, model, declared_col="lang", address_col="url").collect()}
    assert rows[-1]["language"] == "fr" and not rows[-2]["accepted"] and rows[-3]["language"] is None


def test_texts_of_no_known_language(spark):
    rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rng = random.Random(9)
    # Random strings made up for the test, and sentences in languages that the model has not seen.
    odd = ["".join(rng.choice(letters) for _ in range(400)) for letters in ("abcdefghijklmnopqrstuvwxyz", "abcdefghijklmnopqrstuvwxyz     ", "0123456789abcdef")]
    odd += ["Это предложение написано на русском языке и не похоже на остальные.", "这是一个用中文写的句子，与其他语言不同。"]
    plain = ["The weather is nice today and we are going to the beach.", "Das Wetter ist heute schön und wir gehen an den Strand."]
    texts = spark.createDataFrame([(i, t, "de") for i, t in enumerate(odd + plain)], "doc_id long, text string, lang string")
    model = language.train_text_model(rows)
    for declared in (None, "lang"):
        found = {r["doc_id"]: r["language"] for r in language.identified(texts, model, declared_col=declared).collect()}
        assert [found[i] for i in range(len(odd))] == [None] * len(odd)
        assert found[len(odd) + 1] == "de"
    assert language.identified(rows, model).where("accepted").count() == rows.where("text rlike '[a-zA-Z]'").count()


def test_archive_records():
    first = warc.record("response", "urn:x:1", "http://a.example/", "2026-01-01T00:00:00Z", b"\r\n\r\nbody" * 30000, warc.digest(b"\r\n\r\nbody" * 30000), None)
    wrong = warc.record("response", "urn:x:2", "http://a.example/", "2026-01-01T00:00:00Z", b"", "A" * 32, None)
    again = warc.record("revisit", "urn:x:3", "http://a.example/", "2026-01-01T00:00:00Z", b"", warc.digest(b""), "urn:x:1")
    rows = list(warc.records(io.BytesIO(first + wrong + again + first[:-20])))
    assert [r["record_id"] for r in rows[:3]] == ["urn:x:1", "urn:x:2", "urn:x:3"]
    assert hashlib.sha1(rows[0]["payload"]).digest() == hashlib.sha1(b"\r\n\r\nbody" * 30000).digest()
    assert [r["problem"] for r in rows[:3]] == [None, "the payload digest differs", None]
    assert rows[2]["refers_to"] == "urn:x:1" and len(rows) == 4 and rows[3]["problem"]
    assert rows[1]["offset"] == len(first) and not list(warc.records(io.BytesIO(b"")))
