"""Groups of similar documents against all pairs, and the amount of work on pages that share a template."""

import random
import re

import pytest

from ecoframe.llm import jaccard
from ecoframe.llm.common import documents


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent", "root"), [(3, 90, "odd_root"), (5, 80, "sample_root")])
def test_groups_against_all_pairs(spark, size, percent, root, request):
    docs = documents(spark, request.getfixturevalue(root))
    rows = [(r["doc_id"], shingles(r["text"], size)) for r in docs.select("doc_id", "text").collect()]
    group = {i: i for i, _ in rows}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for k, (i, a) in enumerate(rows):
        for j, b in rows[:k]:
            if a and b and min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)) and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                group[high] = low
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similarity_groups(docs, size, percent).collect()}
    assert got == {i: (len(a), top(i)) for i, a in rows}
    assert any(i != c for i, (_, c) in got.items())


def test_template_pages_do_not_meet(spark):
    """Pages of 32 common and 8 own words share no rare n-gram, however many there are."""
    rng = random.Random(1)
    template = [f"t{i}" for i in range(32)]
    texts = [" ".join([*template, *(f"w{rng.randrange(10**9)}" for _ in range(8))]) for _ in range(300)]
    sets = [jaccard.Shingles(5)(t) for t in texts]
    counts = sum(jaccard.np.bincount(jaccard.bucket(s), minlength=jaccard.BUCKETS) for s in sets)
    signs = [set(jaccard.rarest(s, counts, 80).tolist()) for s in sets]
    assert all(signs) and len(set().union(*signs)) == sum(map(len, signs))


@pytest.mark.parametrize("percent", [80, 90])
def test_long_texts_that_share_little_are_not_compared_whole(spark, percent):
    """Long sketches rule out unrelated pairs, also of sets whose sketches differ in length, and keep every similar one."""
    rng = jaccard.np.random.default_rng(1)
    base = rng.integers(0, 2**63, 8400).astype(jaccard.np.uint64)
    sets = [base[:8180], base[:8200], base[15:8215], base[-8190:], *(rng.integers(0, 2**63, n).astype(jaccard.np.uint64) for n in (8150, 8210)), base[:30], base[:31]]
    rows = [(k, jaccard.sketch(g).tolist(), w if w is None else w.tolist()) for k, g in enumerate(sets) for w in [jaccard.long_sketch(g)]]
    assert len({len(w or ()) for _, _, w in rows}) == 3
    pairs = [(a, b, len(sets[a]), len(sets[b])) for b in range(len(sets)) for a in range(b) if len(sets[b]) > 100 or len(sets[a]) < 100]
    heads = spark.createDataFrame(rows, "cls long, sketch array<long>, long_sketch array<long>")
    kept = {(r["a"], r["b"]) for r in jaccard._without_far(spark.createDataFrame(pairs, "a long, b long, na long, nb long"), heads, percent).collect()}
    shared = {(a, b): len(jaccard.np.intersect1d(sets[a], sets[b])) / len(jaccard.np.union1d(sets[a], sets[b])) for a, b, _, _ in pairs}
    assert kept == {p for p, part in shared.items() if part >= percent / 100} and len(kept) == 7


def test_pairs_are_met_at_the_first_ngram_that_they_share(spark):
    """Every similar pair passes there, and sets that share only a late one of their rarest n-grams do not meet."""
    np = jaccard.np
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 300).astype(np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, 290, replace=False), rng.integers(0, 2**63, k).astype(np.uint64)])) for k in range(12)]
    lone = [np.unique(np.append(rng.integers(2**40, 2**63, 299), 2**62).astype(np.uint64)) for _ in range(2)]
    counts = np.bincount(jaccard.bucket(np.concatenate(sets)), minlength=jaccard.BUCKETS)
    counts[jaccard.bucket(np.array([2**62], np.uint64))] = 99  # all others are rarer
    orders = [list(jaccard.rarest(g, counts, 90)) for g in sets] + [[*jaccard.rarest(g, counts, 90)[:30], np.uint64(2**62)] for g in lone]
    sizes = [len(g) for g in [*sets, *lone]]
    rows = []
    for b in range(len(orders)):
        for a in range(b):
            first = next((g for g in orders[a] if g in orders[b]), None)
            if first is not None:
                rows.append((a, b, *[(sizes[k], sizes[k] - orders[k].index(first)) for k in (a, b)]))
    pairs = spark.createDataFrame(rows, "a int, b int, x struct<n: long, left: long>, y struct<n: long, left: long>")
    met = {(r["a"], r["b"]) for r in pairs.where(jaccard._may_start("x", "y", 90)).collect()}
    similar = {(a, b) for b in range(12) for a in range(b) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 90 * len(np.union1d(sets[a], sets[b]))}
    assert similar and similar <= met
    assert (12, 13) in {r[:2] for r in rows} and (12, 13) not in met
