"""Vector search and hard negatives against all pairs, with odd rows."""

import math
import random

import pytest

from ecoframe.llm import hard_negatives, nearest

COLUMNS = "vec_id long, embedding array<float>, label int, pivot int, part string"


def made_up(seed, n, wide, size=1.0):
    """Vectors of which a third are equal, many have few values, and some can't take part."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        v = [1.0] * wide if i % 3 == 0 else [rng.choice((-1, 0, 0.5, 1)) * size for _ in range(wide)] if i % 3 == 1 else [rng.gauss(0, size) for _ in range(wide)]
        rows.append((i, v, i % 4))
    odd = [(n, None, 1), (n + 1, [None] * wide, 1), (n + 2, [math.nan] * wide, 1), (n + 3, [math.inf] * wide, 1), (None, [1.0] * wide, 1), (n + 4, [], 1), (n + 5, [2.0], 1), (n + 6, [1.0] * wide, None)]
    return rows + odd


def usable(rows, scale, labelled=False):
    out = []
    for i, v, label in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v) and not (labelled and label is None):
            out.append((i, [math.floor(scale * x) for x in v], label))
    return out


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.fixture
def frame(spark):
    import struct

    def make(rows):
        # Components are stored as floats, so the plain version must see the same numbers.
        as_float = lambda x: x if x is None or not math.isfinite(x) else struct.unpack("f", struct.pack("f", x))[0]
        rows = [(i, None if v is None else [as_float(x) for x in v], label) for i, v, label in rows]
        return rows, spark.createDataFrame([(*r, 7, "x") for r in rows], COLUMNS)

    return make


@pytest.mark.parametrize(("n", "wide", "size"), [(400, 6, 1.0), (60, 3, 1e12), (3, 2, 1.0)])
def test_nearest_against_all_pairs(frame, n, wide, size):
    rows, df = frame(made_up(n, n, wide, size))
    given = usable(rows, 64)
    expected = []
    for i, v, _ in given:
        if i % 5 == 0:
            order = sorted((-product(v, w), j) for j, w, _ in given if j != i)[:7]
            expected += [(i, r, j, max(-s, -(2**63)) if s > 0 else min(-s, 2**63 - 1)) for r, (s, j) in enumerate(order, 1)]
    got = nearest.top_matches(df, df.where("vec_id % 5 = 0"), k=7, scale=64).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


@pytest.mark.parametrize(("n", "wide", "size"), [(400, 6, 1.0), (60, 3, 1e12)])
def test_hard_negatives_against_all_pairs(frame, n, wide, size):
    rows, df = frame(made_up(n, n, wide, size))
    given = usable(rows, 256, labelled=True)
    long = lambda s: min(max(s, -(2**63)), 2**63 - 1)
    expected = []
    for i, v, label in given:
        if i % 10 == 0:
            order = sorted((-product(v, w), j, other) for j, w, other in given if j != i)
            for s, p, _ in [x for x in order if x[2] == label][:5]:
                found = [x for x in order if x[2] != label and 30 * -s <= 100 * -x[0] <= 90 * -s][:10]
                expected += [(i, p, r, x[1], long(-s), long(-x[0])) for r, x in enumerate(found, 1)]
    got = hard_negatives.hard_negatives(df, df.where("vec_id % 10 = 0"), scale=256).collect()
    assert expected and sorted(map(tuple, got)) == sorted(expected)


def test_empty_tables(frame):
    _, df = frame(made_up(1, 5, 2))
    none = df.limit(0)
    assert nearest.top_matches(none, none).count() == nearest.top_matches(none, df).count() == nearest.top_matches(df, none).count() == 0
    assert hard_negatives.hard_negatives(none, none).count() == hard_negatives.hard_negatives(df, none).count() == 0
