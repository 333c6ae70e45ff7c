"""Ground under overlapping sites and zones, against known shapes and thin strips."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from ecoframe.functions import areas
from ecoframe.functions.areas import covered_area, covered_by_circles
from ecoframe.plans import coverage
from rows import table

NONE = np.zeros((0, 3))
BOX = (0.0, 0.0, 100.0, 100.0)


def ring(points):
    return np.array([(*a, *b) for a, b in zip(points, [*points[1:], points[0]])], float)


def square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side)]


def test_squares_holes_and_circles():
    a, b = ring(square(10, 10, 20)), ring(square(20, 20, 20))
    hole = ring(square(15, 15, 4)[::-1])
    assert covered_area(a, NONE, BOX) == pytest.approx(400)
    assert covered_area(np.vstack([a, b, a]), NONE, BOX) == pytest.approx(700)
    assert covered_area(np.vstack([a, hole]), NONE, BOX) == pytest.approx(384)
    assert covered_area(np.vstack([a, hole, b, ring(square(14, 14, 3))]), NONE, BOX) == pytest.approx(688)
    whole = ring(square(-50, -50, 500))
    assert covered_area(whole, NONE, BOX) == pytest.approx(10_000)
    assert covered_area(whole, np.array([[50, 50, 10.0], [50, 50, 10]]), BOX) == pytest.approx(math.pi * 100)
    assert covered_area(whole, np.array([[0, 0, 10.0], [100, 50, 10]]), BOX) == pytest.approx(math.pi * 75)
    # Circles around corners, and one that touches all sides.
    assert covered_area(a, np.array([[10, 10, 5.0], [30, 30, 5]]), BOX) == pytest.approx(math.pi * 12.5)
    assert covered_area(a, np.array([[20, 20, 10.0]]), BOX) == pytest.approx(math.pi * 100)
    assert covered_area(np.zeros((0, 4)), NONE, BOX) == 0


def test_random_shapes_against_strips():
    rng = random.Random(3)
    for _ in range(5):
        stars = [[(50 + r * math.cos(t / 20 * math.tau), 45 + r * math.sin(t / 20 * math.tau)) for t in range(20) for r in [rng.uniform(10, 70)]] for _ in range(3)]
        circles = np.array([[rng.uniform(0, 100), rng.uniform(0, 100), rng.uniform(5, 30)] for _ in range(6)])
        strips, wide = 4000, np.linspace(0, 100, 4001)[:-1] + 0.0125
        total = 0.0
        for k in range(strips):
            y = (k + 0.5) * 100 / strips
            covered = np.zeros(len(wide), bool)
            for star in stars:
                cuts = [ax + (y - ay) * (bx - ax) / (by - ay) for ax, ay, bx, by in ring(star) if (ay > y) != (by > y)]
                covered |= (np.array(cuts)[:, None] > wide).sum(0) % 2 == 1
            covered &= (np.hypot(wide[:, None] - circles[:, 0], y - circles[:, 1]) <= circles[:, 2]).any(1)
            total += covered.mean() * 100 * 100 / strips
        assert covered_area(np.vstack([ring(s) for s in stars]), circles, BOX) == pytest.approx(total, rel=2e-3)


@pytest.mark.parametrize("count", [1, 13, 60, 200])
def test_many_circles_give_the_same_area(count):
    rng = np.random.default_rng(count)
    circles = np.column_stack([rng.uniform(-30, 130, count), rng.uniform(-30, 130, count), rng.choice([4, 9, 20], count).astype(float)])
    site = np.vstack([ring(square(5, 10, 70)), ring(square(30, 30, 20))[:, [2, 3, 0, 1]]])
    assert covered_by_circles(site, circles, BOX) == pytest.approx(covered_area(site, circles, BOX), rel=1e-9)


def test_few_circles_are_compared_at_once(monkeypatch):
    """However many zones overlap on a tile, their outlines are not all crossed with each other."""
    seen = []
    monkeypatch.setattr(areas, "covered_area", lambda edges, circles, box: seen.append(len(circles)) or covered_area(edges, circles, box))
    rng = np.random.default_rng(1)
    circles = np.column_stack([rng.uniform(0, 100, 5000), rng.uniform(0, 100, 5000), np.full(5000, 10.0)])
    flat = (pd.Series([x.ravel()]) for x in (ring(square(0, 0, 100)), circles))
    found = areas.covered_in_square.func(*flat, *(pd.Series([v]) for v in (0.0, 0.0, 100.0)))
    assert found[0] == pytest.approx(10_000, rel=1e-2) and seen and max(seen) <= areas.FEW_CIRCLES


def boundary(i, code, dataset, points, hole=False):
    return {"ring_id": i, "dataset": dataset, "SITECODE": code, "NAZEV": code, "ROZL": 1.0, "part_no": 1, "hole": hole, "points": points}


@pytest.fixture(scope="module")
def boundaries(spark):
    big = [(float(x), float(y)) for x, y in square(-20_000, -3_000, 21_000)]
    small = [(float(x), float(y)) for x, y in square(-4_000, -2_000, 1_000)]
    rows = [
        boundary(1, "BIG", "EVL", big[::-1]),
        boundary(2, "BIG", "EVL", small, hole=True),
        boundary(3, "BIG", "PO", [*big, big[0]]),
        boundary(4, "IN HOLE", "EVL", [*small, (None, 3.0)]),
        boundary(5, "LINE", "PO", big[:2]),
    ]
    return table(spark, "site_boundaries", rows)


def test_land_counts_once(boundaries):
    got = {r["dataset"]: tuple(r)[1:] for r in coverage.protected_land_total_df(boundaries).collect()}
    whole = 21_000**2 / 10_000
    assert got["EVL"] == pytest.approx((2, whole, whole))
    assert got["PO"] == pytest.approx((2, whole, whole))
    assert got["ALL"] == pytest.approx((4, 2 * whole, whole))


def test_zones_count_once(spark, boundaries):
    columns = "ICP string, Nazev_provozovny string, layer string, radius_m double, zx double, zy double"
    zones = [("1", "A", "x", 200.0, -3500.0, -1500.0), ("1", "A", "y", 300.0, -3500.0, -1500.0), ("2", "B", "x", 300.0, -3500.0, -1500.0), ("3", "C", "x", 6000.0, -20_000.0, 18_000.0)]
    got = {(r["dataset"], r["SITECODE"]): r for r in coverage.site_zone_coverage_df(boundaries, spark.createDataFrame(zones, columns)).collect()}
    small, corner = math.pi * 300**2 / 10_000, math.pi * 6000**2 / 40_000
    assert got["EVL", "IN HOLE"]["ZONE_HA"] == pytest.approx(small)
    assert got["EVL", "IN HOLE"]["SHARE"] == pytest.approx(small / 100)
    assert got["EVL", "BIG"]["ZONE_HA"] == pytest.approx(corner)
    assert got["PO", "BIG"]["ZONE_HA"] == pytest.approx(corner + small)
    assert tuple(got["PO", "LINE"])[4:] == (0.0, 0.0, None)
    unreached = coverage.site_zone_coverage_df(boundaries, spark.createDataFrame([], columns)).collect()
    assert len(unreached) == 4 and all(r["ZONE_HA"] == 0 for r in unreached)
