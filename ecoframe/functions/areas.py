"""Area of the ground under overlapping shapes, inside one box of the map.

The box is cut at every height where an outline begins, ends, crosses another one
or leaves the box. Between two such heights the order of the outlines from west to
east never changes, so the covered stretches can be read off at the middle, and
their areas follow from closed formulas for lines and circles. The result is exact
apart from rounding.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Ship this module's code with the UDF, so Python workers need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Outline crossings looked at together.
BLOCK = 2_000_000
#: Circles whose outlines are compared directly.
FEW_CIRCLES = 12
#: How many times narrower than the whole box its parts can become.
SMALLEST_PART = 256


def _line_crossings(a: np.ndarray) -> np.ndarray:
    """Heights at which two of the lines (x1, y1, x2, y2) cross."""
    if len(a) < 2:
        return np.empty(0)
    x, y, dx, dy = a[:, 0], a[:, 1], a[:, 2] - a[:, 0], a[:, 3] - a[:, 1]
    found = []
    rows = max(1, BLOCK // len(a))
    for at in range(0, len(a), rows):
        i = slice(at, at + rows)
        turn = dx[i, None] * dy - dy[i, None] * dx
        gx, gy = x - x[i, None], y - y[i, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            t, u = (gx * dy - gy * dx) / turn, (gx * dy[i, None] - gy * dx[i, None]) / turn
        hit = (turn != 0) & (t > 0) & (t < 1) & (u > 0) & (u < 1)
        found.append((y[i, None] + t * dy[i, None])[hit])
    return np.concatenate(found)


def _circle_line_crossings(c: np.ndarray, a: np.ndarray) -> np.ndarray:
    """Heights at which the circles (x, y, r) cross or touch the lines (x1, y1, x2, y2)."""
    found = [np.empty(0)]
    dx, dy = a[:, 2] - a[:, 0], a[:, 3] - a[:, 1]
    long = np.maximum(dx * dx + dy * dy, np.finfo(float).tiny)
    for x, y, r in c:
        gx, gy = a[:, 0] - x, a[:, 1] - y
        along = gx * dx + gy * dy
        root = along**2 - long * (gx**2 + gy**2 - r * r)
        meets = root > -1e-9 * long * r * r
        for sign in (-1, 1):
            t = (sign * np.sqrt(np.maximum(root[meets], 0)) - along[meets]) / long[meets]
            found.append((a[meets, 1] + t * dy[meets])[(t > 0) & (t < 1)])
    return np.concatenate(found)


def _circle_crossings(c: np.ndarray) -> np.ndarray:
    """Heights at which two of the circles (x, y, r) cross."""
    found = [np.empty(0)]
    for i, (x, y, r) in enumerate(c[:-1]):
        dx, dy, s = c[i + 1 :, 0] - x, c[i + 1 :, 1] - y, c[i + 1 :, 2]
        far = np.hypot(dx, dy)
        meets = (far < r + s) & (far > np.abs(r - s))
        dx, dy, s, far = dx[meets], dy[meets], s[meets], far[meets]
        along = (far**2 + r * r - s * s) / (2 * far)
        off = np.sqrt(np.maximum(r * r - along**2, 0))
        found += [y + (along * dy + sign * off * dx) / far for sign in (-1, 1)]
    return np.concatenate(found)


def covered_area(edges: np.ndarray, circles: np.ndarray, box: tuple[float, float, float, float]) -> float:
    """Area inside ``box`` (x0, y0, x1, y1) that lies in at least one polygon and, if there are circles, in at least one of them.

    ``edges`` are lines (x1, y1, x2, y2) that have their polygon on the left-hand
    side; a hole's edges run the other way round. All edges of a polygon that lie
    in the box, or west of it at the same height, must be there. ``circles`` are
    (x, y, r). Polygons may overlap each other, and so may circles.
    """
    x0, y0, x1, y1 = box
    edges = edges[(edges[:, 1] != edges[:, 3]) & (np.maximum(edges[:, 1], edges[:, 3]) > y0) & (np.minimum(edges[:, 1], edges[:, 3]) < y1)] if len(edges) else edges
    if not len(edges):
        return 0.0
    # Small coordinates keep the rounding small.
    edges, circles = edges - np.array([x0, y0, x0, y0]), (circles - np.array([x0, y0, 0.0])) if len(circles) else circles
    wide, high = x1 - x0, y1 - y0
    inside = edges[(np.maximum(edges[:, 0], edges[:, 2]) >= 0) & (np.minimum(edges[:, 0], edges[:, 2]) <= wide)]
    sides = np.array([[0.0, -1.0, 0.0, high + 1], [wide, -1.0, wide, high + 1]])
    lines = np.concatenate([inside, sides])
    cuts = [np.array([0.0, high]), edges[:, 1], edges[:, 3], _line_crossings(lines)]
    if len(circles):
        cuts += [circles[:, 1] - circles[:, 2], circles[:, 1], circles[:, 1] + circles[:, 2], _circle_line_crossings(circles, lines), _circle_crossings(circles)]
    cuts = np.unique(np.clip(np.concatenate(cuts), 0.0, high))

    # The box's eastern side closes what reaches beyond it.
    edges = np.concatenate([edges, sides[1:]])
    # Outlines: edges, then each circle's western and eastern half.
    low = np.concatenate([np.minimum(edges[:, 1], edges[:, 3])] + 2 * ([circles[:, 1] - circles[:, 2]] if len(circles) else []))
    top = np.concatenate([np.maximum(edges[:, 1], edges[:, 3])] + 2 * ([circles[:, 1] + circles[:, 2]] if len(circles) else []))
    slope = (edges[:, 2] - edges[:, 0]) / (edges[:, 3] - edges[:, 1])
    enters = np.where(edges[:, 3] < edges[:, 1], 1, -1)
    enters[-1] = 0
    total, n = 0.0, len(edges)
    rows = max(1, BLOCK // len(low))
    for at in range(0, len(cuts) - 1, rows):
        a, b = cuts[at : at + rows + 1][:-1, None], cuts[at + 1 : at + rows + 1][:, None]
        middle, thick = (a + b) / 2, b - a
        x = edges[:, 0] + (middle - edges[:, 1]) * slope
        area = np.clip(x, 0, wide) * thick
        if len(circles):
            cx, cy, r = circles.T

            def part(y: np.ndarray) -> np.ndarray:
                """Area between the circle's axis and its outline, up to height ``y``."""
                h = np.clip((y - cy) / r, -1, 1)
                return r * r * (h * np.sqrt(1 - h * h) + np.arcsin(h)) / 2

            half, bulge = np.sqrt(np.maximum(r * r - (middle - cy) ** 2, 0)), part(b) - part(a)
            for sign in (-1, 1):
                edge_x = cx + sign * half
                whole = np.where(edge_x <= 0, 0.0, np.where(edge_x >= wide, wide * thick, cx * thick + sign * bulge))
                x, area = np.concatenate([x, edge_x], axis=1), np.concatenate([area, whole], axis=1)
        present = (low <= middle) & (top >= middle)
        order = np.argsort(np.where(present, x, np.inf), axis=1, kind="stable")
        present, area = np.take_along_axis(present, order, 1), np.take_along_axis(area, order, 1)
        turns = np.concatenate([enters, np.zeros(2 * len(circles), int)])[order] * present
        covered = np.cumsum(turns, axis=1) > 0
        if len(circles):
            rings = np.concatenate([np.zeros(n, int), np.ones(len(circles), int), -np.ones(len(circles), int)])[order] * present
            covered &= np.cumsum(rings, axis=1) > 0
        total += float(((area[:, 1:] - area[:, :-1]) * (covered[:, :-1] & present[:, 1:])).sum())
    return total


def covered_by_circles(edges: np.ndarray, circles: np.ndarray, box: tuple[float, float, float, float]) -> float:
    """:func:`covered_area` under at least one of many circles.

    The box is cut into quarters until each is inside one circle, which makes the
    others irrelevant there, or meets few of them. So the work does not grow with
    the crossings of all circles.
    """
    total, boxes = 0.0, [(edges, circles, box)]
    least = (box[2] - box[0]) / SMALLEST_PART
    while boxes:
        edges, circles, (x0, y0, x1, y1) = boxes.pop()
        reaches = (np.maximum(edges[:, 1], edges[:, 3]) > y0) & (np.minimum(edges[:, 1], edges[:, 3]) < y1) & (np.minimum(edges[:, 0], edges[:, 2]) < x1)
        edges, (x, y, r) = edges[reaches], circles.T
        near = np.hypot(np.maximum(0, np.maximum(x0 - x, x - x1)), np.maximum(0, np.maximum(y0 - y, y - y1))) < r
        if not len(edges) or not near.any():
            continue
        if (np.hypot(np.maximum(x - x0, x1 - x), np.maximum(y - y0, y1 - y)) <= r).any():
            total += covered_area(edges, np.empty((0, 3)), (x0, y0, x1, y1))
        elif near.sum() <= FEW_CIRCLES or x1 - x0 <= least:
            total += covered_area(edges, circles[near], (x0, y0, x1, y1))
        else:
            mx, my = (x0 + x1) / 2, (y0 + y1) / 2
            boxes += [(edges, circles[near], (*low, *high)) for low, high in (((x0, y0), (mx, my)), ((mx, y0), (x1, my)), ((x0, my), (mx, y1)), ((mx, my), (x1, y1)))]
    return total


@F.pandas_udf(DoubleType())
def covered_in_square(edges: pd.Series, circles: pd.Series, x: pd.Series, y: pd.Series, width: pd.Series) -> pd.Series:
    """:func:`covered_area` for each row's square with its lower left corner at (x, y); lists are flat."""
    found = [
        (covered_by_circles if len(c) else covered_area)(np.reshape(e, (-1, 4)), np.reshape(c, (-1, 3)), (x0, y0, x0 + w, y0 + w))
        for e, c, x0, y0, w in zip(edges, circles, x, y, width)
    ]
    return pd.Series(found, dtype=float)
