"""Exact top-k search by inner product, over vectors keyed by their nearest pivot and the distance to it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoframe.llm.common import stored
from ecoframe.llm.vectors import BLOCK_ROWS, as_exact, as_long, exact_type, matrix, packed, unpacked, usable, width
from ecoframe.sources.tables import read_input

#: Vectors that the pivots are fitted on, and how many pivots there are.
SAMPLE_ROWS = 4096
PIVOTS = 32
#: Vectors in one annulus: neighbours in the order of their distance to the pivot.
ANNULUS = 256
#: Queries that travel together.
QUERY_ROWS = 1024

NO_ID = np.iinfo(np.int64).max


def fit_pivots(sample: np.ndarray, count: int = PIVOTS, rounds: int = 5) -> np.ndarray:
    """Centres of ``count`` groups of the sample (k-means); fewer if it has fewer distinct vectors."""
    pivots = np.unique(sample, axis=0)
    pivots = pivots[np.linspace(0, len(pivots) - 1, min(count, len(pivots))).astype(int)]
    for _ in range(rounds):
        nearest = distances(sample, pivots).argmin(axis=1)
        pivots = np.array([sample[nearest == p].mean(axis=0) if (nearest == p).any() else pivots[p] for p in range(len(pivots))])
    return pivots


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((a - p) ** 2).sum(axis=1)) for p in b], axis=1)


def keyed(rows: DataFrame, pivots: np.ndarray, scale: float) -> DataFrame:
    """``id``, ``vector``, the nearest ``pivot`` and the distance ``far`` to it."""
    wide = pivots.shape[1]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            far = distances(matrix(batch["vector"], wide, scale), pivots)
            yield batch.assign(pivot=far.argmin(axis=1), far=far.min(axis=1))

    return rows.mapInPandas(run, "id long, vector array<double>, pivot int, far double")


def blocks(rows: DataFrame, sizes: list[int], wide: int, scale: float) -> DataFrame:
    """Rows of one pivot packed into blocks, each in the order of the distance to the pivot.

    A pivot's rows are dealt over ``sizes[pivot]`` blocks by a hash of their id, so
    no group grows with the table, even if most vectors are equal.
    """

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["far", "id"])
        form, data = packed(matrix(group["vector"], wide, scale))
        ids, far = (group[c].to_numpy(t).tobytes() for c, t in (("id", "int64"), ("far", "float64")))
        return pd.DataFrame({"pivot": [group["pivot"].iloc[0]], "part": [group["part"].iloc[0]], "ids": [ids], "far": [far], "form": [form], "data": [data]})

    part = F.pmod(F.xxhash64("id"), F.element_at(F.lit(sizes), F.col("pivot") + 1)).cast("int")
    return rows.withColumn("part", part).groupBy("pivot", "part").applyInPandas(pack, "pivot int, part int, ids binary, far binary, form string, data binary")


class _Best:
    """The highest ``k`` scores of each query so far, ties to smaller ids."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -np.inf, dtype=object)
        self.ids = np.full((queries, k), NO_ID)
        self.least = np.full(queries, -np.inf)
        self.kind: type = float

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the ``scores`` (one line per entry of ``rows``) of the vectors ``ids``."""
        better = (scores >= self.least[rows][:, None]).any(axis=1)
        rows, scores = rows[better], scores[better]
        if not len(rows):
            return
        k = self.scores.shape[1]
        if scores.dtype == object:
            self.kind = object  # from now on, some held scores may not be exact as doubles
        scores = np.concatenate([self.scores[rows].astype(self.kind), scores.astype(self.kind)], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        if self.kind is float:
            order = np.lexsort((ids, -scores), axis=-1)[:, :k]
        else:
            order = np.array([sorted(range(len(i)), key=lambda j: (-s[j], i[j]))[:k] for s, i in zip(scores, ids)])
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
        # As a double, rounded down so that nothing equal is taken for worse.
        self.least[rows] = np.nextafter(self.scores[rows, -1].astype(float), -np.inf)


def _search(pivots: np.ndarray, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Lead the blocks of the index past each block of queries, nearest pivots first.

    |q - v| is at least the difference of the two distances to v's pivot, and
    2 qv = |q|² + |v|² - |q - v|². Together they bound the scores in an annulus from
    above. Annuli are opened by falling bounds, and the rest of a block is left
    closed once no query can gain from it.
    """
    wide = pivots.shape[1]

    def visit(queries: np.ndarray, names: np.ndarray, best: _Best, block) -> None:
        ids, far, data = np.frombuffer(block.ids, "int64"), np.frombuffer(block.far), unpacked(block.form, block.data, wide)
        starts = np.arange(0, len(ids), ANNULUS)
        ends = np.minimum(starts + ANNULUS, len(ids)) - 1
        away = distances(queries, pivots[[block.pivot]])
        gap = np.maximum(0, np.maximum(away - far[ends], far[starts] - away)) * (1 - 1e-9)
        longest = np.maximum.reduceat((data**2).sum(axis=1), starts)
        bound = ((queries**2).sum(axis=1)[:, None] + longest - gap**2) / 2
        bound += 1e-9 * (np.abs(bound) + longest) + 1e-6
        kind = exact_type(queries, data)
        for a in np.argsort(-bound.max(axis=0)):
            open_for = np.flatnonzero(bound[:, a] >= best.least)
            if not len(open_for):
                if bound[:, a].max() < best.least.min():
                    break
                continue
            inside = slice(starts[a], ends[a] + 1)
            scores = as_exact(queries[open_for], kind) @ as_exact(data[inside], kind).T
            scores[names[open_for][:, None] == ids[inside]] = -np.inf  # not the query itself
            best.add(open_for, scores, ids[inside])

    def result(names: np.ndarray, best: _Best) -> pd.DataFrame:
        found = best.ids != NO_ID
        found &= best.scores > -np.inf
        rank = np.broadcast_to(np.arange(1, best.ids.shape[1] + 1), found.shape)
        scores = [as_long(s) for s in best.scores[found]]
        return pd.DataFrame({"query_id": np.repeat(names, found.sum(axis=1)), "rank": rank[found], "vec_id": best.ids[found], "score": np.array(scores, "int64")})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = part = None
        for batch in batches:
            for block in batch.itertuples(index=False):
                if block.step < 0:  # the next queries
                    if names is not None:
                        yield result(names, best)
                    names, queries = np.frombuffer(block.ids, "int64"), unpacked(block.form, block.data, wide)
                    best, part = _Best(len(names), k), (block.p, block.c)
                elif part == (block.p, block.c):  # else no query was dealt to this part
                    visit(queries, names, best, block)
        if names is not None:
            yield result(names, best)

    return run


def top_matches(rows: DataFrame, queries: DataFrame, k: int = 20, scale: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each of ``queries``, found exactly.

    Each component x counts as floor(scale * x), and scores are whole numbers. Rows
    are keyed by their nearest pivot and the distance to it (pivots are fitted on
    ``SAMPLE_ROWS`` rows, which only affects speed) and stored in blocks sorted by
    that distance. Every block of queries meets the blocks one after another and
    holds its best scores so far, so a task needs room for two blocks, whatever the
    size of the tables.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id, and a query is never its own match. Rows without an id, without a
    vector or with a null or non-finite component take no part. Short vectors count
    as filled up with zeros. A repeated query id is answered once per row, and
    scores beyond 64 bits are given as the nearest such number. No rows give no
    result.
    """
    rows, queries = usable(rows, id_col, vector_col), usable(queries, id_col, vector_col)
    wide = max(1, width(rows), width(queries))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    if not len(sample):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = fit_pivots(matrix(sample, wide, scale))
    n = len(pivots)

    def sides(df: DataFrame, most: int) -> tuple[DataFrame, list[int]]:
        found = stored(keyed(df, pivots, scale), "vectors")
        counts = dict(map(tuple, found.groupBy("pivot").count().collect()))  # one row per pivot
        sizes = [-(-counts.get(p, 0) // most) for p in range(n)]
        return blocks(found, sizes, wide, scale), sizes

    index, _ = sides(rows, BLOCK_ROWS)
    asked, parts = sides(queries, QUERY_ROWS)
    # Each block of the index goes to every block of queries, as far on as its pivot is away.
    steps = F.lit(distances(pivots, pivots).ravel().tolist())
    asking = F.explode(F.flatten(F.transform(F.lit([i for i in range(n) if parts[i]]), lambda p: F.transform(F.sequence(F.lit(0), F.element_at(F.lit(parts), p + 1) - 1), lambda c: F.struct(p.alias("p"), c.alias("c"))))))
    block = ["pivot", "ids", "far", "form", "data"]
    visits = index.select(*block, asking.alias("to")).select(*block, "to.p", "to.c", F.element_at(steps, F.col("to.p") * n + F.col("pivot") + 1).alias("step"))
    first = asked.select(*block, F.col("pivot").alias("p"), F.col("part").alias("c"), F.lit(-1.0).alias("step"))
    met = first.unionByName(visits).repartition(max(1, sum(parts)), "p", "c").sortWithinPartitions("p", "c", "step")
    return met.mapInPandas(_search(pivots, k), "query_id long, rank int, vec_id long, score long")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    rows = read_input(spark, root, "embeddings")
    return top_matches(rows, rows.where("vec_id % 20 = 0"), k=20, scale=64)
