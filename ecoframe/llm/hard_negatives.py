"""Hard negatives for contrastive training, found by scanning vectors dimension by dimension."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoframe.llm.common import stored
from ecoframe.llm.vectors import BLOCK_ROWS, as_exact, as_long, exact_type, matrix, packed, unpacked, usable, width

#: Anchors that travel together.
ANCHOR_ROWS = 128
#: Dimensions read between two looks at the candidates.
FRAGMENT = 8

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def columnar_blocks(rows: DataFrame, most: int, wide: int, scale: float) -> tuple[DataFrame, int]:
    """``rows`` in blocks of about ``most``, with the numbers of one dimension side by side; and the number of blocks."""
    count = max(1, -(-rows.count() // most))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        form, data = packed(np.ascontiguousarray(matrix(group["vector"], wide, scale).T))
        return pd.DataFrame({"part": [group["part"].iloc[0]], "ids": [group["id"].to_numpy("int64").tobytes()], "labels": [group["label"].tolist()], "form": [form], "data": [data]})

    part = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    return rows.withColumn("part", part).groupBy("part").applyInPandas(pack, "part int, ids binary, labels array<string>, form string, data binary"), count


class Ranked:
    """The first ``k`` of all scores offered so far, from the highest down, ties to smaller ids."""

    def __init__(self, k: int):
        self.k, self.found = k, []

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(scores):
            self.found = sorted([*self.found, *zip((-scores).tolist(), ids.tolist())])[: self.k]

    @property
    def least(self) -> float:
        """A score below this one can't get in any more."""
        return -self.found[-1][0] if len(self.found) == self.k else -np.inf


def scan(anchor: np.ndarray, data: np.ndarray, alive: np.ndarray, needed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions and exact scores of the vectors in ``data`` (one line per dimension) that stay ``needed``.

    Dimensions are read from the anchor's largest component down. What the unread
    ones can still add lies between the sums of their least and greatest
    contributions, so every candidate has a lowest and a highest possible score;
    those that ``needed`` rejects by these two are dropped and never read again.
    """
    order = np.argsort(-np.abs(anchor).astype(float), kind="stable")
    ends = np.stack([anchor * data.min(axis=1), anchor * data.max(axis=1)])[:, order]
    low, high = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(axis=0), ends.max(axis=0)))
    sums = np.zeros(len(alive), data.dtype)
    for at in range(0, len(order), FRAGMENT):
        dims = order[at : at + FRAGMENT]
        sums = sums + anchor[dims] @ data[np.ix_(dims, alive)]
        rest = min(at + FRAGMENT, len(order))
        stay = needed(sums + low[rest], sums + high[rest])
        alive, sums = alive[stay], sums[stay]
        if not len(alive):
            break
    return alive, sums


class _Anchor:
    def __init__(self, name: int, label: str, vector: np.ndarray, positives: int, negatives: int, window: tuple[int, int]):
        self.name, self.label, self.vector, self.negatives, self.window = name, label, vector, negatives, window
        self.positives, self.windows = Ranked(positives), None

    def look_for_positives(self, ids: np.ndarray, labels: np.ndarray, data: np.ndarray, vector: np.ndarray) -> None:
        same = np.flatnonzero((labels == self.label) & (ids != self.name))
        if len(same):
            at, scores = scan(vector, data, same, lambda low, high: high >= self.positives.least)
            self.positives.add(scores, ids[at])

    def look_for_negatives(self, ids: np.ndarray, labels: np.ndarray, data: np.ndarray, vector: np.ndarray) -> None:
        if self.windows is None:  # all positives are known by now
            least, most = self.window
            scores = [int(-s) for s, _ in self.positives.found]
            self.windows = [(-(-least * s // 100), most * s // 100, Ranked(self.negatives)) for s in scores]
        open_ones = [w for w in self.windows if w[0] <= w[1]]
        others = np.flatnonzero(labels != self.label)
        if not open_ones or not len(others):
            return

        def needed(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return np.logical_or.reduce([(high >= max(a, best.least)) & (low <= b) for a, b, best in open_ones]).astype(bool)

        at, scores = scan(vector, data, others, needed)
        for a, b, best in open_ones:
            inside = ((scores >= max(a, best.least)) & (scores <= b)).astype(bool)
            best.add(scores[inside], ids[at[inside]])

    def result(self) -> Iterator[tuple]:
        for (score, positive), (_, _, best) in zip(self.positives.found, self.windows or []):
            for rank, (negative_score, negative) in enumerate(best.found, 1):
                yield self.name, positive, rank, negative, as_long(-score), as_long(-negative_score)


def _mine(wide: int, positives: int, negatives: int, window: tuple[int, int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Lead all vectors past each block of anchors twice: for their positives, then for the negatives."""

    def result(anchors: list[_Anchor]) -> pd.DataFrame:
        rows = [r for a in anchors for r in a.result()]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")]).astype("int64")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors: list[_Anchor] = []
        part = None
        for batch in batches:
            for block in batch.itertuples(index=False):
                ids, labels = np.frombuffer(block.ids, "int64"), np.array(block.labels, object)
                data = unpacked(block.form, block.data, len(ids))
                if block.step == 0:  # the next anchors
                    if anchors:
                        yield result(anchors)
                    part = block.part
                    anchors = [_Anchor(i, label, v, positives, negatives, window) for i, label, v in zip(ids.tolist(), labels, data.T)]
                    continue
                if block.part != part:  # no anchor was dealt to this part
                    continue
                whole = None
                for anchor in anchors:
                    kind = exact_type(anchor.vector, data.T)
                    if kind is object and whole is None:
                        whole = as_exact(data, object)
                    look = anchor.look_for_positives if block.step == 1 else anchor.look_for_negatives
                    look(ids, labels, data if kind is float else whole, as_exact(anchor.vector, kind))
        if anchors:
            yield result(anchors)

    return run


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: float = 1.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Rows of another label that are nearly as close to an anchor as its positives are.

    An anchor's positives are the ``positives`` other rows of its label with the
    highest inner product. For each of them, the first ``negatives`` rows of other
    labels count whose score is between ``window`` per cent of the positive's. Higher
    scores come first, ties go to smaller ids. Components x count as
    floor(scale * x), and all scores are whole numbers.

    Vectors are stored by dimension in blocks, which pass each block of anchors one
    after another; a task needs room for one of either. Candidates are dropped as
    soon as the unread dimensions can't bring them into a window.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Rows without an id, label or vector, or with a null or
    non-finite component, take no part. Short vectors count as filled up with zeros.
    A positive below 0 has an empty window, and an anchor without positives gives no
    row. An anchor given twice is answered twice; rows with its id are never its
    positives. Scores beyond 64 bits are given as the nearest such number.
    """
    label = F.col(label_col).cast("string").alias("label")
    rows, anchors = (usable(df.where(F.col(label_col).isNotNull()), id_col, vector_col, label) for df in (rows, anchors))
    wide = max(1, width(rows), width(anchors))
    index, _ = columnar_blocks(rows, BLOCK_ROWS, wide, scale)
    asked, parts = columnar_blocks(anchors, ANCHOR_ROWS, wide, scale)
    block = ["ids", "labels", "form", "data"]
    visits = stored(index, "vectors").select(*block, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")).select("*", F.explode(F.array(F.lit(1), F.lit(2))).alias("step"))
    met = asked.select(*block, "part", F.lit(0).alias("step")).unionByName(visits).repartition(parts, "part").sortWithinPartitions("part", "step")
    return met.mapInPandas(_mine(wide, positives, negatives, window), RESULT)
