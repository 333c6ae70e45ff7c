"""Exact Jaccard join of documents on word n-grams, by vertical partitions of the n-gram order."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecoframe.llm.common import documents, map_slices, stored
from ecoframe.llm.components import components, merged

#: Fragments of the n-gram order in which the overlap of a pair is counted.
PARTS = 8
#: Buckets in which the occurrences of n-grams are counted.
BUCKETS = 1 << 18
_SLICES = 16  # of the buckets, which are added up apart
_SKETCH = 8  # words of 64 bits
_KNOWN_WORDS = 200_000  # hashes a task remembers
_KNOWN_CLASSES = 200_000
_PARTNERS = 4  # of a class in a group of near copies, before it meets all of it

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingles:
    """Distinct word n-grams of texts as sorted 64-bit hashes.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    than ``size`` words is one n-gram; one without words has none.
    """

    def __init__(self, size: int):
        self.size = size
        self.known: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = text.encode("utf-8", "replace").translate(_FOLD).split() if text else []
        if not words:
            return np.empty(0, np.uint64)
        known = self.known
        if len(known) > _KNOWN_WORDS:
            known.clear()
        for w in words:
            if w not in known:
                known[w] = xxhash.xxh3_64_intdigest(w)
        h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        n = min(self.size, len(h))
        out = np.full(len(h) - n + 1, n, np.uint64)
        for k in range(n):
            out = _mixed(out * np.uint64(0x9E3779B97F4A7C15) + h[k : len(h) - n + 1 + k])
        return np.unique(out)


def rarest(grams: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The first n-grams of a set in the order of the corpus, of which any two similar but unequal sets share one.

    The order goes from rare to frequent n-grams, by the ``counts`` of their buckets
    and then their hash. Sets of n that are similar have at least ``percent`` of n in
    common, so the first common one is among the first n less that share, plus one.
    Frequent n-grams, such as those of a template, come last and are hardly ever
    among these. Sets that are too small to be similar to another one have none.
    """
    n = len(grams)
    if 100 * n < percent * (n + 1):
        return grams[:0]
    first = n - -(-percent * n // 100) + 1
    return grams[np.lexsort((grams, counts[bucket(grams)]))[:first]]


def bucket(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(20)).astype(np.int64) & (BUCKETS - 1)


def sketch(grams: np.ndarray, words: int = _SKETCH) -> np.ndarray:
    """Parity of the n-grams per bit; two sets differ in no fewer n-grams than their sketches in bits."""
    odd = np.bincount((grams >> np.uint64(16) & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def long_sketch(grams: np.ndarray) -> np.ndarray | None:
    """A sketch with at least one bit per n-gram, for sets that fill the usual one; None for others.

    Its number of words is a power of two. A sketch of half the length is the
    XOR of its halves, so sets of different sizes can be compared.
    """
    words = 1 << max(0, -(-len(grams) // 64) - 1).bit_length()
    return sketch(grams, words) if words > _SKETCH else None


def _class_of(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63


def _described(size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Size, class and sketch of each text's set; at the end of a task, how often it met the n-grams of each bucket."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, counts = Shingles(size), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            sets = [shingles(text) for text in batch["text"]]
            counts += np.bincount(bucket(np.concatenate([np.empty(0, np.uint64), *sets])), minlength=BUCKETS)
            cls = pd.Series([_class_of(g) if len(g) else None for g in sets], dtype="Int64", index=batch.index)
            yield pd.DataFrame({"id": batch["id"], "n": [len(g) for g in sets], "cls": cls, "sketch": [sketch(g) for g in sets], "long_sketch": [long_sketch(g) for g in sets], "slice": None, "counts": None})
        parts = [c.tobytes() for c in np.split(counts, _SLICES)]
        yield pd.DataFrame({"id": None, "n": None, "cls": None, "sketch": None, "long_sketch": None, "slice": range(_SLICES), "counts": parts})

    return run


def _summed(group: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.frombuffer(c, np.int64) for c in group["counts"]], axis=0)
    return pd.DataFrame({"slice": group["slice"].iloc[:1], "counts": [total.tobytes()]})


def gram_counts(parts: DataFrame) -> np.ndarray:
    """How often the corpus holds the n-grams of each bucket, from the ``counts`` of all tasks.

    They are added up in two steps, so that no task reads the counts of all others.
    """
    mixed = parts.withColumn("some", F.pmod(F.xxhash64("counts"), F.lit(64)))
    partly = mixed.groupBy("slice", "some").applyInPandas(_summed, "slice int, counts binary")
    found = partly.groupBy("slice").applyInPandas(_summed, "slice int, counts binary").toPandas()
    return np.concatenate([np.frombuffer(c, np.int64) for c in found.sort_values("slice")["counts"]])


def _signed(size: int, percent: int, counts: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The rarest n-grams of each class, and how many n-grams it has ``left`` from there on in the order of the corpus."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, seen = Shingles(size), set()
        for batch in batches:
            sets = {_class_of(g): g for g in map(shingles, batch["text"]) if len(g)}
            new = [c for c in sets if c not in seen]  # copies have nothing to add
            if len(seen) > _KNOWN_CLASSES:
                seen.clear()
            seen.update(new)
            signs = [rarest(sets[c], counts, percent).view(np.int64) for c in new]
            cls = np.repeat(np.array(new, np.int64), [len(s) for s in signs])
            left = [len(sets[c]) - np.arange(len(s)) for c, s in zip(new, signs)]
            yield pd.DataFrame({"sign": np.concatenate([*signs, np.empty(0, np.int64)]), "cls": cls, "left": np.concatenate([*left, np.empty(0, np.int64)])})

    return run


def _parted(size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(size)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                g = shingles(text)
                cls = _class_of(g)
                cuts = np.searchsorted(g, np.arange(1, PARTS, dtype=np.uint64) * np.uint64(2**64 // PARTS))
                rows += [(cls, p, x.view(np.int64)) for p, x in enumerate(np.split(g, cuts)) if len(x)]
            yield pd.DataFrame(rows, columns=["cls", "part", "grams"])

    return run


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """False only where sizes or sketches prove that the sets ``a`` and ``b`` are less similar."""
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    bits = sum((F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])) for k in range(_SKETCH)), F.lit(0))
    return (100 * F.least(na, nb) >= percent * F.greatest(na, nb)) & ((100 + percent) * bits <= (100 - percent) * (na + nb))


def _may_start(a: str, b: str, percent: int) -> Column:
    """False where the n-gram that ``a`` and ``b`` share can't be the first one that they share as similar sets.

    They have nothing in common before it, so no more than what is left of the
    smaller rest. Each similar pair passes at the first n-gram that it shares.
    """
    return (100 + percent) * F.least(f"{a}.left", f"{b}.left") >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _halved(words: Column) -> Column:
    half = (F.size(words) / 2).cast("int")
    return F.zip_with(F.slice(words, F.lit(1), half), F.slice(words, half + 1, half), lambda x, y: x.bitwiseXOR(y))


def _without_far(pairs: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b, na, nb) without those whose long sketches prove that the sets are less similar."""
    words = heads.select("cls", F.coalesce("long_sketch", "sketch").alias("words"))
    x, y = F.col("x"), F.col("y")
    found = pairs.join(words.select(F.col("cls").alias("a"), F.col("words").alias("x")), "a").join(words.select(F.col("cls").alias("b"), F.col("words").alias("y")), "b")
    even = found.withColumns({"x": F.when(F.size(x) > F.size(y), _halved(x)).otherwise(x), "y": F.when(F.size(y) > F.size(x), _halved(y)).otherwise(y)})
    bits = F.aggregate(F.zip_with(x, y, lambda v, w: F.bit_count(v.bitwiseXOR(w))), F.lit(0), lambda s, n: s + n)
    far = (F.size(x) == F.size(y)) & ((100 + percent) * bits > (100 - percent) * (F.col("na") + F.col("nb")))
    return even.where(~far).select(pairs.columns)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, na, nb) that are similar: overlaps are counted per fragment and summed.

    Where ids are repeated, a class can have its fragments twice, which count once.
    """
    one = sets.select(F.col("cls").alias("a"), "part", F.col("grams").alias("ga"))
    two = sets.select(F.col("cls").alias("b"), "part", F.col("grams").alias("gb"))
    overlap = F.max(F.size(F.array_intersect("ga", "gb"))).alias("common")
    parts = pairs.join(one, "a").join(two, ["b", "part"]).groupBy("a", "b", "na", "nb", "part").agg(overlap)
    counted = parts.groupBy("a", "b", "na", "nb").agg(F.sum("common").alias("common"))
    return counted.where((100 + percent) * F.col("common") >= percent * (F.col("na") + F.col("nb"))).select("a", "b")


def similarity_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose sets of ``size``-word n-grams are linked by a Jaccard similarity of ``percent`` or more.

    Documents with equal sets form one class, which one of them stands for from
    then on. Classes that share one of their rarest n-grams (see :func:`rarest`)
    are compared in steps, so that a large group of near copies does not become
    all its pairs: first each class with the smallest that has the n-gram (one
    such class, then those in other groups), then one class of each group found
    so far with a few of other groups, then each class with a few of other groups,
    and last all classes that the links still leave in different groups.
    Every candidate is decided by its exact overlap, summed over fragments of
    the n-gram order.

    Returns per row the id, ``n_shingles`` and ``component_id``, the smallest
    id reachable by links. Rows without words have no n-grams and stand
    alone, as do their null ids. Repeated rows belong to one group. Sets and
    n-grams are told apart by 64-bit hashes.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = f"id {id_type}, n long, cls long, sketch array<long>, long_sketch array<long>, slice int, counts binary"
    rows = stored(map_slices(texts, _described(size), described), "shingles")
    counts = gram_counts(rows.where("slice is not null"))
    rows = rows.where("slice is null").drop("slice", "counts")
    sets = rows.where("n > 0")
    heads = stored(sets.groupBy("cls").agg(*[F.min(c).alias(c) for c in ("id", "n", "sketch", "long_sketch")]), "classes")

    signed = stored(map_slices(texts.select("text"), _signed(size, percent, counts), "sign long, cls long, left long"), "rarest")
    # Stored tables have a known size, so small ones are broadcast and the large side is not shuffled.
    shared = signed.groupBy("sign").agg(F.min("cls").alias("hub"), F.max("cls").alias("last")).where("hub < last").select("sign", "hub")
    met = stored(signed.join(stored(shared, "shared"), "sign").distinct(), "signed")

    def similar(pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` that are similar; only texts of a pair are cut into fragments."""
        pairs = stored(pairs, "pairs")
        needed = pairs.select(F.explode(F.array("a", "b")).alias("cls")).distinct()
        needed = stored(heads.join(needed, "cls", "left_semi").select(F.col("id").alias("wanted")), "needed")
        wanted = texts.join(needed, F.col("id").eqNullSafe(F.col("wanted")), "left_semi")  # a class may have null ids only
        grams = map_slices(wanted.select("text"), _parted(size), "cls long, part int, grams array<long>")
        return stored(_similar(pairs, stored(grams, "fragments"), percent), "similar")

    def linked(groups: DataFrame, pairs: DataFrame) -> DataFrame:
        more = similar(pairs)
        return groups if more.isEmpty() else merged(groups, more)

    facts = heads.select("cls", "n", "sketch")

    def pairs_of(joined: DataFrame) -> DataFrame:
        a, b = F.struct("x.cls", "x.n"), F.struct("y.cls", "y.n")
        found = joined.select(F.least(a, b).alias("p"), F.greatest(a, b).alias("q")).distinct()
        found = found.select(F.col("p.cls").alias("a"), F.col("q.cls").alias("b"), F.col("p.n").alias("na"), F.col("q.n").alias("nb"))
        return stored(_without_far(stored(found, "met"), heads, percent), "near")

    def some_of(pairs: DataFrame, partners: int) -> DataFrame:
        """Up to ``partners`` of the ``pairs`` of each ``b``."""
        chosen = pairs.groupBy("b", "nb", F.pmod(F.xxhash64("a", "b"), F.lit(partners)).alias("k")).agg(F.min(F.struct("a", "na")).alias("x"))
        return chosen.select("x.a", "b", "x.na", "nb")

    def still_apart(pairs: DataFrame, tried: DataFrame, groups: DataFrame) -> DataFrame:
        """Those of ``pairs`` that are not ``tried`` yet and lie in different groups."""
        home = [groups.select(F.col("node").alias(k), F.col("component").alias(f"home_{k}")) for k in ("a", "b")]
        rest = pairs.join(home[0], "a", "left").join(home[1], "b", "left").where(~F.col("home_a").eqNullSafe(F.col("home_b")) | F.col("home_a").isNull())
        return rest.join(tried, ["a", "b"], "left_anti").select("a", "b", "na", "nb")

    spokes = met.where("cls <> hub").select("cls", "hub").distinct()
    near = spokes.join(facts.alias("x"), "cls").join(facts.alias("y"), F.col("hub") == F.col("y.cls")).where(_may_be_similar("x", "y", percent))
    near = pairs_of(near)
    one = some_of(near, 1)
    groups = components(similar(one))
    groups = linked(groups, still_apart(near, one, groups))

    possible = _may_start("x", "y", percent) & _may_be_similar("x", "y", percent)
    for one_per_group in (True, False):
        members = met.join(groups, F.col("cls") == F.col("node"), "left").select("sign", "cls", "left", F.coalesce("component", "cls").alias("component"))
        if one_per_group:
            members = members.groupBy("sign", "component").agg(F.min(F.struct("cls", "left")).alias("x")).select("sign", "component", "x.*")
        counts = members.groupBy("sign", "component").count()
        split = counts.groupBy("sign").agg(F.count(F.lit(1)).alias("groups"), F.max_by("component", F.struct("count", "component")).alias("main"))
        apart = members.join(split.where("groups > 1"), "sign").join(facts, "cls").select("sign", "cls", "left", "component", "main", "n", "sketch")
        apart = stored(apart, "apart")
        if one_per_group:
            row = F.struct("cls", "left", "n", "sketch")
            mixed = Window.partitionBy("sign").orderBy(F.xxhash64("sign", "cls"))
            partners = F.array(*[F.lead(row, k).over(mixed) for k in range(1, _PARTNERS + 1)])
            joined = apart.select(row.alias("x"), partners.alias("partners")).select("x", F.explode("partners").alias("y"))
            joined = joined.where("y is not null").where(possible)
        else:
            x, y = apart.where("component <> main").alias("x"), apart.alias("y")
            joined = x.join(y, (F.col("x.sign") == F.col("y.sign")) & (F.col("x.component") != F.col("y.component")) & possible)
        cross = pairs_of(joined)
        some = some_of(cross, _PARTNERS)
        groups = linked(groups, some)
    groups = linked(groups, still_apart(cross, some, groups))

    least = heads.join(groups, F.col("cls") == F.col("node")).groupBy("component").agg(F.min("id").alias("least"))
    labels = groups.join(least, "component").select(F.col("node").alias("cls"), "least")
    named = heads.join(labels, "cls", "left").select("cls", F.coalesce("least", "id").alias("component_id"))
    return rows.select("id", "n", "cls").join(named, "cls", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    return similarity_groups(documents(spark, root), size=3, percent=90)
