"""Spread documents evenly over shards while keeping linked ones together."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoframe.llm.common import documents, numbered, stored


#: Stretches of the line on which linked ids are laid out before they move.
STRETCHES = 4096


def first_shards(state: DataFrame, total: int, shards: int) -> DataFrame:
    """``state`` (id, link, members) with a first ``shard`` per id, from a line cut into equal parts.

    The members of an id's largest link lie side by side on the line, at a
    place given by the link's hash. Large groups lie eight times as close as
    the rest, so that few other rows come between them. The rows without links
    are taken to lie evenly on the line.
    """
    home = state.groupBy("id").agg(F.max(F.struct("members", "link")).alias("home"))
    width = F.least(F.lit(STRETCHES), F.ceil(F.col("home.members") * STRETCHES / (8 * total))).cast("int")
    at = F.pmod(F.xxhash64("home.link"), STRETCHES - width + 1) + F.pmod(F.xxhash64("id"), width)
    home = stored(home.select("id", at.cast("int").alias("at")), "shard-line")
    counts = dict(home.groupBy("at").count().collect())  # at most STRETCHES rows
    linked = sum(counts.values())
    apart = max(0, total - linked) / STRETCHES
    starts, before = [], 0.0
    for stretch in range(STRETCHES):
        if before * shards >= (len(starts) + 1) * max(total, linked) and len(starts) < shards - 1:
            starts.append(stretch)
        before += counts.get(stretch, 0) + apart
    shard = sum((F.when(F.col("at") >= x, 1).otherwise(0) for x in starts), F.lit(0))
    return state.join(home.select("id", shard.alias("shard")), "id")


def admitted(demand: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], float]:
    """How many of the moves asked for, per (from, to), fit: a shard takes as many as leave it, and its room."""
    flow = {k: float(n) for k, n in demand.items()}
    changed = True
    while changed:
        changed = False
        for shard, free in enumerate(room):
            coming = sum(n for (_, to), n in flow.items() if to == shard)
            places = max(0.0, free + sum(n for (at, _), n in flow.items() if at == shard))
            if coming > places * 1.001 + 0.5:
                flow = {k: n * places / coming if k[1] == shard else n for k, n in flow.items()}
                changed = True
    return flow


def propagate_labels(links: DataFrame, total: int, shards: int) -> DataFrame:
    """A shard for every linked id: ``links`` (id, link) joins ids that share a link.

    Ids start beside those they share their largest link with (see
    :func:`first_shards`). In each round an id looks at the shards of its
    neighbours (counted per link, never as pairs) and asks to move where most
    of them are. A shard of ``total // shards`` places takes as many as it has
    room for and as leave it in the same round, so full shards swap; a new draw
    each round says who moves. A group that fits moves whole, a larger one is
    split by id. A shard that can take nobody is not asked again, so a group
    too large for one shard fills a few shards instead of all. The rounds end
    when no wish can be met, or when three in a row leave no fewer wishes. Ids
    without neighbours are not in the result.
    """
    links = links.where(F.col("id").isNotNull() & F.col("link").isNotNull()).distinct()
    shared = links.groupBy("link").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    state = stored(links.join(shared, "link").select("id", "link", "members"), "shard-links")
    state = stored(first_shards(state, max(1, total), shards).select("id", "link", "shard"), "shard-labels")
    quota = total // shards
    closed: set[int] = set()
    fewest, idle = math.inf, 0
    for turn in itertools.count():
        # Neighbours per shard; the fraction breaks ties alike for all members of a link.
        tally = state.groupBy("link").agg(
            F.count(F.lit(1)).alias("members"),
            F.array(*[F.count_if(F.col("shard") == s) + F.pmod(F.xxhash64("link", F.lit(s)), F.lit(1000)) / 2001 for s in range(shards)]).alias("near"),
        )
        votes = state.join(tally, "link").groupBy("id", "shard").agg(
            F.max("members").alias("members"),
            F.min("link").alias("link"),
            *[F.sum(F.col("near")[s]).alias(f"near{s}") for s in range(shards)],
        )
        best = F.greatest(*[
            F.struct(F.when(F.lit(s not in closed) | (F.col("shard") == s), F.col(f"near{s}")).otherwise(-1.0).alias("votes"), F.lit(s).alias("to"))
            for s in range(shards)
        ])
        wishes = stored(votes.select("id", "shard", "members", "link", best["to"].alias("to")).where("to <> shard"), "shard-wishes")
        demand = {(r["shard"], r["to"]): r["count"] for r in wishes.groupBy("shard", "to").count().collect()}  # one row per pair of shards
        asked = sum(demand.values())
        idle = 0 if asked < fewest else idle + 1
        fewest = min(fewest, asked)
        if not demand or idle == 3:
            break
        placed = dict(state.groupBy("shard").agg(F.count_distinct("id")).collect())  # one row per shard
        flow = admitted(demand, [quota - placed.get(s, 0) for s in range(shards)])
        taken = [sum(n for (_, to), n in flow.items() if to == s) for s in range(shards)]
        full = {to for _, to in demand if taken[to] < 1}
        if full:
            closed |= full
            idle = 0
        if max(taken) < 1:
            continue
        share = F.array(*[F.lit(flow.get((at, to), 0.0) / demand.get((at, to), 1)) for at in range(shards) for to in range(shards)])
        fits = F.col("members") <= F.array(*[F.lit(n) for n in taken])[F.col("to")]
        draw = F.pmod(F.xxhash64(F.when(fits, F.xxhash64("link")).otherwise(F.xxhash64("id")), F.lit(turn)), F.lit(1_000_000)) / 1_000_000
        moves = wishes.where(draw < share[F.col("shard") * shards + F.col("to")]).select("id", "to")
        state = stored(state.join(moves, "id", "left").select("id", "link", F.coalesce("to", "shard").alias("shard")), "shard-labels")
    return state.groupBy("id").agg(F.min("shard").alias("shard"))


def balanced_shards(docs: DataFrame, links: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every row on one of ``shards`` shards whose row counts differ by one at most.

    Linked rows keep the shard that :func:`propagate_labels` found; rows
    without neighbours, and linked ones beyond a shard's places, fill the free
    places. Returns the id, ``size`` (UTF-8 bytes of the text plus 1; a null
    text has none), ``text_crc32`` (0 for a null text), ``shard`` and ``slot``
    (its place there, from 0 without gaps). Null and repeated ids get places
    like any other row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    total = docs.count()
    places = [total // shards + (s < total % shards) for s in range(shards)]
    labels = propagate_labels(links, total, shards)
    order = ["id", "size", "text_crc32"]
    placed = stored(numbered(stored(rows.join(labels, "id", "left"), "shard-rows"), "shard", order, "slot"), "shard-slots")
    fixed = F.col("shard").isNotNull() & (F.col("slot") < F.array(*[F.lit(p) for p in places])[F.col("shard")])
    staying = placed.where(fixed)
    taken = dict(staying.groupBy("shard").count().collect())  # one row per shard
    waiting = numbered(placed.where(~F.coalesce(fixed, F.lit(False))).withColumn("shard", F.lit(0)), "shard", order, "turn")
    shard, slot, start = F.lit(None).cast("int"), F.lit(None).cast("long"), 0
    for s in range(shards):
        free = places[s] - taken.get(s, 0)
        here = F.col("turn").between(start, start + free - 1)
        shard = F.when(here, F.lit(s)).otherwise(shard)
        slot = F.when(here, F.col("turn") - start + taken.get(s, 0)).otherwise(slot)
        start += free
    filled = waiting.select(*order, shard.alias("shard"), slot.alias("slot"))
    return staying.select(*order, "shard", "slot").unionByName(filled).withColumnRenamed("id", id_col)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of documents, equal texts together, with row counts at most one apart.

    Null texts count as equal to each other, but not to empty ones.
    """
    docs = documents(spark, root)
    links = docs.select(F.col("doc_id").alias("id"), F.coalesce(F.md5("text"), F.lit("no text")).alias("link"))
    return balanced_shards(docs, links).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
