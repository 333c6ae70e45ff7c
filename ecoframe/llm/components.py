"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoframe.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b), as (node, component).

    Every round takes the smallest label among a node and its neighbours and
    then the label of that label, so long chains need few rounds. Labels are
    written to shared storage each round.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        new = labels.join(near, F.col("node") == F.col("a")).select("node", F.least("component", "near").alias("to"), F.col("component").alias("old"))
        jump = labels.select(F.col("node").alias("at"), F.col("component").alias("further"))
        new = stored(
            new.join(jump, F.col("to") == F.col("at")).select("node", F.least("to", "further").alias("component"), "old"), "labels"
        )
        labels = new.select("node", "component")
        if new.where("component <> old").isEmpty():
            return labels


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after further ``links`` (a, b) have joined some of them.

    Only the components that the new links touch are labelled again, each as
    one node. Nodes that ``groups`` lacks are added.
    """
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    known = groups.union(ends.join(groups, "node", "left_anti").select("node", F.col("node").alias("component")))
    known = stored(known, "labels")
    one, two = (known.select(F.col("node").alias(end), F.col("component").alias(f"home_{end}")) for end in ("a", "b"))
    between = links.join(one, "a").join(two, "b").where("home_a <> home_b").select(F.col("home_a").alias("a"), F.col("home_b").alias("b"))
    moves = components(between).select(F.col("node").alias("component"), F.col("component").alias("to"))
    return stored(known.join(moves, "component", "left").select("node", F.coalesce("to", "component").alias("component")), "labels")
