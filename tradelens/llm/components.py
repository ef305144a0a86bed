"""Connected components of a graph given as an edge table, with all rounds on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import gathered, settle, shuffles_removed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long); component is its smallest node.

    Each round joins every node to the smallest node seen from it (large-star, then
    small-star), so long chains shrink in a few rounds. Only one number per round, whether
    anything changed, reaches the driver. The minimum per node is an aggregate that combines
    before it is shuffled, and is settled before the join, so that adaptive execution can
    split a node with a large share of the edges. The tables of a round lie in no more partitions
    than their rows need, as there are many rounds. Self-loops give the node itself; null ends
    are dropped.
    """
    links = settle(edges.where("a is not null and b is not null")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _fingerprint(links)
    while True:
        most = 3 * state[0]  # rows of any table of this round: each link both ways, and its nodes
        links = gathered(links, state[0])
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = settle(gathered(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), most))
        # large-star: neighbours above the node go to the smallest one seen from it
        larger = gathered(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                          .unionByName(low.select("a", F.col("low").alias("b"))).distinct(), most)
        # small-star: a node and its lower neighbours all go to its smallest one
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        links = settle(gathered(larger.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                                .unionByName(least.select("a", F.col("low").alias("b"))).distinct(), most))
        now = _fingerprint(links)
        if now == state:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        state = now


def _fingerprint(links: DataFrame) -> tuple:
    """Count of the links, and hash sum of those between different nodes: equal when a round changed nothing."""
    with shuffles_removed(links.sparkSession):
        return tuple(links.agg(F.count("*"), F.sum(F.when(F.col("a") != F.col("b"), F.xxhash64("a", "b").cast("decimal(38,0)")))).first())
