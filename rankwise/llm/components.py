"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm.tables import settled

PAIRS_PER_TASK = 500_000


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node, component`` for every node of ``links``; the component is its smallest node.

    Each round points the larger neighbours of every node to its smallest neighbour, then does the
    same for the smaller ones, until nothing changes (a number of rounds that grows with the
    logarithm of the longest path).  Minima are aggregated before the shuffle and neighbours are
    never gathered, so a node may have any number of links.  Links to null or to the node
    itself only make it appear as a node of its own.
    """
    every = settled(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u is not null").distinct())
    nodes = every.select(F.col("u").alias("node")).union(every.select("v")).distinct()
    pairs, before = every.where("u > v"), None
    while (now := _state(pairs)) != before:
        before, tasks = now, 1 + now[0] // PAIRS_PER_TASK
        both = pairs.union(pairs.select("v", "u")).coalesce(tasks)
        smallest = both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("m"))
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).coalesce(tasks)
        smallest = larger.groupBy("u").agg(F.min("v").alias("m")).coalesce(tasks)
        hung = larger.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = settled(hung.union(smallest).where("u > v").coalesce(tasks).distinct().coalesce(tasks))
    return (nodes.join(pairs.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root")), "node", "left")
            .select("node", F.coalesce("root", "node").alias("component")))


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
