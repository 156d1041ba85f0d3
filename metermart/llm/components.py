"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metermart.llm.common import written


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Returns (node, root) for every node of ``edges`` (a, b), root being its component's smallest node.

    Alternates two rewrites until nothing changes, which takes a number of steps logarithmic in
    the graph's size: link each node's larger neighbours to its smallest one, then each node's
    smaller neighbours. Every step keeps the components and writes its edges to the shared folder.
    Self-loops and null nodes are ignored.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    before = _signature(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("m"))
        down = (up.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .union(lowest.select("a", F.col("m").alias("b"))).distinct())
        edges = written(down, "links")
        after = _signature(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = after
