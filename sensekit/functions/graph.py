"""Connected components as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the component's smallest node) for every node of ``edges`` (a, b).

    Nodes may be of any sortable type, structs included. Each round hangs the larger neighbours of a node on its smallest
    one, then a node with its smaller neighbours on the smallest of these, until only stars are left. That takes a number of
    rounds that grows with the logarithm of the longest chain; no task ever holds a whole component.
    """
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        hung = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(hung.where("a > b").distinct())
        twice = edges.groupBy("a").count().where("count > 1")
        between = edges.join(edges.select(F.col("b").alias("a")), "a", "left_semi")
        if twice.isEmpty() and between.isEmpty():
            break
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
