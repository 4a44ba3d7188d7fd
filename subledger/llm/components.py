"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.common import saved


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node is tied to one smaller node, which is tied to larger ones only."""
    ends = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(edges.select(F.col("b").alias("a"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.agg(F.count_if((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1)))).first()[0] == 0


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node with an edge.

    ``edges``: a, b (long).  Returns node, component.  Every node is tied to its
    smallest neighbour, first for larger and then for smaller neighbours, until
    each component is a star around its smallest node.
    The graph stays distributed and is written down after each step.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "edge_centres")
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = saved(large.where("a != b").distinct(), "edges")
        least = saved(large.groupBy("a").agg(F.min("b").alias("least")), "edge_centres")
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = saved(small.where("a != b").distinct(), "edges")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
