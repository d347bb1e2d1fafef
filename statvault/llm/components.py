"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statvault.llm.tables import written


def _relink(edges: DataFrame) -> DataFrame:
    """Link each node's neighbours, and the node, to the smallest of them."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    least = least.select("a", F.least("a", "low").alias("low"))
    linked = both.join(least, "a")
    return (linked.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least.select("a", F.col("low").alias("b")))
            .where("a != b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b; longs) reaches: node, component.

    Every round links all neighbours of a node to their smallest, so that paths shorten to
    about half, until each component is a star around its smallest node. Only sums of hashes
    reach the driver. A component's smallest node is in the result too; loops are ignored.
    """
    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                     .first())

    edges = written(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before, now = None, state(edges)
    while now != before:
        edges = written(_relink(edges), "edges")
        before, now = now, state(edges)
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
