"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import settled


def _in_stars(edges: DataFrame) -> bool:
    """Whether every node that has a smaller neighbour has no other one, so that each component hangs on its smallest node."""
    seen = edges.union(edges.select("b", "a")).groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
    return seen.where("low < a AND n > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b); a component is named by its smallest node.

    Alternates two steps until only stars are left: every node hands its larger neighbours to the smallest node
    it sees, then its smaller ones. Only edges are kept, never a node's list of neighbours, and minima are
    combined before each shuffle. Edges with a NULL end are left out.
    """
    e = settled(edges.where("a IS NOT NULL AND b IS NOT NULL").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    loops, e = e.where("a = b").select("a", "b"), e.where("a <> b")
    while not _in_stars(e):
        back = e.select(F.col("b").alias("a"), F.col("a").alias("b"))
        least = e.union(back).groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        e = back.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = e.groupBy("a").agg(F.min("b").alias("low"))
        # A node stays with its smallest neighbour, and so do its other neighbours.
        other = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
        e = settled(e.join(low, "a").select(other.alias("a"), F.col("low").alias("b")).distinct())
    stars = e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(e.select("b", "b")).union(loops).groupBy("node").agg(F.min("component").alias("component"))
