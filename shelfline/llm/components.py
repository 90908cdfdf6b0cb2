"""Connected components of a graph held as a table of edges.

Large-star and small-star steps alternate (Kiveris et al., "Connected
Components in MapReduce and Beyond"): each node's larger neighbours, then its
smaller ones, are linked to the least node it knows. Both keep components
intact and shorten every path, until each node is linked to its component's
least node alone. No task gathers a node's neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.common import stage


def large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node next to it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(least).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's least node, for every node
    of ``edges`` (columns ``a`` and ``b``, both long) but the least ones."""
    forward = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, before = stage(forward.distinct(), "components"), None
    while True:
        now = stage(small_star(large_star(now)), "components")
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = mark
