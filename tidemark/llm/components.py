"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.worktables import stored


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``node``, itself included."""
    return links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))


def large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbourhood."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return both.join(_nearest(both), "node").filter("other > node").select(F.col("other").alias("node"), F.col("root").alias("other"))


def small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    moved = links.join(_nearest(links), "node").select(F.col("other").alias("node"), F.col("root").alias("other"))
    return moved.unionByName(_nearest(links).withColumnRenamed("root", "other")).filter("node <> other")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for all nodes that have links.

    ``links`` has the columns ``node`` and ``other``.  Repeated links, links in
    both directions and links of a node to itself change nothing; links with a
    null end are ignored.  Every step is a grouped minimum and a join, so a
    node with very many links is combined before the shuffle and split by
    adaptive execution after it.
    """
    oriented = links.filter("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    current, before = stored(oriented, "links"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if state == before:
            return current.select("node", F.col("other").alias("component")).unionByName(
                current.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        current, before = stored(small_star(large_star(current).distinct()).distinct(), "links"), state
