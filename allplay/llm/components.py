"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allplay.llm.storage import stored


def _hooked(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node (those above it, or those below it and itself) to the smallest one."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    side = both if larger else both.where("b < a")
    low = side.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = side.join(low, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        low.select("a", F.col("m").alias("b"))).where("a <> b")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Each round links every node's neighbours to the smallest of them, until all links form stars. Links
    stay in Spark; a round is written to the shared folder, so a lost executor costs one round at most.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        edges = stored(_hooked(_hooked(edges, True), False).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
