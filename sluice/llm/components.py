"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import store


def _hang_on_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to its smallest neighbour (the node included).

    Larger neighbours only ("large star") flattens trees; smaller ones only ("small
    star") merges them.  Both keep the graph's components.
    """
    if larger_only:
        around = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    if larger_only:
        moved = around.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = around.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            low.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``, both long).

    A component is named by its smallest node.  The edges stay a distributed table
    throughout; each pass writes it once, and only its row count and checksum reach the
    driver.  Nodes without an edge to another node are left out.
    """
    state, now = None, store(edges.where("a != b").select("a", "b").distinct(), "links")
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        now = store(_hang_on_smallest(_hang_on_smallest(now, True), False), "links")
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionAll(stars.select(F.col("component").alias("node"), "component").distinct())
