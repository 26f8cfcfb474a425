"""Connected components of a large graph of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import cut_lineage


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node to the least node among it and its neighbours."""
    if large:
        edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # An edge (a, b) has a > b, so without the reversed edges b runs over the smaller neighbours.
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")).withColumnRenamed("a", "_a")
    joined = edges.join(least, F.col("a") == F.col("_a"))
    if large:
        out = joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select(F.col("_a").alias("a"), F.col("m").alias("b")))
    return out.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its least node.

    Rounds repeat until the edges form stars, which takes few rounds even for
    long chains.  Each round's edges are stored, so a lost executor repeats one.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if state == before or not state["n"]:
            break
        before = state
        edges = cut_lineage(_stars(_stars(edges, True), False))
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
