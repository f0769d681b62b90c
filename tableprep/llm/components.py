"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component
    is named by its smallest node.

    Alternating large-star and small-star steps: every step points a node's
    neighbours at the smallest node it can see, so the table shrinks to one
    edge per node after a number of steps that grows with the logarithm of
    the longest path.  A node with very many edges is only ever an aggregation
    key with map-side combining and the large side of a join.  The smallest
    neighbours are written before that join, since adaptive execution splits a
    frequent key only where neither side is aggregated on the way.  Each step is
    written to the shared checkpoint folder, so a lost executor costs one step at
    most, and so is the result.

    Edges with a null end and loops are ignored; repeated edges count once; an
    empty table gives an empty result.
    """
    current = _written(edges.select("a", "b").where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = _mark(current)
    while True:
        following = _written(_small_star(_written(_large_star(current))))
        reached = _mark(following)
        if reached == mark:
            break
        current, mark = following, reached
    roots = current.select(F.col("b").alias("node")).distinct()
    return cut_lineage(current.select(F.col("a").alias("node"), F.col("b").alias("component"))
                       .unionByName(roots.withColumn("component", F.col("node"))), "components")


def _written(edges: DataFrame) -> DataFrame:
    return cut_lineage(edges, "component-edges")


def _mark(edges: DataFrame) -> tuple:
    """Count and order-free checksum: equal when a step changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _written(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = _written(edges.groupBy("a").agg(F.min("b").alias("m")))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
