"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendmesh.plans.workspace import shared


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of one type).

    The component is the smallest node that can be reached.  Every round
    hangs each node's larger neighbours on its smallest one, then its smaller
    neighbours likewise, which turns any component into a star in a number of
    rounds that grows with the logarithm of its size.  Work is spread by
    joins and pre-aggregated minima, so a node with very many links is no
    bottleneck.  Links that are null at either end, and links of a node to
    itself, join nothing and are left out.
    """
    a, b = links.columns
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct()
    )
    edges, before = shared(edges), None
    while (state := _fingerprint(edges)) != before:
        before = state
        if not state[0]:
            break
        edges = shared(_small_star(_large_star(edges)).distinct())
    roots = edges.select(F.col("component").alias("node"), "component").distinct()
    return edges.unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple[int, int | None]:
    """Number and checksum of the links: equal in two rounds only when nothing moved."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(20,0)"))).first()
    return row[0], row[1]


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = both.groupBy("node").agg(F.min("component").alias("_least"))
    joined = both.join(least, "node").where(F.col("component") > F.col("node"))
    return joined.select(F.col("component").alias("node"), F.least("node", "_least").alias("component")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("component").alias("_least"))
    moved = edges.join(least, "node").where(F.col("component") != F.col("_least"))
    return moved.select(F.col("component").alias("node"), F.col("_least").alias("component")).unionByName(
        least.withColumnRenamed("_least", "component")
    )
