"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.session import settle


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (
        both.join(_smallest_neighbour(both), "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = _smallest_neighbour(edges)
    moved = edges.join(least, "a").where(F.col("b") > F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is named by its smallest node.

    Edges are undirected; NULL ends are ignored, repeats and self-links are
    harmless. Alternating star steps turn each component into one star around
    its smallest node, in about log(diameter) steps, and run until nothing
    changes. Smallest neighbours are aggregated map-side and joined back one
    row per node, so a node with very many links can be split over tasks.
    Every step is checkpointed to the shared folder, so a lost executor costs
    one step.
    """
    ends = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    # A step reads its links several times; whatever computes the edges runs once.
    ends = settle(ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct())
    alone = ends.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = ends.where("a <> b")
    before, state = None, ()
    while state != before:
        # Equal number and digest of the links mean that a step changed nothing.
        links = settle(_small_star(_large_star(links)))
        before, state = state, tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
