"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import store


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b, both long).

    ``component`` is the smallest node that can be reached.  Large-star and
    small-star steps alternate until nothing changes: each node hands its
    neighbours on to the smallest one it knows, so the graph turns into stars in
    a number of steps that grows with the logarithm of its size.  No step needs
    the neighbours of a node in one place.  Loops and repeated edges are allowed.
    """
    edges = edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    edges, mark = _stored(edges)
    while True:
        edges, new_mark = _stored(_small_star(_large_star(edges)))
        if new_mark == mark:
            break
        mark = new_mark
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    edges = store(edges.distinct(), "edges")
    sums = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return edges, tuple(sums)


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is tied to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are tied to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (
        edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        .union(least.select("a", F.col("m").alias("b")))
        .where("a <> b")
    )
