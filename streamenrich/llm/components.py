"""Connected components of a graph of any size, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamenrich.operators.common import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node in an edge ``a, b``; the component is its smallest node.

    Each round links nodes to the smallest neighbour known, first the greater ones and then the others,
    until the edges are stars around the smallest nodes. Minima are combined before each shuffle, and
    no neighbourhood is collected. Rounds are written to the checkpoint folder, and their number grows
    with the logarithm of the longest path.
    """
    edges = _descending(edges)
    seen = None
    while True:
        edges = materialize(edges)
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
        edges = _small_star(_large_star(edges))


def _descending(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return _descending(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _descending(moved.union(least.select("a", "least")))
