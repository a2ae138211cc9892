"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import materialize


def _hang(edges: DataFrame) -> DataFrame:
    """Join every ``b`` of a node ``a`` to the smallest of them, and ``a`` itself too."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b`` (long).

    Each round hangs the larger neighbours of a node, then its smaller ones, to
    the smallest neighbour, until nothing changes. The rounds grow with the
    logarithm of the graph, and every round is written, so a lost executor does
    not repeat the earlier ones.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = materialize(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        # Larger neighbours, to the least of all neighbours and the node itself.
        large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        # Smaller neighbours and the node, to the least of them.
        hung = _hang(large)
        small = hung.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(hung.select("a", "least"))
        edges = materialize(small.distinct())
