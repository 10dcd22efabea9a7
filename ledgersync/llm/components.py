"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge.

    ``edges`` has two columns of one orderable type, in any direction, repeated
    or not; rows with a null end and loops are ignored. Returns ``node`` and
    ``root``, the smallest node reachable; every node with an edge appears once.

    A round hangs each node's larger neighbours, then its smaller ones, on its
    smallest neighbour. The number of edges never grows, and long chains halve,
    so a few rounds suffice. Smallest neighbours are found with partial
    aggregation, so a hub's edges are combined before they are shuffled.
    """
    a, b = edges.columns
    current = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    current = checkpointed(current.distinct())
    state = _state(current)
    while True:
        current = checkpointed(_hang_smaller(_hang_larger(current)))
        following = _state(current)
        if following == state:
            break
        state = following
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    """Edge count and an order-free digest; equal digests mean that a round changed nothing."""
    digest = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(digest), F.sum(digest % 1_000_003)).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    hung = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hung.where("u != v").distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    hung = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hung.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
