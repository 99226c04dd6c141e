"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of an edge list.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats and
    loops do not matter. Returns ``node, component`` for the nodes that have
    an edge to another node. Empty edges give no rows.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest neighbour, then its smaller ones. Each step
    takes a grouped minimum and a join, so a node with very many neighbours
    is not gathered in one task, and the number of rounds grows with the
    logarithm of the component size. Every round is checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    edges = _ordered(edges).checkpoint()
    before = _digest(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = _ordered(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        pairs = edges.join(low, "a")
        edges = _ordered(
            pairs.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
        ).checkpoint()
        after = _digest(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = after


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
