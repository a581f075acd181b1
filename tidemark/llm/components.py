"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (a, b: long).

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest neighbour, then its smaller neighbours
    likewise.  Both keep the components, and the graph shrinks to one star
    per component.  A node with very many neighbours only meets its own
    smallest neighbour, found by a partial aggregate, so no task gathers
    its neighbourhood.  Returns (node, component) for every node that has
    an edge to another node; no edges give no rows.
    """
    edges = checkpointed(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = checkpointed(small.select("e.*").where("a != b").distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    """Number of edges and an order-free digest of them."""
    digest = F.bit_xor(F.xxhash64("a", "b"))
    return tuple(edges.agg(F.count("*"), digest).first())
