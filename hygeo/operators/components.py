"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., 2014) shrink every component to
a star around its smallest node in O(log^2 n) rounds. Each round is a pair of shuffles on the
edge list; the edge list is checkpointed every round so the lineage never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygeo.session import checkpoint

MAX_ROUNDS = 64


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    e = _both_ways(edges)
    m = e.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = e.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.filter(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    e = _both_ways(edges).filter(F.col("v") < F.col("u"))
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    j = e.join(m, "u")
    out = j.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        j.select("u", F.col("m").alias("v")))
    return out.filter(F.col("u") != F.col("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and checksum of a set of distinct edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that appears in an edge; root is the component's least node.

    ``edges`` has long columns u and v.
    """
    e = checkpoint(edges.select("u", "v").filter(F.col("u") != F.col("v")).distinct())
    if e.isEmpty():
        return e.select(F.col("u").alias("node"), F.col("v").alias("root"))
    before = _fingerprint(e)
    for _ in range(MAX_ROUNDS):
        e = checkpoint(_small_star(_large_star(e)))
        after = _fingerprint(e)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    stars = _both_ways(e).groupBy("u").agg(F.min("v").alias("root"))
    return stars.select(F.col("u").alias("node"), F.least(F.col("u"), F.col("root")).alias("root"))
