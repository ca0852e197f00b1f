"""Connected components of an edge list, as iterated DataFrame joins.

Implements the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is one
aggregation and one join, the number of rounds grows with the logarithm of
the graph size, and no node's neighbourhood is gathered into one row. Lineage
is cut with ``checkpoint()`` into the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.session import shared_dir


# Repeated edges inside a round only repeat work, never change a minimum, so
# each round removes duplicates once, at its end.

def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    e = _both_ways(edges)
    m = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return e.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient every edge from the larger to the smaller node.
    e = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    linked = e.join(m, "u").select(F.col("v").alias("u"), "m")
    own = m.select("u", "m")
    return linked.unionByName(own).where(F.col("u") != F.col("m")).select("u", F.col("m").alias("v"))


def _checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder, computing it once (it is kept while being written)."""
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def _signature(edges: DataFrame) -> tuple:
    """Stand-in for an edge set: its size and two sums of independent hashes.

    The rounds stop when the edge set no longer changes.
    """
    return tuple(edges.select(
        F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("long")), F.sum(F.xxhash64("u", "v") % 1_000_000_007),
    ).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the least node of its component.

    ``edges`` holds ``src`` and ``dst`` of one orderable type; self-loops mark
    isolated nodes. Returns ``node`` and ``component``.
    """
    shared_dir(edges.sparkSession)
    # The input is computed once: nodes and the first edge set both read this copy.
    base = _checkpoint(edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).distinct())
    nodes = base.select(F.col("u").alias("n")).unionByName(base.select(F.col("v").alias("n"))).distinct()
    e = base.where(F.col("u") != F.col("v"))
    previous = _signature(e)
    while True:
        e = _checkpoint(_small_star(_large_star(e)).distinct())
        signature = _signature(e)
        if previous == signature:
            break
        previous = signature
    # After convergence every component is a star around its least node.
    labels = e.groupBy("u").agg(F.min("v").alias("c"))
    out = nodes.join(labels, nodes["n"] == labels["u"], "left")
    return out.select(F.col("n").alias("node"), F.coalesce(F.least(F.col("c"), F.col("n")), F.col("n")).alias("component"))
