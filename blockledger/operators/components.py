"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockledger.session import cut_lineage


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour. Written first, so that Spark may split the join of a node with very many neighbours."""
    return cut_lineage(edges.groupBy("a").agg(F.min("b").alias("low")))


def _hang(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours, moved to the smallest node among its neighbours and itself."""
    both = edges.union(edges.select("b", "a"))
    lowest = _lowest(both).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _gather(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, moved to the smallest of them. Edges run from larger to smaller."""
    lowest = _lowest(edges)
    moved = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for each node that isn't the smallest.

    ``edges`` has the node ids in its two columns, in any order, repeated or
    not. The number of passes grows with the logarithm of the longest chain;
    each cuts its lineage in the shared checkpoint folder.
    """
    left, right = edges.columns
    now = cut_lineage(edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
                      .where("a > b").distinct())
    state = None
    while True:
        # A fixed point has the same edges, so the same number and the same sum of hashes.
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or mark[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = mark
        now = cut_lineage(_gather(cut_lineage(_hang(now))))
