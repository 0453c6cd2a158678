"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Name each linked node's component after its smallest node.

    ``links`` has columns ``a`` and ``b`` of one type. Returns ``node`` and
    ``component`` for all linked nodes but the smallest of each component, whose
component is itself. Each step points the larger
    neighbours of every node at its smallest neighbour, then the smaller ones,
    until every node points at its component's smallest node. The steps are a
    small multiple of the logarithm of the longest chain.
    """
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    ends = checkpointed(ends.distinct())
    before = _sum(ends)
    while before[0]:
        both = ends.unionByName(ends.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("near").alias("least"))
        small = large.join(least, "node").select(
            F.when(F.col("near") == F.col("least"), F.col("node")).otherwise(F.col("near")).alias("node"),
            F.col("least").alias("near"),
        )
        pointed = large.join(least, "node").select("node", F.col("least").alias("near"))
        ends = checkpointed(small.unionByName(pointed).where("node <> near").distinct())
        after = _sum(ends)
        if after == before:
            break
        before = after
    return ends.select("node", F.col("near").alias("component"))


def _sum(ends: DataFrame) -> tuple:
    """The number of links and a checksum over them."""
    total = F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))
    return tuple(ends.agg(F.count(F.lit(1)), total).first())
