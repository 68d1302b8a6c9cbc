"""Connected components of a link table, by joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazas.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """Smallest node of each linked node's connected component: columns ``node``, ``root``.

    ``edges`` has the columns ``a`` and ``b``. Alternates star contractions:
    every node first hangs its larger neighbours, then its smaller ones, on the
    smallest node it knows. The number of edges never grows, and long chains
    shrink by a constant factor a step.
    """

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("far")).join(least, "a")
        edges = larger.select(F.col("far").alias("a"), F.col("low").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(smaller.union(least.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
