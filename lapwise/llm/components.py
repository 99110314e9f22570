"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node it can reach, ``root``, for every node that has a smaller one to reach.

    ``edges`` has the columns ``a`` and ``b``. Each step links every node's
    larger neighbours, then its smaller ones, to the smallest node around it,
    until only stars are left; the steps grow with the logarithm of the node
    count. Neighbours are never gathered in one place.
    """
    pairs = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node <> root")
    pairs = stored(pairs.distinct(), "links")
    while not _is_stars(pairs):
        both = pairs.union(pairs.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        pairs = (both.join(least, "node").filter("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = pairs.groupBy("node").agg(F.min("root").alias("least"))
        pairs = (pairs.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
                 .filter("node <> root").distinct())
        pairs = stored(pairs, "links")
    return pairs


def _is_stars(pairs: DataFrame) -> bool:
    """Whether every node has one root and no root has another."""
    ends = pairs.select("node", F.lit(2).alias("n")).union(pairs.select("root", F.lit(1)).distinct())
    return ends.groupBy("node").agg(F.sum("n").alias("n")).filter("n > 2").isEmpty()
