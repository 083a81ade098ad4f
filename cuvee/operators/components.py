"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.session import work_dir


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row per linked node: ``node`` and ``root``, the smallest node reachable over the links.

    Stars are contracted in turn: every node's larger neighbours, then its smaller ones, are tied to its
    smallest neighbour. The number of turns grows with the logarithm of the longest chain, and each turn
    aggregates before it joins, so that a node with very many links is no single task. Links with a null
    end are ignored; nodes without links do not appear.
    """
    work_dir(links.sparkSession)

    def tie(edges: DataFrame, to: DataFrame) -> DataFrame:
        lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
        tied = edges.join(lowest, "a").select(F.col("b").alias("a"), "m").union(to.join(lowest, "a").select("a", "m"))
        return tied.where("a > m").select("a", F.col("m").alias("b")).distinct()

    edges = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where(
        F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        # Larger neighbours (and the node itself) first; the smaller side of each link then has its turn.
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(lowest, "a").select(
            F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        edges = tie(large, large.select("a").distinct()).checkpoint()
