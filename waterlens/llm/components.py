"""Connected components of large edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterlens.llm.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (a, b) with the smallest vertex it reaches: (vertex, component).

    Alternates two steps until nothing changes: every vertex hands its larger neighbours, then its smaller
    ones, to its smallest neighbour. The edges keep their components and end as stars around the smallest
    vertex. Each step is a grouped minimum and a join, so a vertex with very many edges is never gathered.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = stored(edges, "components")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = edges.where("a > b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = edges.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge"))
        edges = stored(edges.select("edge.*").where("a > b").distinct(), "components")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct())
        before = state
