"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for
    every node of the undirected ``edges`` (bigint columns ``a`` and ``b``).

    Each round hangs every node's larger neighbours on its smallest one, then
    its smaller neighbours, until nothing moves.  A round is a join and a
    partial aggregate, so a node with very many neighbours can be split.
    """
    spark = edges.sparkSession
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = materialize(spark, edges.where("a <> b").select(high, low).distinct())
    state = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = now
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m"))
        edges = (both.join(smallest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        edges = materialize(spark, edges)
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(spark, moved.union(smallest.select("a", "m")).distinct())
    # Every remaining edge joins a node to the root of its component.
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
