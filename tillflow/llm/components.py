"""Connected components of a graph held in a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node
    of ``edges`` (columns ``a`` and ``b``) but the smallest of each component.

    Rounds of two steps hang neighbours on the smallest node around: first a node's
    larger neighbours, then its smaller ones. Nothing but the edges is kept, they
    never grow in number beyond nodes and edges, and the rounds needed grow with the
    logarithm of the longest path. Each round ends in a checkpoint.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # A node that is its neighbourhood's smallest keeps its larger neighbours.
        edges = larger.where("a != b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = smaller.unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
