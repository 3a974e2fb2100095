"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is its smallest node.

    Each pass links a node's neighbours to the smallest one among them, first
    the larger neighbours and then the smaller ones, until every component is
    a star. Passes grow with the logarithm of the longest chain, and each is
    one job of aggregations and joins; nodes are never gathered. Without edges
    the result is empty. Null ends and loops are ignored.
    """
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                           F.least("a", "b").alias("b")).distinct()
    before, state = None, ()
    while state != before:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), "m")
                 .union(least.where("a > m")).distinct())
        # Now "a" has only its own few minima as neighbours, so none is hot.
        smaller = large.groupBy("a").agg(F.min("m").alias("b"), F.collect_set("m").alias("all"))
        small = smaller.select(F.explode("all").alias("a"), "b").where("a > b")
        current = stored(smaller.select("a", "b").union(small).distinct(), "edges")
        before, state = state, current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct())
