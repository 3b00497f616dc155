"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfeed.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (
        both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for each node of ``edges`` (a, b).

    Alternates large-star and small-star steps until every edge leads to the
    smallest node.  Each step is two shuffles of edges; their number grows with
    the logarithm of a component's size.  Edges with a missing end and loops count for nothing.
    """
    current = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    while True:
        following = materialize(_small_star(_large_star(current)), "edges")
        # each row counts once on either side: equal tables have equal sums
        marks = [F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")]
        if following.agg(*marks).first() == current.agg(*marks).first():
            return following.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                following.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        current = following
