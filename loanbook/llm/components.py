"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges``: a, b (long). Returns node and component (one of its nodes) for every node with an edge.

    Every round each label moves to the smallest label next to it, twice, and
    edges within one label go. An edge ends only when both sides carry the same
    label, so no connection is lost; chains shrink by a factor each round.
    """
    edges = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        lower = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("b"))
        then = lower.select(F.col("a").alias("b"), F.col("b").alias("to"))
        moves = stored(lower.join(then, "b").select(F.col("a").alias("label"), "to"))
        labels = stored(
            labels.join(moves, F.col("component") == F.col("label"), "left").select(
                "node", F.coalesce("to", "component").alias("component")
            )
        )
        ends = edges.join(moves.toDF("a", "x"), "a").join(moves.toDF("b", "y"), "b")
        edges = stored(ends.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    return labels
