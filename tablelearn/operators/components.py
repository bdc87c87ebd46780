"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Points every ``a`` and its other neighbours ``b`` at the smallest ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
    return moved.union(least.select("a", F.col("least").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """Columns node and root, the smallest node of its component, for the nodes of the edges ``a``, ``b``.

    Larger neighbours, then smaller ones, are pointed at the smallest neighbour in
    turn until every edge leads to a root, which takes about as many rounds as the
    logarithm of the longest path.  Each round is checkpointed.
    """
    state = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    mark = lambda frame: frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, now = None, mark(state)
    while now != before:
        both = state.union(state.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        state = _to_smallest(larger).distinct().checkpoint()
        before, now = now, mark(state)
    return state.select(F.col("a").alias("node"), F.col("b").alias("root")).union(state.select("b", "b").distinct())
