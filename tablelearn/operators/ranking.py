"""Top-k selection with a rank column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (give a total order), numbered from 1.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each task keeps
    its own best ``k`` and only those reach the final merge, so the rank
    window runs over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def arg_max(df: DataFrame, group_cols: Sequence[str], value: Column, tie_break: Column, payload: Sequence[str]):
    """Per group, the payload of the row with the largest value; the smallest tie-break wins ties."""
    key = F.struct(value.alias("v"), (-tie_break).alias("t"))
    picked = F.max_by(F.struct(*[F.col(p) for p in payload]), key)
    agg = df.groupBy(*group_cols).agg(picked.alias("__best"))
    return agg.select(*group_cols, *[F.col("__best")[p].alias(p) for p in payload])
