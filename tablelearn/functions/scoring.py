"""Labels, flags and scores as Column expressions."""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F


def binary_label(col: Column | str, positive: str, contains: bool = False) -> Column:
    """1.0 when the text equals ``positive`` (or contains it), else 0.0; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    hit = c.contains(positive) if contains else (c == F.lit(positive))
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(hit.cast("double"))


def all_flags(*cols: str) -> Column:
    """1 when every flag column is non-zero, else 0."""
    expr = F.lit(True)
    for c in cols:
        expr = expr & (F.col(c) != 0)
    return expr.cast("int")


def clamp(col: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(col, F.lit(low)), F.lit(high))


def logistic_score(margin: Column, limit: float = 20.0) -> Column:
    """``1 / (1 + exp(-z))`` with the margin clamped to ``[-limit, limit]``."""
    z = clamp(margin, -limit, limit)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
