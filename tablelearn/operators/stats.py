"""Descriptive statistics over table columns.

Column summaries and pairwise Pearson correlations are single aggregations
(partial per task, merged once).  Spearman correlation ranks each column
with MLlib's distributed ranking, ties sharing their average rank.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.running import running_totals
from tablelearn.session import checkpoint_root


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column over its non-null values: ``column, n, mean, variance, nonzeros, l1, l2``."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.var_samp(x).alias(f"v{i}"),
            F.count_if(x != 0).alias(f"z{i}"), F.sum(F.abs(x)).alias(f"a{i}"), F.sqrt(F.sum(x * x)).alias(f"q{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"), F.col(f"n{i}").cast("bigint").alias("n"), F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"n{i}") < 2, F.lit(None).cast("double")).otherwise(F.col(f"v{i}")).alias("variance"),
            F.col(f"z{i}").cast("bigint").alias("nonzeros"),
            F.coalesce(F.col(f"a{i}"), F.lit(0.0)).alias("l1"), F.coalesce(F.col(f"q{i}"), F.lit(0.0)).alias("l2"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def pearson_matrix(df: DataFrame, cols: Sequence[str], name: str = "r") -> DataFrame:
    """``column_i, column_j, r`` for every pair i < j in column order; null for a constant column."""
    pairs = list(combinations(range(len(cols)), 2))
    aggs = [F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"c{i}_{j}") for i, j in pairs]
    wide = df.agg(*aggs)
    rows = []
    for i, j in pairs:
        den = F.col(f"s{i}") * F.col(f"s{j}")
        value = F.when(den > 0, F.try_divide(F.col(f"c{i}_{j}"), den)).otherwise(F.lit(None).cast("double"))
        rows.append(F.struct(F.lit(cols[i]).alias("column_i"), F.lit(cols[j]).alias("column_j"), value.alias(name)))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def spearman_matrix(df: DataFrame, cols: Sequence[str], name: str = "rho") -> DataFrame:
    """Pearson correlation of average ranks, for every pair i < j; null for a constant column.

    Rows with a null are left out.  Ranks come from counts per distinct value, so
    tied rows are never gathered, and a frequent value is spread over 16 tasks.
    """
    checkpoint_root(df.sparkSession)
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna().withColumn("row", F.monotonically_increasing_id()).checkpoint()
    total = rows.count()
    cells = rows.select("row", F.posexplode(F.array(*cols)).alias("column", "value"))
    counts = cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    # rises with column and value, so that ranges of it hold neighbours
    place = F.col("column") + F.atan("value") / 4 + 0.5
    ranks = running_totals(counts.withColumn("place", place), ["place", "column", "value"], ["n"], descending=False).select(
        "column", "value", (F.col("cum_n") - F.col("column") * F.lit(total) - (F.col("n") - 1) / 2).alias("rank"), F.explode(F.sequence(F.lit(0), F.lit(15))).alias("salt")
    )
    ranked = cells.withColumn("salt", (F.col("row") % 16).cast("int")).join(ranks, ["column", "value", "salt"])
    wide = ranked.groupBy("row").agg(*[F.max(F.when(F.col("column") == i, F.col("rank"))).alias(c) for i, c in enumerate(cols)])
    return pearson_matrix(wide, cols, name)


def simple_ols(df: DataFrame, x: str, y: str) -> tuple[float | None, float | None, dict]:
    """Intercept and slope of the least-squares line ``y = a + b x``, with the sample moments."""
    m = df.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(x).cast("double")).alias("mx"), F.avg(F.col(y).cast("double")).alias("my"),
        F.covar_pop(F.col(x).cast("double"), F.col(y).cast("double")).alias("cxy"), F.var_pop(F.col(x).cast("double")).alias("vx"),
        F.max(F.col(x).cast("double")).alias("xmax"),
    ).first().asDict()
    if not m["n"] or not m["vx"]:
        return None, None, m
    b = m["cxy"] / m["vx"]
    a = m["my"] - b * m["mx"]
    return a, b, m
