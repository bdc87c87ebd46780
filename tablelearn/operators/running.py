"""Running totals and ordinals over a global order, without a one-task window.

A window with an ``ORDER BY`` but no ``PARTITION BY`` moves every row to a
single task.  Here the order column is cut into ranges at approximate
quantiles, each range is totalled (partial aggregation, a few rows per
range), the per-range offsets are summed over that small table, and the
running total inside each range is a window partitioned by range.  The
only driver round trip is the list of range boundaries, whose size is the
number of ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__range"


def _range_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return max(1, int(buckets))
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(shuffle, 4096))


def with_ranges(df: DataFrame, order_col: str, buckets: int | None = None) -> DataFrame:
    """Adds a range number that is non-decreasing in ``order_col`` (nulls first)."""
    n = _range_count(df, buckets)
    key = F.col(order_col).cast("double")
    if n == 1:
        return df.withColumn(_BUCKET, F.lit(0.0))
    probs = [i / n for i in range(1, n)]
    row = df.agg(F.percentile_approx(key, probs, 10000).alias("b")).first()
    bounds = sorted({float(b) for b in (row["b"] or []) if b is not None})
    if not bounds:
        return df.withColumn(_BUCKET, F.lit(0.0))
    splits = [float("-inf")] + bounds + [float("inf")]
    tmp = "__range_key"
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=_BUCKET, handleInvalid="keep").transform(
        df.withColumn(tmp, F.coalesce(key, F.lit(float("-inf"))))
    )
    return bucketed.drop(tmp)


def running_totals(
    df: DataFrame,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    descending: bool = True,
    buckets: int | None = None,
    prefix: str = "cum_",
) -> DataFrame:
    """Adds ``prefix + v``: the sum of ``v`` over all rows up to and including this one.

    Rows are taken in the order of ``order_cols`` (descending when asked);
    the first order column decides the ranges, the rest break ties, so the
    order must be total for the totals to be deterministic.
    """
    first = order_cols[0]
    ranged = with_ranges(df, first, buckets)
    totals = ranged.groupBy(_BUCKET).agg(*[F.sum(v).alias(f"__tot_{v}") for v in value_cols])
    range_order = F.col(_BUCKET).desc() if descending else F.col(_BUCKET).asc()
    before = Window.orderBy(range_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _BUCKET,
        *[F.coalesce(F.sum(f"__tot_{v}").over(before), F.lit(0)).alias(f"__off_{v}") for v in value_cols],
    )
    # One row per range: the number of ranges bounds this side.
    joined = ranged.join(F.broadcast(offsets), _BUCKET, "left")
    ordering = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    inside = Window.partitionBy(_BUCKET).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined
    for v in value_cols:
        out = out.withColumn(prefix + v, F.col(f"__off_{v}") + F.sum(v).over(inside))
    return out.drop(_BUCKET, *[f"__off_{v}" for v in value_cols])


def with_ordinal(
    df: DataFrame,
    order_cols: Sequence[str],
    name: str = "ordinal",
    descending: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Adds a 0-based position in the given total order."""
    tmp = "__one"
    counted = running_totals(
        df.withColumn(tmp, F.lit(1).cast("bigint")), order_cols, [tmp], descending=descending, buckets=buckets
    )
    return counted.withColumn(name, F.col("cum_" + tmp) - F.lit(1)).drop(tmp, "cum_" + tmp)


def feature_series(df: DataFrame, col: str, order: Sequence[str]) -> DataFrame:
    """``(ordinal, value)`` points of one column in a total order, for charting."""
    return with_ordinal(df.select(*order, F.col(col).alias("value")), list(order), "ordinal").select("ordinal", "value")


def thinned_series(df: DataFrame, order: Sequence[str], value: str, buckets: int = 500) -> DataFrame:
    """A series cut to at most four points a bucket, without losing a peak: adds ``ordinal`` and ``bucket``.

    The rows, in the total order given, are cut into ``buckets`` of equal length.  Of each, the first, the last, the lowest and the highest
    value stay, the earlier one among equals.  Only these four travel, so a series of any length can be charted.
    """
    columns = df.columns
    n = df.count()
    at = with_ordinal(df, order).withColumn("bucket", F.expr(f"cast(ordinal * {buckets} div {max(n, 1)} as int)"))
    row = F.struct("ordinal", *columns)
    early = (-F.col("ordinal")).alias("early")
    ends = at.groupBy("bucket").agg(
        F.min(row).alias("first"), F.max(row).alias("last"),
        F.min(F.struct(value, "ordinal", row.alias("row")))["row"].alias("lowest"), F.max(F.struct(value, early, row.alias("row")))["row"].alias("highest"),
    )
    kept = F.explode(F.array_distinct(F.array("first", "last", "lowest", "highest")))
    return ends.select("bucket", kept.alias("r")).select("r.ordinal", "bucket", *[F.col(f"r.{c}") for c in columns])
