"""Keep-the-latest upserts into a Parquet table keyed by one column.

The table is a folder of batches.  An upsert writes only its own rows, under
the batch's name, and never touches what is there; readers take the row with
the greatest version per key over all batches.  So a batch costs its own size,
and a job that stops at any point loses nothing: running the batch again under
the same name replaces its own folder.  Batches may come in any order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"
#: A small table is dealt out in shares of so many rows.
SHARE = 50_000
#: Most shares a shuffle writes straight to files, without holding its rows in memory (``spark.shuffle.sort.bypassMergeThreshold``).
STRAIGHT = 200
#: No task sorts more rows than about this, however large the table.
MOST = 2_000_000


def shares(rows: int) -> int:
    """How many shares to deal ``rows`` out in, so that a task's memory does not grow with the table."""
    return max(1, min(STRAIGHT, math.ceil(rows / SHARE)), math.ceil(rows / MOST))


def latest_by_key(
    df: DataFrame, key: str | Sequence[str], version: str, cols: Sequence[str] | None = None, rows: int | None = None, having: Column | None = None
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (a row hash breaks exact ties).

    Whole rows are sorted by key to find it, so they are dealt out by key first, in shares that ``rows`` sets:
    about how many rows there are, counted if not given.  With ``having``, only keys with a row where it holds are kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(cols or df.columns)
    order = F.struct(F.col(version).alias("v"), F.xxhash64(*[F.col(c) for c in cols]).alias("h"))
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), order)
    dealt = df.repartition(shares(df.count() if rows is None else rows), *keys).groupBy(*keys)
    if having is None:
        return dealt.agg(picked.alias("__r")).select("__r.*")
    return dealt.agg(picked.alias("__r"), F.bool_or(having).alias("__h")).where("__h").select("__r.*")


def write_batch(path: str, name: str, batch: DataFrame, key: str, version: str, rows: int | None = None) -> None:
    """Adds a batch, reduced to its latest row per key; the same name again replaces it."""
    latest_by_key(batch, key, version, rows=rows).write.mode("overwrite").parquet(f"{path}/{BATCH}={name}")


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """All stored versions of all keys."""
    return spark.read.parquet(path).drop(BATCH)


def read_current(spark: SparkSession, path: str, key: str, version: str) -> DataFrame:
    """The latest row of every key."""
    return latest_by_key(read_versions(spark, path), key, version)


def compact(spark: SparkSession, path: str, target: str, key: str, version: str) -> None:
    """Writes the current rows as the first batch of a new table at ``target``, for readers to move to."""
    write_batch(target, "base", read_versions(spark, path), key, version)
