"""Validation of the flight feed before route analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Checks in the order they are applied; the first failing one is the reason.
REQUIRED = ["origin_id", "origin_code", "dest_id", "dest_code", "dist", "arrival_delay"]


def validate_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``.

    A row is valid when the route and delay fields are present and origin
    differs from destination.  Valid rows keep every column, with
    ``tail_num`` stripped of surrounding white space.  Quarantined rows keep
    ``record_id``, ``report_ts`` and the first failing check.
    """
    reason = F.when(F.col("origin_id") == F.col("dest_id"), F.lit("origin equals destination"))
    for c in reversed(REQUIRED):
        reason = F.when(F.col(c).isNull(), F.lit(f"{c} is null")).otherwise(reason)
    checked = feed.withColumn("__reason", reason)
    cols = [F.regexp_replace("tail_num", r"^\s+|\s+$", "").alias("tail_num") if c == "tail_num" else F.col(c) for c in feed.columns]
    valid = checked.where(F.col("__reason").isNull()).select(*cols)
    bad = checked.where(F.col("__reason").isNotNull()).select("record_id", "report_ts", F.col("__reason").alias("reason"))
    return valid, bad
