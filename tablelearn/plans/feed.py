"""Flight feed maintenance: validation and the current-record table.

The feed delivers one row per report of a flight record; a record can be
delivered twice and corrected later.  Validation splits usable rows from a
quarantine.  The upsert job applies the feed in delivery batches (calendar
weeks of ``report_ts``) to a table holding the latest version per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.upsert import read_current, write_batch
from tablelearn.plans.flights import FEED_COLUMNS
from tablelearn.session import scratch_path
from tablelearn.sources.flights import validate_feed
from tablelearn.tables import read_table

KEY = "record_id"
VERSION = "report_ts"


def flight_records_validate(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the validated feed and its quarantine under ``out``; returns the validated rows."""
    out = out or scratch_path(spark, "flight-validate")
    valid, bad = validate_feed(read_table(spark, base, "flight_records"))
    bad.write.parquet(f"{out}/quarantine")
    valid.write.parquet(f"{out}/valid")
    return spark.read.parquet(f"{out}/valid").select(*FEED_COLUMNS)


def apply_batches(spark: SparkSession, feed: DataFrame, table: str, batch_col: F.Column) -> DataFrame:
    """Upserts ``feed`` into ``table`` one batch (value of ``batch_col``, which also names it) at a time, in order."""
    tagged = feed.withColumn("__batch", batch_col)
    batches = sorted(tuple(r) for r in tagged.groupBy("__batch").agg(F.count(F.lit(1))).collect())
    for b, rows in batches:
        write_batch(table, str(b), tagged.where(F.col("__batch") == F.lit(b)).drop("__batch"), KEY, VERSION, rows)
    return read_current(spark, table, KEY, VERSION)


def flight_feed_upsert(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """The current flight table after applying the feed week by week."""
    table = table or scratch_path(spark, "flight-current")
    feed = read_table(spark, base, "flight_records")
    current = apply_batches(spark, feed, table, F.date_format(F.date_trunc("week", F.col(VERSION)), "yyyy-MM-dd"))
    return current.select(*FEED_COLUMNS)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
FLIGHT_RECORDS_VALIDATE_SQL = f"""
SELECT {', '.join("regexp_replace(tail_num, '^\\s+|\\s+$', '', 'g') AS tail_num" if c == 'tail_num' else c for c in FEED_COLUMNS)}
FROM flight_records
WHERE origin_id IS NOT NULL AND origin_code IS NOT NULL AND dest_id IS NOT NULL AND dest_code IS NOT NULL
  AND dist IS NOT NULL AND arrival_delay IS NOT NULL AND origin_id <> dest_id"""
FLIGHT_FEED_UPSERT_SQL = f"""
SELECT DISTINCT {', '.join(FEED_COLUMNS)} FROM flight_records
QUALIFY rank() OVER (PARTITION BY record_id ORDER BY report_ts DESC) = 1"""
FLIGHT_DELAY_STREAM_DAILY_SQL = f"""
WITH cur AS ({FLIGHT_FEED_UPSERT_SQL})
SELECT origin_code, fl_date, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE arrival_delay IS NULL) AS BIGINT) AS cancelled,
       avg(arrival_delay) AS avg_arrival_delay, max(arrival_delay) AS max_arrival_delay
FROM cur GROUP BY origin_code, fl_date"""
