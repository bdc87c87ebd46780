"""Keep-latest upserts: batch order, repeats and stream restarts do not change the table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablelearn.operators import upsert
from tablelearn.operators.upsert import compact, latest_by_key, read_current, read_versions, write_batch
from tablelearn.sources.flights import validate_feed
from tablelearn.streaming import flight_feed
from tablelearn.streaming.flight_feed import daily_delay_stats, read_daily, refresh_daily, run_to_end, start_feed_stream

SCHEMA = "record_id long, fl_date date, origin_code string, arrival_delay int, report_ts timestamp"


def _rows():
    t = dt.datetime(2026, 1, 1)
    d = dt.date(2026, 1, 1)
    rows = []
    for r in range(40):
        rows.append((r, d + dt.timedelta(days=r % 5), "AAA" if r % 3 else "BBB", r % 7 - 3, t + dt.timedelta(hours=r)))
    rows.append(rows[3])  # a repeated delivery
    rows.append((5, d + dt.timedelta(days=0), "AAA", 99, t + dt.timedelta(days=9)))  # a late correction
    rows.append((6, d + dt.timedelta(days=1), "BBB", None, t + dt.timedelta(days=3)))  # corrected to cancelled
    return rows


def _want(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    return sorted(latest_by_key(df, "record_id", "report_ts").collect())


def test_batches_in_any_order_and_twice(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    want = _want(spark)
    tagged = df.withColumn("b", F.col("record_id") % 4)
    for order in ([0, 1, 2, 3], [3, 1, 0, 2, 1]):
        table = tempfile.mkdtemp(prefix="upsert-") + "/t"
        for b in order:
            write_batch(table, str(b), tagged.where(F.col("b") == b).drop("b"), "record_id", "report_ts")
        write_batch(table, "all", df, "record_id", "report_ts")
        assert sorted(read_current(spark, table, "record_id", "report_ts").select(*df.columns).collect()) == want
        compact(spark, table, table + "-new", "record_id", "report_ts")
        assert sorted(read_versions(spark, table + "-new").select(*df.columns).collect()) == want


def test_rows_are_sorted_in_shares_that_do_not_grow(spark, monkeypatch):
    monkeypatch.setattr(upsert, "SHARE", 100)
    reports = spark.range(3000).selectExpr("id % 1500 AS record_id", "id AS version", "concat('r', id) AS note")
    latest = latest_by_key(reports, "record_id", "version")
    sizes = [r["count"] for r in latest.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1500 and max(sizes) <= 100
    kept = latest_by_key(reports, "record_id", "version", having=F.col("version") < 10)
    assert sorted(r.version for r in kept.collect()) == list(range(1500, 1510))


def _assert_tables(spark, table, daily):
    got = read_current(spark, table, "record_id", "report_ts").select("record_id", "fl_date", "origin_code", "arrival_delay", "report_ts")
    assert sorted(got.collect()) == _want(spark)
    want = daily_delay_stats(spark.createDataFrame(_want(spark), SCHEMA))
    assert sorted(read_daily(spark, daily).select(*want.columns).collect()) == sorted(want.collect())


@pytest.mark.parametrize("stop", ["never", "before the table", "after the table", "within the daily table"])
def test_a_stopped_stream_ends_with_the_right_tables(spark, monkeypatch, stop):
    rows = [*_rows(), (7, dt.date(2026, 1, 30), "CCC", 5, dt.datetime(2026, 2, 1))]  # moved to another group
    monkeypatch.setattr(f"{__name__}._rows", lambda: rows)
    root = tempfile.mkdtemp(prefix="stream-")
    source, table, ckpt, daily = (os.path.join(root, p) for p in ("in", "cur", "ckpt", "daily"))
    schema = spark.createDataFrame([], SCHEMA).schema
    start = lambda: start_feed_stream(spark, source, schema, table, ckpt, daily=daily, max_files_per_trigger=1)
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], SCHEMA).coalesce(2).write.mode("append").parquet(source)
    run_to_end(start())
    spark.createDataFrame(rows[half:], SCHEMA).coalesce(2).write.mode("append").parquet(source)
    if stop != "never":
        with monkeypatch.context() as m:
            def fail(*args):
                if stop == "within the daily table":
                    refresh_daily(*args)
                raise RuntimeError("stopped")

            m.setattr(flight_feed, "write_batch" if stop == "before the table" else "refresh_daily", fail)
            with pytest.raises(Exception):
                run_to_end(start())
    run_to_end(start())
    _assert_tables(spark, table, daily)


def test_validation_reasons(spark):
    # Made-up feed rows covering each failing check.
    schema = "record_id long, report_ts timestamp, origin_id int, origin_code string, dest_id int, dest_code string, dist int, arrival_delay int, tail_num string"
    t = dt.datetime(2026, 1, 2)
    rows = [
        (1, t, 1, "A", 2, "B", 100, 5, "  N1 "),
        (2, t, None, "A", 2, "B", 100, 5, None),
        (3, t, 1, "A", 2, "B", None, None, "x"),
        (4, t, 1, "A", 1, "A", 100, 5, "x"),
        (5, t, 1, "A", 2, "B", 100, None, "x"),
    ]
    valid, bad = validate_feed(spark.createDataFrame(rows, schema))
    assert [(r["record_id"], r["tail_num"]) for r in valid.collect()] == [(1, "N1")]
    reasons = {r["record_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {2: "origin_id is null", 3: "dist is null", 4: "origin equals destination", 5: "arrival_delay is null"}
