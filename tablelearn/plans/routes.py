"""What the flight schedule says about routes: one-stop journeys, and aircraft that fly the same routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.linalg import grouped_products
from tablelearn.operators.similarity import entry_similarity
from tablelearn.operators.upsert import latest_by_key, shares
from tablelearn.session import scratch_path
from tablelearn.tables import read_table

#: Places of a day: clock times are written hhmm, up to 2400.
DAY = 2401
THRESHOLD = 0.1


def one_stop_journeys(flights: DataFrame) -> DataFrame:
    """Pairs of airports linked by two connecting flights: origin_id, dest_id, connections, vias and busiest_via.

    ``flights`` has origin_id, dest_id, fl_date, sched_dep_time and sched_arr_time; an arrival before the departure's
    clock time is on the next day.  The second flight leaves on the day the first one arrives, at that time or later.
    Equal arrivals and departures are counted first.  For each transfer airport, the arrivals by origin
    and time are then a matrix, and so are the later departures by time and destination; their product counts the connections.
    A flight without airports or times connects to nothing.
    """
    whole = flights.dropna(subset=["origin_id", "dest_id", "fl_date", "sched_dep_time", "sched_arr_time"])
    day = F.datediff("fl_date", F.lit("2000-01-01").cast("date"))
    next_day = F.when(F.col("sched_arr_time") < F.col("sched_dep_time"), 1).otherwise(0)
    at = lambda days, time: (days * DAY + F.col(time)).cast("bigint").alias("k")
    number = F.count(F.lit(1)).cast("double").alias("value")
    arrivals = whole.groupBy(F.col("dest_id").alias("via"), F.col("origin_id").alias("i"), at(day + next_day, "sched_arr_time")).agg(number)
    departures = whole.groupBy(F.col("origin_id").alias("via"), at(day, "sched_dep_time"), F.col("dest_id").alias("j")).agg(number)
    by_via = grouped_products(arrivals, departures, "via", span=DAY).where("i != j")
    busiest = F.max(F.struct("value", (-F.col("via")).alias("least"), "via"))
    return by_via.groupBy(F.col("i").alias("origin_id"), F.col("j").alias("dest_id")).agg(
        F.sum("value").cast("bigint").alias("connections"), F.count(F.lit(1)).alias("vias"), busiest["via"].alias("busiest_via")
    )


def flight_connections_job(spark: SparkSession, base: str) -> DataFrame:
    """How well one-stop journeys link every pair of airports, by the latest schedule of each flight record."""
    columns = ["origin_id", "dest_id", "fl_date", "sched_dep_time", "sched_arr_time"]
    feed = read_table(spark, base, "flight_records").select("record_id", "report_ts", *columns)
    return one_stop_journeys(latest_by_key(feed, "record_id", "report_ts"))


def aircraft_similarity_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Aircraft that fly the same routes: exact and sampled cosine similarity; the pairs and the sample's mean error are written under ``out``."""
    out = out or scratch_path(spark, "aircraft-similarity")
    tail = F.regexp_replace("tail_num", r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    feed = read_table(spark, base, "flight_records")
    usable = feed.dropna(subset=["origin_id", "dest_id", "dist", "arrival_delay"])
    route = F.concat_ws(">", "origin_id", "dest_id")
    flown = usable.select(route.alias("row"), tail.alias("col"), F.lit(1.0).alias("value")).where("col != ''")
    flown.repartition(shares(feed.count()), "row", "col").distinct().write.parquet(f"{out}/routes")
    pairs = entry_similarity(spark.read.parquet(f"{out}/routes"), THRESHOLD)
    pairs.withColumnsRenamed({"col_a": "tail_a", "col_b": "tail_b"}).write.parquet(f"{out}/pairs")
    written = spark.read.parquet(f"{out}/pairs")
    error = F.avg(F.abs(F.col("exact") - F.coalesce("approx", F.lit(0.0))))
    written.agg(F.count(F.lit(1)).alias("pairs"), error.alias("mae")).write.parquet(f"{out}/error")
    return written


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
FLIGHT_CONNECTIONS_JOB_SQL = """
WITH f AS (
  SELECT origin_id, dest_id, fl_date, sched_dep_time AS dep, sched_arr_time AS arr,
         fl_date + CAST(sched_arr_time < sched_dep_time AS INT) AS arr_date
  FROM flight_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY report_ts DESC) = 1),
v AS (
  SELECT a.origin_id, b.dest_id, a.dest_id AS via, count(*) AS n
  FROM f a JOIN f b ON a.dest_id = b.origin_id AND a.arr_date = b.fl_date AND b.dep >= a.arr
  WHERE a.origin_id <> b.dest_id GROUP BY ALL)
SELECT origin_id, dest_id, CAST(sum(n) AS BIGINT) AS connections, count(*) AS vias, arg_max(via, n * 1000000 - via) AS busiest_via
FROM v GROUP BY ALL"""
