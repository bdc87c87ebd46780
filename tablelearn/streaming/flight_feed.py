"""Streaming jobs over the flight feed: current records and daily delays.

Deliveries arrive as Parquet files in a folder.  Each micro-batch adds its rows
to the current-record table under the number of its epoch, so a replay
after a crash replaces its own rows and nothing else.

The daily delay table gets, per micro-batch, new statistics for every
``(origin_code, fl_date)`` group that holds or held a record of the batch.  The
groups come from the stored versions of those records, which a replay finds
again, wherever the job stopped.  Readers take a group's newest statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablelearn.operators.upsert import latest_by_key, read_versions, write_batch

KEY = "record_id"
VERSION = "report_ts"
GROUP = ["origin_code", "fl_date"]
STATISTICS = ["flights", "cancelled", "avg_arrival_delay", "max_arrival_delay"]


def daily_delay_stats(flights: DataFrame) -> DataFrame:
    """Per ``(origin_code, fl_date)``: flights, cancelled, mean and max arrival delay of the others."""
    return flights.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("arrival_delay").isNull()).alias("cancelled"),
        F.avg("arrival_delay").alias("avg_arrival_delay"),
        F.max("arrival_delay").alias("max_arrival_delay"),
    )


def refresh_daily(spark: SparkSession, table: str, daily: str, batch: DataFrame, epoch: int) -> None:
    """Writes the statistics of all groups that hold or held a record of the batch.

    Only narrow columns of the table are read, and only records that were ever in
    such a group are aggregated.  A group that lost its last record gets 0 flights.
    """
    versions = read_versions(spark, table).select(KEY, VERSION, *GROUP, "arrival_delay")
    touched = versions.join(batch.select(KEY), KEY, "left_semi").select(*GROUP).distinct().checkpoint()
    same = lambda left, right: [left[c].eqNullSafe(right[c]) for c in GROUP]
    hit = touched.withColumn("hit", F.lit(True))
    marked = versions.join(hit, same(versions, hit), "left").select(*[versions[c] for c in versions.columns], "hit")
    fresh = daily_delay_stats(latest_by_key(marked, KEY, VERSION, versions.columns, versions.count(), having=F.col("hit")))
    rows = touched.join(fresh, same(touched, fresh), "left").select(
        *[touched[c] for c in GROUP], F.coalesce("flights", F.lit(0)).alias("flights"), *[fresh[c] for c in STATISTICS[1:]]
    )
    rows.write.mode("overwrite").parquet(f"{daily}/epoch={epoch}")


def start_feed_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table: str,
    checkpoint: str,
    daily: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream from ``source`` into the current table (and the daily table when given)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)

    def apply(batch: DataFrame, epoch: int) -> None:
        write_batch(table, str(epoch), batch, KEY, VERSION)
        if daily is not None:
            refresh_daily(spark, table, daily, batch, epoch)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Waits until an available-now stream has consumed everything; raises its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_daily(spark: SparkSession, daily: str) -> DataFrame:
    """The newest statistics of every group that has flights."""
    newest = F.max_by(F.struct(*STATISTICS), "epoch").alias("s")
    return spark.read.parquet(daily).groupBy(*GROUP).agg(newest).select(*GROUP, "s.*").where("flights > 0")
