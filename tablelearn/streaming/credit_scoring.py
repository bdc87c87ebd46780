"""Scores credit applications as they arrive, with a model that was trained and saved before.

Each micro-batch is parsed, scored and written under the number of its epoch:
valid lines to ``scores``, malformed ones with a reason to ``quarantine``.  A
batch that runs again after a stop replaces its own folders, so no line is lost
or counted twice, and no batch depends on another one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablelearn.operators.features import dense_features
from tablelearn.operators.logistic_gd import GDModel, read_weights
from tablelearn.plans.credit import CREDIT_LAYOUT, model_probability, parse_credit_lines, save_winning_model
from tablelearn.session import scratch_path
from tablelearn.streaming.flight_feed import run_to_end
from tablelearn.tables import read_table

LINES_SCHEMA = "line_id bigint, line string"


def score_lines(lines: DataFrame, model: GDModel) -> tuple[DataFrame, DataFrame]:
    """``line_id, probability, prediction`` of every valid line, and the malformed lines with a reason."""
    typed, bad = parse_credit_lines(lines)
    scored = typed.select("line_id", dense_features(CREDIT_LAYOUT).alias("features")).select("line_id", model_probability(model).alias("probability"))
    return scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)), bad


def start_scoring_stream(
    spark: SparkSession, source: str, model_path: str, out: str, schema: StructType | str = LINES_SCHEMA, max_files_per_trigger: int = 100
) -> StreamingQuery:
    """Starts scoring the Parquet files at ``source`` (a folder or a pattern); the same ``out`` again goes on where it stopped."""
    model = read_weights(spark.read.parquet(model_path))

    def apply(batch: DataFrame, epoch: int) -> None:
        scored, bad = score_lines(batch, model)
        scored.write.mode("overwrite").parquet(f"{out}/scores/batch={epoch}")
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch={epoch}")

    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(source)
    return lines.writeStream.foreachBatch(apply).option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    """The scores of all batches so far."""
    return spark.read.schema("line_id bigint, probability double, prediction double, batch bigint").parquet(f"{out}/scores").drop("batch")


def credit_scoring_stream_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Trains and saves the credit model, then scores all application lines as a stream.

    The winning model of the grid search is written to ``model`` under ``out``, beside ``scores``, ``quarantine`` and the
    stream's ``checkpoint``.  Equal lines with different ids are scored each; an unknown category adds nothing.
    """
    out = out or scratch_path(spark, "credit-scoring")
    save_winning_model(spark, base, f"{out}/model")
    schema = read_table(spark, base, "credit_lines").schema
    table = f"{base.rstrip('/')}/credit_lines.parquet*"  # a pattern, since a stream cannot start from the path of a single file
    run_to_end(start_scoring_stream(spark, table, f"{out}/model", out, schema))
    return read_scores(spark, out)
