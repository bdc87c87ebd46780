"""Stock market direction: elastic-net logistic regression on lagged returns.

Days are deduplicated, days without volume dropped, and the direction text
becomes a label (1.0 when it contains ``Up``, case-sensitive).  A keyed
split on ``row_id`` gives train/validation/test; the model is fitted on
train and its test scores feed the threshold, ROC and PR tables.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.keyed import keyed_part
from tablelearn.functions.scoring import binary_label
from tablelearn.operators import classify, curves
from tablelearn.operators.running import with_ordinal
from tablelearn.session import scratch_path
from tablelearn.tables import read_table

FEATURES = ["year", "lag1", "lag2", "lag3", "lag4", "lag5", "volume"]
SPLIT_SEED = "42"


def _days(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "market_days").distinct()


def market_direction_labels(spark: SparkSession, base: str) -> DataFrame:
    """``row_id, label``: 1.0 when the direction contains ``Up``."""
    days = _days(spark, base)
    return days.select("row_id", binary_label("direction", "Up", contains=True).alias("label"))


def market_volume_series(spark: SparkSession, base: str) -> DataFrame:
    """``ordinal, row_id, volume`` ordered by ``row_id`` read as an integer."""
    days = _days(spark, base).where(F.col("volume").isNotNull()).select(
        "row_id", "volume", F.col("row_id").cast("decimal(38,0)").alias("__k")
    )
    return with_ordinal(days, ["__k", "row_id"], "ordinal").select("ordinal", "row_id", "volume")


def _examples(spark: SparkSession, base: str) -> DataFrame:
    days = _days(spark, base).where(F.col("volume").isNotNull())
    return days.select(
        "row_id",
        binary_label("direction", "Up", contains=True).alias("label"),
        array_to_vector(F.array(*[F.col(c).cast("double") for c in FEATURES])).alias("vec"),
        keyed_part("row_id", SPLIT_SEED, [0.8, 0.1, 0.1], ["train", "validation", "test"]).alias("part"),
    )


def _fit(spark: SparkSession, base: str):
    ex = _examples(spark, base).persist()
    lr = LogisticRegression(featuresCol="vec", labelCol="label", maxIter=10, regParam=0.3, elasticNetParam=0.8, fitIntercept=True)
    model = lr.fit(ex.where(F.col("part") == "train"))
    return ex, model


def _summary_rows(model) -> list[tuple]:
    return classify.model_summary(model, FEATURES)


def market_model_summary(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients, intercept, iteration count and objective history of the training fit."""
    ex, model = _fit(spark, base)
    rows = _summary_rows(model)
    ex.unpersist()
    return spark.createDataFrame(rows, "kind string, idx int, name string, value double")


def market_direction_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Test predictions; writes the model summary, curve tables, both areas and the volume series."""
    out = out or scratch_path(spark, "market-direction")
    ex, model = _fit(spark, base)
    spark.createDataFrame(_summary_rows(model), "kind string, idx int, name string, value double").write.parquet(f"{out}/model")
    test = model.transform(ex.where(F.col("part") == "test"))
    p = vector_to_array(F.col("probability"))[1]
    pred = test.select("row_id", "label", p.alias("probability"), F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction"))
    pred.write.parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    curves.threshold_metrics(written, "probability").write.parquet(f"{out}/thresholds")
    curves.roc_curve(written, "probability").write.parquet(f"{out}/roc")
    curves.pr_curve(written, "probability").write.parquet(f"{out}/pr")
    areas = curves.area_under_roc(written, "probability").select(F.lit("area_under_roc").alias("metric"), F.col("area").alias("value")).unionByName(
        curves.area_under_pr(written, "probability").select(F.lit("area_under_pr").alias("metric"), F.col("area").alias("value"))
    )
    areas.write.parquet(f"{out}/areas")
    market_volume_series(spark, base).write.parquet(f"{out}/volume_series")
    ex.unpersist()
    return written


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
MARKET_DIRECTION_LABELS_SQL = "SELECT DISTINCT row_id, CASE WHEN contains(direction, 'Up') THEN 1.0 ELSE 0.0 END AS label FROM market_days"
MARKET_VOLUME_SERIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY CAST(row_id AS HUGEINT), row_id) - 1 AS BIGINT) AS ordinal, row_id, volume
FROM (SELECT DISTINCT * FROM market_days WHERE volume IS NOT NULL)"""
