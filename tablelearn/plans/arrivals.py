"""Late arrivals: category encoding learned from the feed, and a model that predicts them.

Both jobs use the latest report of each flight record and learn from the same
four fifths of the records, chosen by a hash of the record id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.keyed import keyed_uniform
from tablelearn.operators import curves
from tablelearn.operators.features import encode_slots, learn_slots
from tablelearn.operators.regress import ridge_on_slots
from tablelearn.operators.running import thinned_series
from tablelearn.operators.upsert import latest_by_key
from tablelearn.session import scratch_path
from tablelearn.tables import read_table

SPLIT_SEED = "42"
TRAIN_SHARE = 0.8
CATEGORIES = ["carrier", "origin_code", "dest_code", "tail_num"]
L2 = 0.01
MODEL_CATEGORIES = ["carrier", "origin_code", "dest_code"]
MODEL_NUMBERS = ["day_of_week", "sched_dep_time", "dist", "dep_delay_mins"]


def _latest(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    feed = read_table(spark, base, "flight_records").select("record_id", "report_ts", *columns)
    in_train = F.coalesce(keyed_uniform("record_id", SPLIT_SEED) < TRAIN_SHARE, F.lit(False))
    return latest_by_key(feed, "record_id", "report_ts").withColumn("in_train", in_train)


def flight_category_slots(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One-hot slots of every flight record; the dictionary learned from the training records is written under ``out``."""
    out = out or scratch_path(spark, "flight-categories")
    trimmed = [F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", "").alias(c) for c in CATEGORIES]
    _latest(spark, base, CATEGORIES).select("record_id", "in_train", *trimmed).write.parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    learn_slots(records.where("in_train"), CATEGORIES, f"{out}/ranges").write.parquet(f"{out}/dictionary")
    return encode_slots(records, "record_id", CATEGORIES, spark.read.parquet(f"{out}/dictionary"))


def flight_delay_factors_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Minutes that each carrier, airport and aircraft adds to a flight's arrival delay, the others being equal.

    Ridge regression on the learned category slots of the training records.  Writes the dictionary, the factors and the
    predicted delay of every test record under ``out``.  The intercept has slot -1.
    """
    out = out or scratch_path(spark, "delay-factors")
    latest = _latest(spark, base, [*CATEGORIES, "arrival_delay"])
    trimmed = [F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", "").alias(c) for c in CATEGORIES]
    latest.select("record_id", "in_train", F.col("arrival_delay").cast("double").alias("label"), *trimmed).write.parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    learn_slots(records.where("in_train"), CATEGORIES, f"{out}/ranges").write.parquet(f"{out}/dictionary")
    dictionary = spark.read.parquet(f"{out}/dictionary")
    slots = encode_slots(records, "record_id", CATEGORIES, dictionary)
    slots.join(records.select("record_id", "in_train", "label"), "record_id").write.parquet(f"{out}/examples")
    examples = spark.read.parquet(f"{out}/examples")

    known = examples.where("in_train and label is not null").select("slots", "label").persist()
    intercept, weights, flights = ridge_on_slots(known, dictionary.count(), L2)
    rows = pd.DataFrame({"slot": np.arange(-1, len(weights)), "flights": [known.count(), *flights], "weight": [intercept, *weights]})
    known.unpersist()
    factors = spark.createDataFrame(rows).select(F.col("slot").cast("int"), F.col("flights").cast("bigint"), "weight")
    factors.join(dictionary, "slot", "left").select("slot", F.col("column").alias("category"), "value", "flights", "weight").write.parquet(f"{out}/factors")

    test = examples.where("not in_train").select("record_id", "label", F.explode(F.concat("slots", F.array(F.lit(-1)))).alias("slot"))
    predicted = test.join(factors, "slot").groupBy("record_id").agg(F.first("label").alias("arrival_delay"), F.sum("weight").alias("predicted_delay"))
    predicted.write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/factors")


def flight_delay_chart(spark: SparkSession, base: str) -> DataFrame:
    """The feed's arrival delays in order of their reports, thinned to at most 2,000 points that keep every peak."""
    feed = read_table(spark, base, "flight_records").select("record_id", "report_ts", "arrival_delay")
    reports = feed.dropDuplicates(["record_id", "report_ts"]).where("arrival_delay is not null")
    return thinned_series(reports, ["report_ts", "record_id"], "arrival_delay", 500)


def flight_late_score_curve(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall and false positive rate of the late-arrival model over all test flights, in at most 1,000 points."""
    return curves.binned_curve(flight_late_arrival_job(spark, base), "probability", "label", 1000)


def flight_late_arrival_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Probability that each held-out flight arrives late, from what is known when it departs.

    Logistic regression on one-hot categories and four numbers.  A category that
    training has not seen, or a null one, adds nothing; a missing number counts as 0.
    Writes the model, the predictions and their metrics under ``out``.
    """
    out = out or scratch_path(spark, "late-arrivals")
    latest = _latest(spark, base, [*MODEL_CATEGORIES, *MODEL_NUMBERS, "arrival_delay"]).where("dep_delay_mins is not null and arrival_delay is not null")
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in MODEL_NUMBERS]
    label = F.when(F.col("arrival_delay") > 0, 1.0).otherwise(0.0).alias("label")
    latest.select("record_id", "in_train", label, *MODEL_CATEGORIES, *numbers).write.parquet(f"{out}/examples")
    examples = spark.read.parquet(f"{out}/examples")

    indexed, encoded = [f"{c}_index" for c in MODEL_CATEGORIES], [f"{c}_slots" for c in MODEL_CATEGORIES]
    steps = [
        StringIndexer(inputCols=MODEL_CATEGORIES, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded),
        VectorAssembler(inputCols=[*encoded, *MODEL_NUMBERS], outputCol="vec"),
        LogisticRegression(featuresCol="vec", labelCol="label", maxIter=50, regParam=1e-3),
    ]
    Pipeline(stages=steps).fit(examples.where("in_train")).write().save(f"{out}/model")
    model = PipelineModel.load(f"{out}/model")
    probability = vector_to_array("probability")[1]
    scored = model.transform(examples.where("not in_train")).select("record_id", "label", probability.alias("probability"))
    scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)).write.parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    curves.summary_metrics(written, "probability").write.parquet(f"{out}/metrics")
    return written


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
FLIGHT_CATEGORY_SLOTS_SQL = f"""
WITH latest AS (
  SELECT record_id, {', '.join(f"regexp_replace({c}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS {c}" for c in CATEGORIES)},
         ('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.8 AS in_train
  FROM flight_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY report_ts DESC) = 1),
long AS ({' UNION ALL '.join(f"SELECT record_id, in_train, {i} AS c, {c} AS value FROM latest" for i, c in enumerate(CATEGORIES))}),
dictionary AS (
  SELECT c, value, CAST(row_number() OVER (ORDER BY c, encode(value)) - 1 AS INT) AS slot
  FROM (SELECT DISTINCT c, value FROM long WHERE in_train AND value IS NOT NULL))
SELECT record_id, coalesce(list(slot ORDER BY slot) FILTER (WHERE slot IS NOT NULL), []) AS slots
FROM long LEFT JOIN dictionary USING (c, value) GROUP BY record_id"""

FLIGHT_DELAY_CHART_SQL = """
WITH s AS (SELECT DISTINCT record_id, report_ts, arrival_delay FROM flight_records WHERE arrival_delay IS NOT NULL),
o AS (SELECT *, row_number() OVER (ORDER BY report_ts, record_id) - 1 AS ordinal, count(*) OVER () AS n FROM s),
b AS (SELECT *, CAST(ordinal * 500 // n AS INT) AS bucket FROM o),
r AS (SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY ordinal) AS a, row_number() OVER (PARTITION BY bucket ORDER BY ordinal DESC) AS z,
             row_number() OVER (PARTITION BY bucket ORDER BY arrival_delay, ordinal) AS low,
             row_number() OVER (PARTITION BY bucket ORDER BY arrival_delay DESC, ordinal) AS high FROM b)
SELECT ordinal, bucket, record_id, report_ts, arrival_delay FROM r WHERE 1 IN (a, z, low, high)"""
