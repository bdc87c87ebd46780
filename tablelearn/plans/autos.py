"""Fuel economy: polynomial features and cross-validated elastic-net regression.

Cars without horsepower are dropped.  The seven features expand into every
monomial up to the degree (no constant); the grid of degree, regularisation,
elastic-net mix and intercept is scored by 5-fold cross-validated RMSE on
the training cars, folds assigned by a keyed hash of ``car_id``.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.keyed import keyed_part, keyed_uniform
from tablelearn.operators import regress
from tablelearn.operators.features import poly_expand_long
from tablelearn.session import scratch_path
from tablelearn.tables import read_table

FEATURES = ["cylinders", "displacement", "horsepower", "weight", "acceleration", "year", "origin"]
SPLIT_SEED = "42"
FOLD_SEED = "5"
FOLDS = 5


def auto_poly_features(spark: SparkSession, base: str, degree: int = 2) -> DataFrame:
    """One row per car and monomial of degree 1..``degree``: ``car_id, term, value``."""
    cars = read_table(spark, base, "autos").distinct().where(F.col("horsepower").isNotNull())
    return poly_expand_long(cars, ["car_id"], FEATURES, degree)


def _train_test(spark: SparkSession, base: str) -> DataFrame:
    cars = read_table(spark, base, "autos").where(F.col("horsepower").isNotNull())
    return cars.select(
        "car_id",
        F.col("mpg").cast("double").alias("label"),
        *FEATURES,
        array_to_vector(F.array(*[F.col(c).cast("double") for c in FEATURES])).alias("features"),
        keyed_part("car_id", SPLIT_SEED, [0.8, 0.1, 0.1], ["train", "validation", "test"]).alias("part"),
        F.floor(keyed_uniform("car_id", FOLD_SEED) * FOLDS).cast("int").alias("fold"),
    )


def _cross_validate(spark: SparkSession, train: DataFrame) -> tuple[DataFrame, tuple]:
    """The score table and the best setting."""
    rows = regress.cross_validate_poly(train, "fold", FEATURES)
    best = min(range(len(rows)), key=lambda k: (rows[k][4], k))
    table = spark.createDataFrame(
        [r + (k == best,) for k, r in enumerate(rows)],
        "degree int, reg double, mix double, intercept boolean, rmse double, best boolean",
    )
    return table, rows[best][:4]


def auto_poly_cross_validation(spark: SparkSession, base: str) -> DataFrame:
    """Mean 5-fold RMSE of each of the 24 settings, the lowest marked best."""
    return _cross_validate(spark, _train_test(spark, base).where("part = 'train'"))[0]


def fuel_economy_cv_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Cross-validate, refit the best setting on all training cars, predict test cars; writes scores and test RMSE."""
    out = out or scratch_path(spark, "fuel-economy")
    data = _train_test(spark, base).persist()
    train = data.where("part = 'train'")
    table, best = _cross_validate(spark, train)
    table.write.parquet(f"{out}/cross_validation")
    test = regress.fit_poly(train, *best).transform(data.where("part = 'test'"))
    test.select("car_id", F.col("label").alias("mpg"), "prediction").write.parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    regress.regression_metrics(written, "prediction", "mpg").select("n", "rmse").write.parquet(f"{out}/test_rmse")
    data.unpersist()
    return written


def _poly_sql(degree: int = 2) -> str:
    from tablelearn.operators.features import monomials

    parts = []
    for mono in monomials(FEATURES, degree):
        prod = " * ".join(f"CAST({f} AS DOUBLE)" for f in mono)
        parts.append(f"SELECT car_id, '{'*'.join(mono)}' AS term, {prod} AS value FROM c")
    return "WITH c AS (SELECT DISTINCT * FROM autos WHERE horsepower IS NOT NULL) " + " UNION ALL ".join(parts)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
AUTO_POLY_FEATURES_SQL = _poly_sql()
