"""Binary classifiers from ``pyspark.ml`` and a uniform scoring step.

Features arrive as dense ``array<double>`` columns and are turned into ML
vectors at the estimator boundary.  Trees see every slot as continuous (no
categorical metadata is attached).  ``score`` returns, per row, the
probability of label 1 (or the raw margin for the SVM) and a 0/1
prediction, so every model feeds the same metric operators.
"""

from __future__ import annotations

import os

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALGORITHMS = ("svm", "logistic", "gbt", "forest", "tree")
MODEL_CLASSES = {
    "svm": LinearSVCModel,
    "logistic": LogisticRegressionModel,
    "gbt": GBTClassificationModel,
    "forest": RandomForestClassificationModel,
    "tree": DecisionTreeClassificationModel,
}


def with_vector(df: DataFrame, features: str = "features", out: str = "vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(features)))


def estimator(algorithm: str, seed: int = 7):
    """The estimator for one algorithm, with the parameters the bank analysis uses."""
    common = dict(featuresCol="vec", labelCol="label")
    if algorithm == "svm":
        return LinearSVC(maxIter=100, regParam=0.01, fitIntercept=False, standardization=False, **common)
    if algorithm == "logistic":
        return LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, fitIntercept=True, **common)
    if algorithm == "gbt":
        return GBTClassifier(maxIter=10, maxDepth=5, stepSize=0.1, maxBins=32, lossType="logistic", seed=seed, **common)
    if algorithm == "forest":
        return RandomForestClassifier(
            numTrees=3, maxDepth=4, maxBins=32, impurity="gini", featureSubsetStrategy="sqrt",
            bootstrap=True, seed=seed, **common,
        )
    if algorithm == "tree":
        return DecisionTreeClassifier(maxDepth=5, maxBins=32, impurity="gini", seed=seed, **common)
    raise ValueError(f"unknown algorithm {algorithm!r}; expected one of {ALGORITHMS}")


def fit(algorithm: str, train: DataFrame, features: str = "features", seed: int = 7) -> Model:
    return estimator(algorithm, seed).fit(with_vector(train, features))


def score(model: Model, df: DataFrame, keep: list[str], features: str = "features") -> DataFrame:
    """``keep`` columns plus ``score`` and ``prediction``.

    ``score`` is the margin ``w·x`` for a linear SVM (prediction 1 when it
    is positive) and the probability of label 1 otherwise (prediction 1 when
    it exceeds 0.5).
    """
    out = model.transform(with_vector(df, features))
    if isinstance(model, LinearSVCModel):
        s = vector_to_array(F.col("rawPrediction"))[1]
        pred = F.when(s > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    else:
        s = vector_to_array(F.col("probability"))[1]
        pred = F.when(s > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    return out.select(*keep, s.alias("score"), pred.alias("prediction"))


def save_model(model: Model, path: str) -> str:
    model.write().save(path)
    return path


def load_model(algorithm: str, path: str) -> Model:
    return MODEL_CLASSES[algorithm].load(path)


def model_path(root: str, algorithm: str) -> str:
    return os.path.join(root, algorithm) if "://" not in root else f"{root.rstrip('/')}/{algorithm}"


def classify_and_evaluate(examples: DataFrame, algorithm: str, key: str = "example_id", seed: str = "42", train_share: float = 0.8):
    """Split by a keyed hash, fit one algorithm on train and evaluate it on test.

    Returns ``(model, scored test rows, metrics row as a dict)`` with the
    test error rate and area under ROC of the scores.
    """
    from tablelearn.functions.keyed import keyed_uniform
    from tablelearn.operators import curves

    parts = examples.withColumn("__u", keyed_uniform(key, seed))
    model = fit(algorithm, parts.where(F.col("__u") < train_share))
    scored = score(model, parts.where(F.col("__u") >= train_share), [key, "label"]).persist()
    err = curves.error_rate(scored).first()["error_rate"]
    auc = curves.area_under_roc(scored, "score", "label").first()["area"]
    return model, scored, {"algorithm": algorithm, "test_rows": scored.count(), "error_rate": err, "area_under_roc": auc}


def model_summary(model, names) -> list[tuple]:
    """Training summary rows ``(kind, idx, name, value)`` of a linear model.

    Coefficients (one per feature name), the intercept, the iteration
    count and the objective history, for logistic and linear regression.
    """
    summary = model.summary
    rows = [("coefficient", i, n, float(c)) for i, (n, c) in enumerate(zip(names, model.coefficients.toArray()))]
    rows.append(("intercept", 0, None, float(model.intercept)))
    rows.append(("iterations", 0, None, float(summary.totalIterations)))
    rows += [("objective", i, None, float(v)) for i, v in enumerate(summary.objectiveHistory)]
    return rows


SUMMARY_SCHEMA = "kind string, idx int, name string, value double"
