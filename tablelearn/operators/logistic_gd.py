"""L2 logistic regression by full-batch gradient descent with a decaying step.

``pyspark.ml`` has no step-size parameter for logistic regression, and the
credit model is tuned over one, so the optimiser is written here as one
distributed aggregation per iteration.  Several ``(step, reg)`` settings
train together: each iteration computes every active setting's gradient in
the same pass over the cached training rows, as NumPy matrix products
inside each task (``mapInArrow``), summed across tasks by Spark.  Only the weight vectors
(model-sized) live on the Spark driver.

Iteration ``t`` does, with ``eta = step / sqrt(t)``:
``w <- w (1 - eta reg) - eta mean((p - y) x)`` and the same for the
intercept, which starts at 1 and is regularised like a weight.  A setting
stops after the first iteration whose change in ``(w, b)`` has norm below
``tol * max(|(w, b)|, 1)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class GDModel:
    step: float
    reg: float
    weights: np.ndarray
    intercept: float
    iterations: int = 0
    history: list[float] = field(default_factory=list)


def linear_margin(features: Column, weights: Sequence[float], intercept: float) -> Column:
    """``intercept + w·x`` for a dense ``array<double>`` column and literal weights."""
    expr = F.lit(float(intercept))
    for j, w in enumerate(weights):
        if w != 0.0:
            expr = expr + features[j] * F.lit(float(w))
    return expr


def _partial_gradients(weights: np.ndarray):
    """Per-task sums of ``(p - y) · [x, 1]`` for every weight row.

    An Arrow batch of feature arrays is one flat buffer, read as a matrix
    without copying or touching single rows.
    """
    k, width = weights.shape

    def run(batches):
        acc = np.zeros_like(weights)
        for batch in batches:
            X = batch.column("x").flatten().to_numpy().reshape(-1, width)
            y = batch.column("y").to_numpy(zero_copy_only=False)
            with np.errstate(over="ignore"):
                P = 1.0 / (1.0 + np.exp(-(X @ weights.T)))
            acc += (P - y[:, None]).T @ X
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(acc.tolist(), pa.list_(pa.float64()))], names=["g", "grad"])

    return run


def fit_logistic_gd(
    train: DataFrame,
    width: int,
    grid: Sequence[tuple[float, float]],
    features: str = "features",
    label: str = "label",
    iterations: int = 50,
    tol: float = 1e-3,
    intercept_init: float = 1.0,
) -> list[GDModel]:
    """Fits one model per ``(step, reg)`` in ``grid`` over the same training rows.

    Each iteration is one distributed pass: every task computes the partial
    gradients of all active settings on its rows, and the partials (one
    vector per setting per task) are summed by a grouped ``Summarizer``
    aggregation.
    """
    data = train.select(
        F.concat(F.col(features), F.array(F.lit(1.0))).alias("x"), F.col(label).cast("double").alias("y")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = data.count()
        models = [GDModel(s, r, np.zeros(width), float(intercept_init)) for s, r in grid]
        if n == 0:
            return models
        done = [False] * len(models)
        for t in range(1, iterations + 1):
            active = [i for i, d in enumerate(done) if not d]
            if not active:
                break
            W = np.array([np.append(models[i].weights, models[i].intercept) for i in active])
            partials = data.mapInArrow(_partial_gradients(W), "g int, grad array<double>")
            sums = partials.groupBy("g").agg(Summarizer.sum(array_to_vector("grad")).alias("s")).collect()
            grads = {r["g"]: r["s"].toArray() / n for r in sums}
            for pos, i in enumerate(active):
                m = models[i]
                g = grads[pos]
                eta = m.step / math.sqrt(t)
                shrink = 1.0 - eta * m.reg
                new_w = m.weights * shrink - eta * g[:width]
                new_b = m.intercept * shrink - eta * g[width]
                diff = math.sqrt(float(np.sum((new_w - m.weights) ** 2)) + (new_b - m.intercept) ** 2)
                norm = math.sqrt(float(np.sum(new_w**2)) + new_b**2)
                m.weights, m.intercept, m.iterations = new_w, new_b, t
                if diff < tol * max(norm, 1.0):
                    done[i] = True
        return models
    finally:
        data.unpersist()


def weights_table(spark, model: GDModel) -> DataFrame:
    """``slot, weight`` rows, the intercept as slot -1."""
    rows = [(j, float(w)) for j, w in enumerate(model.weights)] + [(-1, float(model.intercept))]
    return spark.createDataFrame(rows, "slot int, weight double")


def read_weights(table: DataFrame) -> GDModel:
    """The model that ``weights_table`` wrote; its step and penalty are not kept."""
    held = {r["slot"]: r["weight"] for r in table.collect()}
    return GDModel(float("nan"), float("nan"), np.array([held[j] for j in range(len(held) - 1)]), held[-1])
