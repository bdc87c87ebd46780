"""Clustering and projection with ``pyspark.ml``: k-means, bisecting k-means, PCA, PIC.

Inputs are ``(id, array<double>)`` rows; outputs are per-row assignments
with the squared distance to the assigned centre, so the within-cluster sum
of squares is a plain sum.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import BisectingKMeans, KMeans, PowerIterationClustering
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sq_dist(vec: F.Column, centers: np.ndarray, cluster: F.Column) -> F.Column:
    """Squared distance from ``vec`` (array) to the centre selected by ``cluster``."""
    rows = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    center = F.element_at(rows, cluster + 1)
    return F.aggregate(F.zip_with(vec, center, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)


def kmeans(df: DataFrame, id_col: str, vec_col: str, k: int = 2, max_iter: int = 20, seed: int = 1):
    """``(assignments(id, cluster, sq_dist), model)``."""
    data = df.select(id_col, vec_col, array_to_vector(vec_col).alias("__v"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="__v", predictionCol="cluster").fit(data)
    centers = np.array([c for c in model.clusterCenters()])
    out = model.transform(data).select(id_col, F.col("cluster").cast("int"), vec_col)
    return out.select(id_col, "cluster", _sq_dist(F.col(vec_col), centers, F.col("cluster")).alias("sq_dist")), model


def bisecting_kmeans(df: DataFrame, id_col: str, vec_col: str, k: int = 6, max_iter: int = 20, seed: int = 1):
    """``(assignments(id, cluster, sq_dist), model)``; may return fewer than ``k`` clusters."""
    data = df.select(id_col, vec_col, array_to_vector(vec_col).alias("__v"))
    model = BisectingKMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="__v", predictionCol="cluster").fit(data)
    centers = np.array([c for c in model.clusterCenters()])
    out = model.transform(data).select(id_col, F.col("cluster").cast("int"), vec_col)
    return out.select(id_col, "cluster", _sq_dist(F.col(vec_col), centers, F.col("cluster")).alias("sq_dist")), model


def centres_table(spark, model) -> DataFrame:
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster int, centre array<double>")


def pca_components(df: DataFrame, vec_col: str, k: int) -> np.ndarray:
    """Top-``k`` principal components (columns), each signed so its largest entry is positive."""
    data = df.select(array_to_vector(vec_col).alias("__v"))
    model = PCA(k=k, inputCol="__v", outputCol="__p").fit(data)
    pc = model.pc.toArray().copy()
    for c in range(pc.shape[1]):
        col = pc[:, c]
        if col[int(np.argmax(np.abs(col)))] < 0:
            pc[:, c] = -col
    return pc


def project(df: DataFrame, vec_col: str, components: np.ndarray, out: str = "projected") -> DataFrame:
    """Uncentred projection of each row onto the given components, as ``array<double>``."""
    dots = []
    for c in range(components.shape[1]):
        w = components[:, c]
        expr = F.lit(0.0)
        for j, x in enumerate(w):
            if x != 0.0:
                expr = expr + F.col(vec_col)[j] * F.lit(float(x))
        dots.append(expr)
    return df.withColumn(out, F.array(*dots))


def power_iteration_clusters(edges: DataFrame, k: int = 2, max_iter: int = 5, weight: str = "weight", seed: int = 1) -> DataFrame:
    """``id, cluster`` for every vertex of an undirected weighted graph ``(src, dst, weight)``."""
    pic = PowerIterationClustering(k=k, maxIter=max_iter, weightCol=weight, srcCol="src", dstCol="dst")
    data = edges.select(F.col("src").cast("long"), F.col("dst").cast("long"), F.col(weight).cast("double"))
    return pic.assignClusters(data).select(F.col("id").cast("int").alias("id"), F.col("cluster").cast("int"))


def cluster_cost(df: DataFrame, vec_col: str, centers) -> DataFrame:
    """Sum over rows of the squared distance to the nearest centre (WSSSE), centres given as a list.

    The centres travel as one array literal (model-sized), so any table can
    be costed against a fitted model without a join.
    """
    lit = F.expr(
        "array(" + ", ".join("array(" + ", ".join(f"CAST({float(x)!r} AS DOUBLE)" for x in c) + ")" for c in centers) + ")"
    )
    d = F.transform(
        lit, lambda c: F.aggregate(F.zip_with(F.col(vec_col), c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)
    )
    return df.agg(F.sum(F.array_min(d)).alias("cost"))


def cluster_members(assignments: DataFrame, id_col: str = "id") -> DataFrame:
    """``cluster, members, size`` per cluster, members sorted.

    Each cluster gathers its own ids into one list, so use it for clusterings
    of a bounded set of items (the genre columns here), not of table rows.
    """
    return assignments.groupBy("cluster").agg(F.sort_array(F.collect_list(id_col)).alias("members"), F.count(F.lit(1)).alias("size"))
