"""Small inputs with answers worked out by hand or from Spark's own estimators."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tablelearn.functions.keyed import keyed_uniform
from tablelearn.operators import curves, graph, similarity, stats
from tablelearn.operators.cluster import pca_components, project
from tablelearn.operators.features import poly_expand_long
from tablelearn.operators.logistic_gd import fit_logistic_gd
from tablelearn.sources.movies import clean_movies, decode_url

A = pytest.approx


def test_roc_and_pr_areas(spark):
    df = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 1), (0.3, 0), (0.1, 0)], "score double, label int")
    assert curves.area_under_roc(df).first()["area"] == A(0.833333, abs=1e-6)
    assert curves.area_under_pr(df).first()["area"] == A(0.847222, abs=1e-6)


def test_pr_curve_starts_at_top_precision(spark):
    df = spark.createDataFrame([(0.9, 1), (0.9, 0), (0.1, 0)], "score double, label int")
    assert curves.area_under_pr(df).first()["area"] == A(0.5)
    pts = sorted(curves.pr_curve(df).collect())
    assert (pts[0]["recall"], pts[0]["precision"]) == (0.0, 0.5)


def test_one_class_areas_are_null(spark):
    df = spark.createDataFrame([(0.9, 1), (0.2, 1)], "score double, label int")
    assert curves.area_under_roc(df).first()["area"] is None
    roc = curves.roc_curve(df).collect()
    assert all(r["fpr"] is None for r in roc)


def test_roc_matches_spark_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = [(float((i * 37) % 11) / 10.0, (i * 7) % 3 == 0) for i in range(200)]
    df = spark.createDataFrame([(s, int(y)) for s, y in rows], "score double, label int")
    ours = curves.area_under_roc(df).first()["area"]
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    theirs = ev.evaluate(df.withColumn("label", F.col("label").cast("double")))
    assert ours == A(theirs, abs=1e-9)


def test_exact_column_similarity(spark):
    df = spark.createDataFrame([(0, 1, 1, 0), (1, 1, 0, 0), (2, 0, 1, 1), (3, 1, 1, 0)], "id int, a int, b int, c int")
    got = {(r["i"], r["j"]): r["similarity"] for r in similarity.column_similarity(df, ["a", "b", "c"]).collect()}
    assert got == {(0, 1): A(0.666667, abs=1e-6), (1, 2): A(0.577350, abs=1e-6)}


def test_pagerank_delta_form(spark):
    edges = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (4, 3), (3, 5)], "src int, dst int")
    verts = spark.createDataFrame([(i, str(i)) for i in range(1, 6)], "id int, label string")
    g = graph.Graph(verts, edges)
    raw = {r["id"]: r["pagerank"] for r in graph.pagerank(g, tol=0.1).collect()}
    assert raw[4] == A(0.15)
    norm = {r["id"]: r["pagerank"] for r in graph.pagerank(g, tol=0.1, normalize=True).collect()}
    want = {1: 1.049737, 2: 0.946242, 3: 1.491421, 4: 0.462864, 5: 1.049737}
    for k, v in want.items():
        assert norm[k] == A(v, abs=1e-6)


def test_gradient_descent_example(spark):
    df = spark.createDataFrame(
        [([1.0, 0.5], 1.0), ([2.0, -1.0], 1.0), ([-1.0, 0.3], 0.0), ([0.0, 2.0], 0.0), ([0.4, 0.4], 1.0)],
        "features array<double>, label double",
    )
    (m,) = fit_logistic_gd(df, 2, [(1.0, 0.1)], iterations=5, tol=0.0)
    assert list(m.weights) == [A(0.728817, abs=1e-6), A(-0.615828, abs=1e-6)]
    assert m.intercept == A(0.528697, abs=1e-6)


def test_spearman_with_ties(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (2.0, 2.0), (5.0, 9.0)], "a double, b double")
    assert stats.spearman_matrix(df, ["a", "b"]).first()["rho"] == A(0.948683, abs=1e-6)


def test_spearman_of_a_mostly_constant_column(spark):
    import pandas as pd

    rows = [(float(i % 97), 0.0 if i % 20 else float(i), -float(i) if i % 3 else None) for i in range(600)]
    got = stats.spearman_matrix(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]).collect()
    want = pd.DataFrame(rows, columns=list("abc")).dropna().rank().corr()
    assert all(r["rho"] == pytest.approx(want.loc[r["column_i"], r["column_j"]], abs=1e-9) for r in got) and len(got) == 3


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 1.0)], "a double, b double")
    assert stats.pearson_matrix(df, ["a", "b"]).first()["r"] is None
    assert stats.spearman_matrix(df, ["a", "b"]).first()["rho"] is None


def test_polynomial_terms(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], "id int, x double, y double")
    got = {r["term"]: r["value"] for r in poly_expand_long(df, ["id"], ["x", "y"], 2).collect()}
    assert got == {"x": 2.0, "y": 3.0, "x*x": 4.0, "x*y": 6.0, "y*y": 9.0}


def test_pca_projection(spark):
    df = spark.createDataFrame([(0, [10.0, 1.0]), (1, [11.0, 1.0]), (2, [12.0, 1.0])], "id int, v array<double>")
    pc = pca_components(df, "v", 1)
    vals = sorted(abs(r["projected"][0]) for r in project(df, "v", pc).collect())
    assert vals == [A(10.0), A(11.0), A(12.0)]


def test_column_stats(spark):
    df = spark.createDataFrame([(10.0, 1.0), (11.0, 1.0), (12.0, 1.0)], "a double, b double")
    rows = {r["column"]: r for r in stats.column_stats(df, ["a", "b"]).collect()}
    assert (rows["a"]["mean"], rows["a"]["variance"], rows["a"]["nonzeros"], rows["a"]["l1"]) == (11.0, 1.0, 3, 33.0)
    assert rows["a"]["l2"] == A(19.104973, abs=1e-6) and rows["b"]["l2"] == A(math.sqrt(3))
    assert rows["b"]["variance"] == 0.0


def test_url_decoding(spark):
    df = spark.createDataFrame([("a%20b+c",), ("%zz",), (None,)], "u string")
    assert [r[0] for r in df.select(decode_url("u")).collect()] == ["a b c", None, None]


def test_keyed_uniform_values(spark):
    df = spark.range(3).select((keyed_uniform("id", "42") * 4294967296.0).cast("bigint").alias("v"))
    assert [r["v"] for r in df.orderBy("id").collect()] == [2836948935, 1494077868, 2010484695]


def test_keyed_split_ignores_partitioning(spark):
    from tablelearn.functions.keyed import keyed_part

    base = spark.range(2000)
    a = base.repartition(3).select("id", keyed_part("id", "42", [0.8, 0.1, 0.1], ["train", "validation", "test"]).alias("p"))
    b = base.repartition(17).select("id", keyed_part("id", "42", [0.8, 0.1, 0.1], ["train", "validation", "test"]).alias("p"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_shortest_paths_match_dijkstra(spark):
    import heapq

    import numpy as np

    rng = np.random.default_rng(8)
    edges = [(int(a), int(b), float(w)) for a, b, w in zip(rng.integers(0, 30, 120), rng.integers(0, 30, 120), rng.uniform(1, 9, 120))]
    verts = spark.createDataFrame([(i, str(i)) for i in range(32)], "id int, label string")
    g = graph.Graph(verts, spark.createDataFrame(edges, "src int, dst int, w double"))
    got = {r["id"]: r["distance"] for r in graph.shortest_paths(g, 0, "w").collect()}
    best = {0: 0.0}
    heap = [(0.0, 0)]
    while heap:
        d, v = heapq.heappop(heap)
        if d > best.get(v, float("inf")):
            continue
        for a, b, w in edges:
            if a == v and d + w < best.get(b, float("inf")):
                best[b] = d + w
                heapq.heappush(heap, (d + w, b))
    for v in range(32):
        assert got[v] == A(best.get(v, float("inf")))


def test_movie_titles_lose_all_surrounding_space(spark):
    row = spark.createDataFrame([("\t A film\n", " 01-Jan-1995\r", None)], "title string, release_date string, imdb_url string")
    assert tuple(clean_movies(row).first()) == ("A film", "01-Jan-1995", None)
