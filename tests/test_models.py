"""Model operators: quality on planted signal, exact reloads, tuning tables."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators import classify, curves, genetic, similarity
from tablelearn.operators.cluster import bisecting_kmeans, kmeans, power_iteration_clusters


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(11)
    X = rng.normal(size=(600, 5))
    y = (X[:, 0] - 0.8 * X[:, 2] + 0.3 * rng.normal(size=600) > 0.4).astype(float)
    rows = [(i, [float(v) for v in X[i]], float(y[i]), "train" if i % 5 else "test") for i in range(600)]
    return spark.createDataFrame(rows, "example_id long, features array<double>, label double, part string").persist()


@pytest.mark.parametrize("algorithm", classify.ALGORITHMS)
def test_classifiers_beat_base_rate(spark, planted, algorithm):
    train, test = planted.where("part = 'train'"), planted.where("part = 'test'")
    model = classify.fit(algorithm, train)
    scored = classify.score(model, test, ["example_id", "label"])
    assert curves.area_under_roc(scored).first()["area"] > 0.8
    if algorithm == "logistic":
        # Strong elastic-net shrinkage (reg 0.3) keeps probabilities near the
        # base rate, so this model is assessed by ranking and its kept feature.
        assert model.coefficients[0] > 0 and model.coefficients[1] == 0
        return
    err = curves.error_rate(scored).first()["error_rate"]
    base = test.agg(F.avg("label")).first()[0]
    assert err < min(base, 1 - base)


@pytest.mark.parametrize("algorithm", ["svm", "gbt", "forest", "tree"])
def test_reloaded_models_score_identically(spark, planted, algorithm):
    model = classify.fit(algorithm, planted.where("part = 'train'"))
    path = classify.save_model(model, tempfile.mkdtemp(prefix="model-") + "/" + algorithm)
    again = classify.load_model(algorithm, path)
    a = classify.score(model, planted, ["example_id"]).withColumnRenamed("score", "a")
    b = classify.score(again, planted, ["example_id"]).withColumnRenamed("score", "b")
    assert a.join(b, "example_id").where(F.col("a") != F.col("b")).count() == 0


def test_dimsum_is_exact_when_nothing_is_sampled(spark):
    rng = np.random.default_rng(2)
    flags = (rng.random((200, 6)) < 0.3).astype(int)
    df = spark.createDataFrame([(i, *map(int, r)) for i, r in enumerate(flags)], "id long, a int, b int, c int, d int, e int, f int")
    cols = list("abcdef")
    exact = {(r["i"], r["j"]): r["similarity"] for r in similarity.column_similarity(df, cols).collect()}
    approx = {(r["i"], r["j"]): r["approx"] for r in similarity.column_similarity_approx(df, cols, "id", threshold=1e-3).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(exact[k] - approx[k]) < 1e-9 for k in exact)


def test_dimsum_error_bound(spark):
    rng = np.random.default_rng(4)
    flags = (rng.random((5000, 5)) < 0.4).astype(int)
    df = spark.createDataFrame([(i, *map(int, r)) for i, r in enumerate(flags)], "id long, a int, b int, c int, d int, e int")
    cols = list("abcde")
    gamma = similarity.dimsum_gamma(len(cols), 0.1)
    exact = {(r["i"], r["j"]): r["similarity"] for r in similarity.column_similarity(df, cols).collect()}
    approx = {(r["i"], r["j"]): r["approx"] for r in similarity.column_similarity_approx(df, cols, "id", threshold=0.1).collect()}
    assert set(approx) <= set(exact)
    for k, u in exact.items():
        assert abs(u - approx.get(k, 0.0)) <= 4 * np.sqrt(u / gamma) + 1e-9


def test_kmeans_recovers_planted_groups(spark):
    rows = [(i, [0.0 + 0.01 * i, 0.0]) for i in range(5)] + [(10 + i, [5.0, 5.0 + 0.01 * i]) for i in range(5)]
    df = spark.createDataFrame(rows, "i int, v array<double>")
    got, _ = kmeans(df, "i", "v", k=2)
    groups = {}
    for r in got.collect():
        groups.setdefault(r["cluster"], set()).add(r["i"] < 10)
    assert sorted(len(g) for g in groups.values()) == [1, 1]
    bis, _ = bisecting_kmeans(df, "i", "v", k=6)
    assert bis.select("cluster").distinct().count() <= 6


def test_power_iteration_separates_components(spark):
    edges = [(0, 1, 1.0), (1, 2, 1.0), (0, 2, 1.0), (3, 4, 1.0), (4, 5, 1.0), (3, 5, 1.0), (2, 3, 0.01)]
    df = spark.createDataFrame(edges, "src int, dst int, weight double")
    got = {r["id"]: r["cluster"] for r in power_iteration_clusters(df, k=2, max_iter=20).collect()}
    assert got[0] == got[1] == got[2] and got[3] == got[4] == got[5] and got[0] != got[3]


def test_genetic_search_finds_planted_rule(spark):
    rng = np.random.default_rng(9)
    flags = (rng.random((800, 8)) < 0.15).astype(int)
    label = ((flags[:, 2] + flags[:, 6]) > 0).astype(float)
    cols = [f"x{k}" for k in range(8)]
    df = spark.createDataFrame([(float(y), *map(int, r)) for r, y in zip(flags, label)], "label double, " + ", ".join(f"{c} int" for c in cols))
    patterns = genetic.pattern_counts(df, genetic.pack_flags(cols), F.col("label"))
    result = genetic.genetic_select(patterns, len(cols), population=100, generations=30, seed=1)
    hist = result.history.orderBy("generation").collect()
    best = [r["best_fitness"] for r in hist]
    assert all(b2 >= b1 for b1, b2 in zip(best, best[1:]))
    assert best[-1] == pytest.approx(1.0)
    assert hist[-1]["best_mask"] == [2, 6]
    mask = np.zeros(8, dtype=bool)
    mask[hist[-1]["best_mask"]] = True
    assert genetic.f1_scores(patterns, [mask])[0] == pytest.approx(best[-1])
    assert hist[1]["crossovers"] > 0 and hist[1]["mutations"] > 0


def test_genetic_search_over_many_flags(spark):
    rng = np.random.default_rng(3)
    flags = rng.random((3000, 150)) < 0.05
    label = flags[:, [5, 62, 63, 149]].any(axis=1)  # the planted rule reaches into all three words
    df = spark.createDataFrame([(float(y), [int(x) for x in row]) for y, row in zip(label, flags)], "label double, flags array<int>")
    patterns = genetic.pattern_counts(df, genetic.pack_flags([F.col("flags")[k] for k in range(150)]), F.col("label"))
    masks = [rng.random(150) < 0.02 for _ in range(5)] + [np.zeros(150, bool)]
    for mask, score in zip(masks, genetic.f1_scores(patterns, masks)):
        hit = flags[:, mask].any(axis=1)
        assert score == pytest.approx(2 * (hit & label).sum() / max(1, hit.sum() + label.sum()))
    result = genetic.genetic_select(patterns, 150, population=100, generations=30, p_cross=0.9, p_mut=1 / 150, seed=1, density=0.02, pressure=10)
    best = result.history.orderBy(F.desc("generation")).first()
    assert best["best_fitness"] == 1.0 and best["best_mask"] == [5, 62, 63, 149]
    assert genetic.f1_scores(patterns.where("n < 0"), masks) == [0.0] * 6


def test_classify_and_evaluate(spark, planted):
    model, scored, metrics = classify.classify_and_evaluate(planted.drop("part"), "tree")
    assert metrics["test_rows"] == scored.count() > 0
    assert metrics["area_under_roc"] > 0.8


def test_genre_cluster_members_cover_every_genre_row(spark):
    import os

    from tablelearn.plans import genres
    from tests.conftest import data_root

    base = os.path.join(data_root(), "sf0.001")
    got = genres.genre_cluster_members(spark, base).collect()
    rows = {r["i"] for r in genres.genre_rows(spark, base).collect()}
    for method in ("kmeans", "pca_kmeans", "bisecting_kmeans"):
        members = [m for r in got if r["method"] == method for m in r["members"]]
        assert sorted(members) == sorted(rows)
        assert all(r["size"] == len(r["members"]) for r in got if r["method"] == method)


def test_holdout_search_marks_lowest_validation_loss(spark):
    import os

    from tablelearn.plans import credit
    from tests.conftest import data_root

    rows = credit.credit_holdout_search(spark, os.path.join(data_root(), "sf0.001")).collect()
    assert len(rows) == 4 and sum(r["best"] for r in rows) == 1
    best = [r for r in rows if r["best"]][0]
    assert best["validation_log_loss"] == min(r["validation_log_loss"] for r in rows)
    assert best["test_log_loss"] is not None and all(r["test_log_loss"] is None for r in rows if not r["best"])


def test_market_probabilities_follow_linear_score(spark):
    import os

    from tablelearn.plans import market
    from tests.conftest import data_root

    ex, model = market._fit(spark, os.path.join(data_root(), "sf0.01"))
    scored = model.transform(ex).select("rawPrediction", "probability").collect()
    pairs = sorted((float(r["rawPrediction"][1]), float(r["probability"][1])) for r in scored)
    assert all(p2 >= p1 for (_, p1), (_, p2) in zip(pairs, pairs[1:]))
    summary = market.market_model_summary(spark, os.path.join(data_root(), "sf0.01")).collect()
    objective = [r["value"] for r in sorted(summary, key=lambda r: r["idx"]) if r["kind"] == "objective"]
    iterations = [r["value"] for r in summary if r["kind"] == "iterations"][0]
    assert len(objective) <= iterations + 1 and objective[-1] <= objective[0]


def test_fuel_economy_job_uses_best_setting(spark):
    import os
    import tempfile

    from tablelearn.plans import autos
    from tests.conftest import data_root

    out = tempfile.mkdtemp(prefix="fuel-") + "/run"
    base = os.path.join(data_root(), "sf0.001")
    preds = autos.fuel_economy_cv_job(spark, base, out=out)
    table = spark.read.parquet(f"{out}/cross_validation").collect()
    assert len(table) == 24 and sum(r["best"] for r in table) == 1
    best = [r for r in table if r["best"]][0]
    assert best["rmse"] == min(r["rmse"] for r in table)
    test_rows = autos._train_test(spark, base).where("part = 'test'").count()
    assert preds.count() == test_rows


def test_term_deposit_job_writes_model_and_metrics(spark):
    import os
    import tempfile

    from tablelearn.operators import classify as C
    from tablelearn.plans import bank
    from tests.conftest import data_root

    out = tempfile.mkdtemp(prefix="deposit-") + "/run"
    base = os.path.join(data_root(), "sf0.001")
    preds = bank.term_deposit_job(spark, base, out=out)
    metrics = {r["metric"]: r["value"] for r in spark.read.parquet(f"{out}/metrics").collect()}
    assert set(metrics) == {"area_under_roc", "error_rate"}
    reloaded = C.load_model("svm", f"{out}/model/svm")
    ex = bank.bank_examples(spark, base).where("part = 'test'")
    again = C.score(reloaded, ex, ["example_id"]).withColumnRenamed("score", "again")
    assert preds.join(again, "example_id").where("score != again").count() == 0
    assert preds.count() == ex.count()
