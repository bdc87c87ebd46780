"""Laws and hand-worked cases of the collector, late-arrival, curve and summary jobs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tablelearn.operators import curves
from tablelearn.operators.features import encode_slots, learn_slots
from tablelearn.plans import arrivals, bank
from tablelearn.session import scratch_path


def test_slots_are_learned_in_order(spark):
    train = spark.createDataFrame([("b", "x"), ("a", None), ("b", "é"), ("", "x")], "p string, q string")
    dictionary = learn_slots(train, ["q", "p"], scratch_path(spark, "slots"))
    assert sorted((r["slot"], r["column"], r["value"]) for r in dictionary.collect()) == [(0, "q", "x"), (1, "q", "é"), (2, "p", ""), (3, "p", "a"), (4, "p", "b")]
    rows = spark.createDataFrame([(1, "b", "x"), (2, "new", None), (3, "x", "é")], "k int, p string, q string")
    assert {r["k"]: r["slots"] for r in encode_slots(rows, "k", ["q", "p"], dictionary).collect()} == {1: [0, 4], 2: [], 3: [1]}


def test_late_arrivals_beat_the_base_rate(spark, sf01):
    scored = arrivals.flight_late_arrival_job(spark, sf01)
    share = scored.agg(F.avg("label")).first()[0]
    row = scored.agg(F.avg((F.col("probability") - F.col("label")) ** 2).alias("model"), F.avg((F.lit(share) - F.col("label")) ** 2).alias("base"), F.count(F.lit(1)).alias("n")).first()
    assert row["n"] > 1000 and row["model"] < 0.6 * row["base"]


def test_score_curves_by_hand(spark):
    scored = spark.createDataFrame([(0.9, 1.0), (0.5, 0.0), (0.5, 1.0), (0.1, 0.0)], "score double, label double")
    rows = [tuple(r) for r in curves.score_curves(scored).orderBy("point").collect()]
    assert [r[:4] for r in rows] == [(0, 0.9, 1, 0), (1, 0.5, 2, 1), (2, 0.1, 2, 2)]
    assert rows[0][4:7] == (1.0, 0.5, 0.0) and rows[2][4:7] == (0.5, 1.0, 1.0)
    assert math.isclose(rows[0][7], 2 / 3) and math.isclose(rows[0][8], 1.25 * 0.5 / 0.75)
    none = curves.score_curves(scored.where("label = 0")).collect()
    assert all(r["recall"] is None and r["f1"] is None and r["fpr"] is not None for r in none)


def test_logistic_summary_laws(spark, sf001):
    rows = bank.bank_logistic_summary(spark, sf001).collect()
    value = lambda kind: [r["value"] for r in sorted(rows, key=lambda r: r["idx"]) if r["kind"] == kind]
    assert len(value("coefficient")) == 64 and value("iterations")[0] <= 10
    assert value("objective")[-1] <= value("objective")[0]
    if not any(value("coefficient")):
        share = bank.bank_examples(spark, sf001).where("part = 'train'").agg(F.avg("label")).first()[0]
        assert math.isclose(value("intercept")[0], math.log(share / (1 - share)), rel_tol=1e-4)


def test_bank_rule_has_the_score_it_claims(spark, odd):
    best = bank.bank_rule_search(spark, odd, generations=2).orderBy(F.desc("generation")).first()
    calls = bank._typed(spark, odd)
    flags = bank.call_flags(calls)
    hit, bought = F.lit(False), F.col("y") == "yes"
    for name in best["best_rule"]:
        hit = hit | F.coalesce(flags[name], F.lit(False))
    both, said, all_bought = calls.agg(F.count_if(hit & bought), F.count_if(hit), F.count_if(bought)).first()
    assert len(flags) > 100 and math.isclose(best["best_fitness"], 2 * both / max(1, said + all_bought))
