"""Range-partitioned running totals agree with a brute-force cumulative sum."""

from __future__ import annotations

import numpy as np
import pytest

from tablelearn.operators.running import feature_series, running_totals, with_ordinal


@pytest.mark.parametrize("buckets", [1, 3, 16])
@pytest.mark.parametrize("descending", [True, False])
def test_running_totals(spark, buckets, descending):
    rng = np.random.default_rng(buckets)
    keys = rng.permutation(500)
    vals = rng.integers(0, 10, size=500)
    df = spark.createDataFrame([(int(k), int(v)) for k, v in zip(keys, vals)], "k long, v long").repartition(7)
    got = {r["k"]: r["cum_v"] for r in running_totals(df, ["k"], ["v"], descending=descending, buckets=buckets).collect()}
    order = sorted(zip(keys, vals), reverse=descending)
    acc = 0
    for k, v in order:
        acc += v
        assert got[int(k)] == acc


def test_ordinal_with_ties_broken(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (0, "z"), (5, "c")], "k long, t string")
    got = [(r["ordinal"], r["k"], r["t"]) for r in with_ordinal(df, ["k", "t"], buckets=2).orderBy("ordinal").collect()]
    assert got == [(0, 0, "z"), (1, 1, "a"), (2, 1, "b"), (3, 5, "c")]


def test_empty_input(spark):
    df = spark.createDataFrame([], "k long, v long")
    assert running_totals(df, ["k"], ["v"], buckets=4).count() == 0


def test_feature_series(spark):
    df = spark.createDataFrame([(k, float(k)) for k in range(10)], "k long, v double")
    points = [(r["ordinal"], r["value"]) for r in feature_series(df, "v", ["k"]).orderBy("ordinal").collect()]
    assert points == [(k, float(k)) for k in range(10)]
