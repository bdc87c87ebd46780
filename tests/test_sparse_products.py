"""Products, similarities and fits on entry tables against NumPy, with one key that holds most entries."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tablelearn.operators import curves, running, similarity


def test_similarity_of_many_columns(spark):
    rng = np.random.default_rng(2)
    x = rng.random((40, 70)) < 0.2
    x[3] = True  # a row that every column has
    entries = spark.createDataFrame([(int(r), f"c{c:02}é", 1.0) for r, c in np.argwhere(x)], "row int, col string, value double")
    norm = np.sqrt(x.sum(axis=0))
    for threshold in (0.1, 20.0):
        got = similarity.entry_similarity(entries, threshold, block=16, most=100).collect()
        shared = (x.T.astype(int) @ x)
        assert len(got) == 70 * 69 // 2
        for r in got:
            a, b = int(r.col_a[1:3]), int(r.col_b[1:3])
            assert a < b and r.shared == shared[a, b] and abs(r.exact - shared[a, b] / norm[a] / norm[b]) < 1e-9
        error = np.mean([abs(r.exact - (r.approx or 0)) for r in got])
        assert error < 1e-9 if threshold == 0.1 else 0 < error <= 2 / np.sqrt(similarity.dimsum_gamma(70, threshold))


def test_similarity_gives_every_pair_of_blocks_a_task_of_its_own_share(spark):
    # 64 columns in 8 blocks make 36 products, more than the session's 8 shuffle partitions
    entries = spark.range(640).selectExpr("id % 10 AS row", "concat('c', id % 64) AS col", "1D AS value").distinct()
    got = similarity.entry_similarity(entries, block=8)
    sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 8 and sum(sizes) == got.count() and max(sizes) < sum(sizes) / 4


def test_binned_curve_points_are_exact(spark):
    rng = np.random.default_rng(4)
    scores, labels = rng.random(3000).round(3), rng.integers(0, 2, 3000)
    frame = spark.createDataFrame([(float(s), float(v)) for s, v in zip(scores, labels)], "score double, label double")
    for bins in (100, 5000):
        points = curves.binned_curve(frame, bins=bins).orderBy("point").collect()
        assert len(points) <= bins and [r.point for r in points] == list(range(len(points)))
        assert points[0].threshold == scores.max() and points[-1].threshold == scores.min() and (points[-1].recall, points[-1].fpr) == (1, 1)
        assert all(r.tp == ((scores >= r.threshold) & (labels == 1)).sum() and r.fp == ((scores >= r.threshold) & (labels == 0)).sum() for r in points)
        assert all(((scores < a.threshold) & (scores > b.threshold)).sum() <= 90 for a, b in zip(points, points[1:]))
    assert len(points) == len(set(scores)) and curves.binned_curve(frame.where("false")).count() == 0


def test_thinned_series_keeps_every_peak(spark):
    values = np.random.default_rng(5).integers(-50, 50, 997)
    got = running.thinned_series(spark.createDataFrame([(i, int(v)) for i, v in enumerate(values)], "t int, v int").repartition(4), ["t"], "v", 10).collect()
    want = set()
    for bucket in range(10):
        own = [i for i in range(997) if i * 10 // 997 == bucket]
        want |= {own[0], own[-1], min(own, key=lambda i: (values[i], i)), min(own, key=lambda i: (-values[i], i))}
    assert sorted(r.ordinal for r in got) == sorted(want) and all(r.t == r.ordinal and r.v == values[r.t] for r in got)
