"""The scoring stream: every line once, however the stream is cut or stopped, and with the model's own probabilities."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators.logistic_gd import GDModel, weights_table
from tablelearn.plans import credit
from tablelearn.session import scratch_path
from tablelearn.streaming import credit_scoring
from tablelearn.streaming.credit_scoring import credit_scoring_stream_job, read_scores, start_scoring_stream
from tablelearn.streaming.flight_feed import run_to_end
from tablelearn.tables import read_table

# made-up applications: the second has an unknown category, the fourth repeats the first, the others are malformed
GOOD = "b,30.83,0,u,g,w,v,1.25,t,t,1,f,g,202,0,+"
LINES = [(1, GOOD), (2, GOOD.replace("b,", "?,", 1)), (3, GOOD.replace("202", "many")), (4, GOOD), (5, ""), (6, None), (7, GOOD.replace("+", "-"))]


def test_a_stopped_stream_scores_every_line_once(spark, monkeypatch):
    out, source = scratch_path(spark, "scoring"), scratch_path(spark, "lines")
    weights = np.linspace(-0.02, 0.02, 47)
    weights_table(spark, GDModel(1.0, 0.0, weights, 0.5)).write.parquet(f"{out}/model")
    for row in LINES:
        spark.createDataFrame([row], credit_scoring.LINES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    start = lambda: start_scoring_stream(spark, source, f"{out}/model", out, max_files_per_trigger=2)
    score, calls = credit_scoring.score_lines, []

    def fail_later(lines, model):
        scored, bad = score(lines, model)
        calls.append(1)
        return scored, bad if len(calls) < 2 else bad.select(F.raise_error(F.lit("stopped")), "reason")

    with monkeypatch.context() as m:
        m.setattr(credit_scoring, "score_lines", fail_later)
        with pytest.raises(Exception, match="stopped"):
            run_to_end(start())
    run_to_end(start())
    rows = {r["line_id"]: r for r in read_scores(spark, out).collect()}
    assert read_scores(spark, out).count() == 4 and sorted(rows) == [1, 2, 4, 7]
    assert {r["line_id"] for r in spark.read.parquet(f"{out}/quarantine").collect()} == {3, 5, 6}
    slots = {2: 30.83, 34: 1.25, 39: 1, 45: 202, 0: 1, 4: 1, 8: 1, 20: 1, 25: 1, 35: 1, 37: 1, 41: 1, 42: 1}
    chance = lambda x: 1 / (1 + np.exp(-(0.5 + sum(weights[k] * v for k, v in x.items()))))
    assert rows[1]["probability"] == rows[4]["probability"] == rows[7]["probability"] == pytest.approx(chance(slots))
    assert rows[2]["probability"] == pytest.approx(chance({k: v for k, v in slots.items() if k}))
    assert all(r["prediction"] == float(r["probability"] > 0.5) for r in rows.values())


def test_scores_agree_with_the_approval_job(spark, odd):
    out = scratch_path(spark, "scoring")
    scored = credit_scoring_stream_job(spark, odd, out)
    lines = read_table(spark, odd, "credit_lines")
    assert scored.count() + spark.read.parquet(f"{out}/quarantine").count() == lines.count()
    tested = credit.credit_approval_job(spark, odd).select(F.col("example_id").alias("line_id"), F.col("probability").alias("expected"))
    both = tested.join(scored, "line_id").collect()
    assert both and all(r["probability"] == pytest.approx(r["expected"], abs=1e-9) for r in both)
