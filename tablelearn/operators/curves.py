"""Binary classification curves, areas and losses from scored rows.

Everything derives from one table: for each distinct score ``t`` (highest
first) the numbers ``tp`` and ``fp`` of positive and negative rows scoring
at least ``t``.  Rows are first grouped by score (partial aggregation), and
the cumulative counts come from the range-partitioned running totals in
``tablelearn.operators.running``, so no step runs in a single task.
The previous curve point of a threshold is its cumulative count minus its
own count, so areas are plain sums with no ``lag`` window.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.operators.running import running_totals

EPS = 1e-11


def _counts(df: DataFrame, score: str, label: str) -> tuple[DataFrame, int, int]:
    per_score = df.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == 1).cast("bigint").alias("pos"),
        F.count_if(F.col(label) != 1).cast("bigint").alias("neg"),
    )
    per_score = per_score.persist()
    totals = per_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P = int(totals["P"] or 0)
    N = int(totals["N"] or 0)
    one = per_score.withColumn("one", F.lit(1).cast("bigint"))
    cum = running_totals(one, ["threshold"], ["pos", "neg", "one"], descending=True)
    cum = cum.select(
        "threshold",
        F.col("cum_pos").alias("tp"),
        F.col("cum_neg").alias("fp"),
        (F.col("cum_pos") - F.col("pos")).alias("prev_tp"),
        (F.col("cum_neg") - F.col("neg")).alias("prev_fp"),
        F.col("cum_one").alias("position"),
    )
    return cum, P, N


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / den.cast("double"))


def _f_score(beta: float) -> Column:
    p, r = F.col("precision"), F.col("recall")
    den = F.lit(beta * beta) * p + r
    return F.when(den == 0, F.lit(0.0)).otherwise(F.lit(1.0 + beta * beta) * p * r / den)


def threshold_metrics(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """``threshold, tp, fp, precision, recall`` per distinct score (recall null when no positives)."""
    cum, P, _ = _counts(df, score, label)
    return cum.select(
        "threshold", "tp", "fp",
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.lit(P)).alias("recall"),
    )


def f_measure(df: DataFrame, score: str = "score", label: str = "label", betas=(("f1", 1.0), ("f05", 0.5))) -> DataFrame:
    """``threshold`` and one F-score column per ``(name, beta)``, 0 when precision and recall are 0."""
    return threshold_metrics(df, score, label).select("threshold", *[_f_score(beta).alias(name) for name, beta in betas])


def roc_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """``point, fpr, tpr``: (0, 0), one point per threshold descending, then (1, 1)."""
    cum, P, N = _counts(df, score, label)
    spark = df.sparkSession
    pts = cum.select(
        F.col("position").alias("point"), _ratio(F.col("fp"), F.lit(N)).alias("fpr"), _ratio(F.col("tp"), F.lit(P)).alias("tpr")
    )
    n_thresholds = cum.count()
    ends = spark.createDataFrame(
        [(0, 0.0, 0.0), (n_thresholds + 1, 1.0, 1.0)], "point bigint, fpr double, tpr double"
    )
    if P == 0 or N == 0:
        ends = ends.select("point", F.lit(None).cast("double").alias("fpr"), F.lit(None).cast("double").alias("tpr"))
    return ends.unionByName(pts)


def pr_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """``point, recall, precision``: (0, precision at the top threshold), then one point per threshold."""
    cum, P, _ = _counts(df, score, label)
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    pts = cum.select(F.col("position").alias("point"), _ratio(F.col("tp"), F.lit(P)).alias("recall"), precision.alias("precision"))
    first = pts.where(F.col("point") == 1).select(F.lit(0).cast("bigint").alias("point"), F.lit(0.0).alias("recall"), "precision")
    return first.unionByName(pts)


def area_under_roc(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Trapezoid area under the ROC curve; null without both classes. Tied scores count half."""
    cum, P, N = _counts(df, score, label)
    if P == 0 or N == 0:
        return df.sparkSession.createDataFrame([(None,)], "area double")
    seg = (F.col("fp") - F.col("prev_fp")).cast("double") / N * (F.col("tp") + F.col("prev_tp")).cast("double") / P / 2.0
    return cum.agg(F.coalesce(F.sum(seg), F.lit(0.0)).alias("area"))


def area_under_pr(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Trapezoid area under the PR curve whose first point is (0, top precision); null without positives."""
    cum, P, _ = _counts(df, score, label)
    if P == 0:
        return df.sparkSession.createDataFrame([(None,)], "area double")
    precision = F.col("tp").cast("double") / (F.col("tp") + F.col("fp"))
    prev_den = F.col("prev_tp") + F.col("prev_fp")
    prev_precision = F.when(prev_den == 0, precision).otherwise(F.col("prev_tp").cast("double") / prev_den)
    seg = (F.col("tp") - F.col("prev_tp")).cast("double") / P * (precision + prev_precision) / 2.0
    return cum.agg(F.coalesce(F.sum(seg), F.lit(0.0)).alias("area"))


def clipped_probability(p: Column, eps: float = EPS) -> Column:
    """``p + eps`` below 1, else ``p - eps``, capped at ``1 - eps``."""
    x = F.when(p < 1, p + F.lit(eps)).otherwise(p - F.lit(eps))
    return F.least(x, F.lit(1.0 - eps))


def log_loss_term(p: Column, label: Column, eps: float = EPS) -> Column:
    x = clipped_probability(p, eps)
    return F.when(label == 1, -F.ln(x)).otherwise(-F.ln(F.lit(1.0) - x))


def log_loss(df: DataFrame, p: str = "probability", label: str = "label", eps: float = EPS) -> DataFrame:
    """Mean log loss of probabilities against 0/1 labels."""
    return df.agg(F.avg(log_loss_term(F.col(p), F.col(label), eps)).alias("log_loss"))


def baseline_log_loss(df: DataFrame, label: str = "label", eps: float = EPS) -> DataFrame:
    """Log loss of always predicting the mean label: ``rows, mean_label, log_loss``."""
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col(label).cast("double")).alias("mean_label"),
        F.sum(F.col(label).cast("double")).alias("pos"),
    )
    x = clipped_probability(F.col("mean_label"), eps)
    loss = (F.col("pos") * -F.ln(x) + (F.col("rows") - F.col("pos")) * -F.ln(F.lit(1.0) - x)) / F.col("rows")
    return stats.select("rows", "mean_label", loss.alias("log_loss"))


def error_rate(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Share of rows whose prediction differs from the label."""
    return df.agg(F.avg((F.col(prediction) != F.col(label)).cast("double")).alias("error_rate"))


def score_curves(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """All measures at every distinct score, highest first: point, threshold, tp, fp, precision, recall, fpr, f1 and f05."""
    cum, P, N = _counts(df, score, label)
    table = cum.select(
        (F.col("position") - 1).alias("point"), "threshold", "tp", "fp",
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"), _ratio(F.col("tp"), F.lit(P)).alias("recall"), _ratio(F.col("fp"), F.lit(N)).alias("fpr"),
    )
    return table.select("*", _f_score(1.0).alias("f1"), _f_score(0.5).alias("f05"))


def summary_metrics(df: DataFrame, score: str = "score", label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows ``metric, value``: error rate and the areas under the ROC and the precision-recall curve."""
    named = lambda frame, name: frame.toDF("value").select(F.lit(name).alias("metric"), "value")
    areas = named(area_under_roc(df, score, label), "area_under_roc").unionByName(named(area_under_pr(df, score, label), "area_under_pr"))
    return named(error_rate(df, prediction, label), "error_rate").unionByName(areas)


def binned_curve(df: DataFrame, score: str = "score", label: str = "label", bins: int = 1000) -> DataFrame:
    """Precision, recall and false positive rate at no more than ``bins`` thresholds, each exact over all rows.

    Thresholds are scores that occur: all of them if there are few enough, else the least, the greatest and
    approximate quantiles, so few rows lie between two neighbours.  Columns: point (by descending threshold),
    threshold, tp, fp, precision, recall, fpr.  Rows without a score are left out.  Each task sends one count per threshold.
    """
    scored = df.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("l")).where("s is not null")
    held = [r["s"] for r in scored.select("s").distinct().limit(bins + 1).collect()]
    if len(held) > bins:
        cuts = bins // 2
        quantiles = F.percentile_approx("s", [i / cuts for i in range(cuts + 1)], 100 * cuts)
        least, greatest, inner = scored.agg(F.min("s"), F.max("s"), quantiles).first()
        held = [least, greatest, *inner]
    thresholds = sorted(set(held))
    spark = df.sparkSession
    names = spark.createDataFrame([(float(i), t, len(thresholds) - 1 - i) for i, t in enumerate(thresholds)], "bin double, threshold double, point bigint")
    if len(thresholds) > 1:
        binned = Bucketizer(splits=[*thresholds, float("inf")], inputCol="s", outputCol="bin").transform(scored)
    else:
        binned = scored.withColumn("bin", F.lit(0.0))
    counts = binned.groupBy("bin").agg(F.count_if(F.col("l") == 1).alias("pos"), F.count_if(F.col("l") != 1).alias("neg"))
    upto = Window.orderBy("point").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per threshold
    every = Window.orderBy("point").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = names.join(counts, "bin").select(
        "point", "threshold", F.sum("pos").over(upto).alias("tp"), F.sum("neg").over(upto).alias("fp"), F.sum("pos").over(every).alias("p"), F.sum("neg").over(every).alias("n")
    )
    return totals.select(
        "point", "threshold", "tp", "fp", (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        _ratio(F.col("tp"), F.col("p")).alias("recall"), _ratio(F.col("fp"), F.col("n")).alias("fpr"),
    )
