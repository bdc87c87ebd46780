"""Bank term deposits: parse call extracts, encode 64 slots, curves of call duration.

Extracts are semicolon-separated files with quoted strings and a header line
that some files repeat in the middle.  Parsing drops every header line,
quarantines malformed lines and types the 17 fields; encoding fills the
fixed 64-slot layout (balance in its own slot 28).  Label 1.0 means the
customer did not subscribe (``y = 'no'``).  The duration curves score each
call by its duration against subscription (``y = 'yes'``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.keyed import keyed_part
from tablelearn.operators import classify, curves, genetic
from tablelearn.operators.features import Layout, dense_features, distinct_examples, levels, one_hot_long
from tablelearn.session import scratch_path
from tablelearn.sources.delimited import Field, parse_lines
from tablelearn.tables import read_table

# Field layout of one call line, in header order ('default' renamed).
BANK_FIELDS = [
    Field("age", 0, "integer"), Field("job", 1), Field("marital", 2), Field("education", 3),
    Field("in_default", 4), Field("balance", 5, "integer"), Field("housing", 6), Field("loan", 7),
    Field("contact", 8), Field("day", 9, "integer"), Field("month", 10), Field("duration", 11, "integer"),
    Field("campaign", 12, "integer"), Field("pdays", 13, "integer"), Field("previous", 14, "integer"),
    Field("poutcome", 15), Field("y", 16, "choice", ("yes", "no")),
]

# The 64-slot one-hot layout; slots 57-63 are never set.
BANK_LAYOUT = Layout(
    width=64,
    numeric={"age": 0, "balance": 28, "day": 37, "duration": 50, "campaign": 51, "pdays": 52, "previous": 53},
    categorical={
        "job": levels(1, ["admin.", "blue-collar", "entrepreneur", "housemaid", "management", "retired",
                          "self-employed", "services", "student", "technician", "unemployed", "unknown"]),
        "marital": levels(13, ["divorced", "married", "single", "unknown"]),
        "education": levels(17, ["basic.4y", "basic.6y", "basic.9y", "high.school", "illiterate",
                                 "professional.course", "university.degree", "unknown"]),
        "in_default": levels(25, ["no", "yes", "unknown"]),
        "housing": levels(29, ["no", "yes", "unknown"]),
        "loan": levels(32, ["no", "yes", "unknown"]),
        "contact": levels(35, ["cellular", "telephone"]),
        "month": levels(38, ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]),
        "poutcome": levels(54, ["failure", "nonexistent", "success"]),
    },
)

SPLIT_SEED = "42"
HEADER_BYTES = 4 << 20


def parse_bank_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(typed, quarantine, headers)``: header lines are the first line of each file, dropped everywhere."""
    header_texts = lines.where(F.col("line_no") == 1).select("line").distinct()
    size = header_texts.agg(F.sum(F.octet_length("line") + 64)).first()[0] or 0
    if size <= HEADER_BYTES:
        header_texts = F.broadcast(header_texts)  # else every line would be shuffled by its text
    headers = lines.join(header_texts, "line", "left_semi")
    body = lines.join(header_texts, "line", "left_anti")
    typed, bad = parse_lines(body, "line", ["line_id", "file_name"], ";", BANK_FIELDS, n_fields=17, strip_quotes=True)
    typed = typed.withColumn("label", F.when(F.col("y") == "no", F.lit(1.0)).otherwise(F.lit(0.0)))
    return typed, bad, headers.select("line_id", "file_name", "line_no")


def _typed(spark: SparkSession, base: str) -> DataFrame:
    typed, _, _ = parse_bank_lines(read_table(spark, base, "bank_lines"))
    return typed


def bank_lines_parse(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes typed calls (label 1.0 for ``no``), quarantined lines and dropped headers under ``out``."""
    out = out or scratch_path(spark, "bank-parse")
    typed, bad, headers = parse_bank_lines(read_table(spark, base, "bank_lines"))
    headers.write.parquet(f"{out}/headers")
    bad.write.parquet(f"{out}/quarantine")
    typed.write.parquet(f"{out}/typed")
    return spark.read.parquet(f"{out}/typed")


def bank_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Long-form 64-slot encoding: one row per valid line and non-zero slot."""
    return one_hot_long(_typed(spark, base), BANK_LAYOUT, ["line_id", "label"])


def bank_examples(spark: SparkSession, base: str) -> DataFrame:
    """Distinct examples with a keyed train/test split: ``example_id, label, features, lines, part``."""
    typed = _typed(spark, base).withColumn("features", dense_features(BANK_LAYOUT))
    ex = distinct_examples(typed, "line_id", "label", "features").withColumnRenamed("line_id", "example_id")
    return ex.withColumn("part", keyed_part("example_id", SPLIT_SEED, [0.8, 0.2], ["train", "test"]))


def duration_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every valid call scored by duration, label 1 when the customer subscribed."""
    typed = _typed(spark, base)
    return typed.select(F.col("duration").alias("score"), F.when(F.col("y") == "yes", 1).otherwise(0).alias("label"))


def duration_threshold_metrics(spark: SparkSession, base: str) -> DataFrame:
    return curves.threshold_metrics(duration_scores(spark, base))


def duration_f_measure(spark: SparkSession, base: str) -> DataFrame:
    return curves.f_measure(duration_scores(spark, base))


def duration_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    return curves.roc_curve(duration_scores(spark, base))


def duration_pr_curve(spark: SparkSession, base: str) -> DataFrame:
    return curves.pr_curve(duration_scores(spark, base))


def duration_area_under_roc(spark: SparkSession, base: str) -> DataFrame:
    return curves.area_under_roc(duration_scores(spark, base))


def duration_area_under_pr(spark: SparkSession, base: str) -> DataFrame:
    return curves.area_under_pr(duration_scores(spark, base))


def call_flags(calls: DataFrame) -> dict[str, Column]:
    """Yes-or-no properties of a call by name: every category level, and every number below or from each of its deciles."""
    numbers = list(BANK_LAYOUT.numeric)
    deciles = calls.agg(*[F.percentile_approx(c, [d / 10 for d in range(1, 10)]).alias(c) for c in numbers]).first()
    flags = {f"{c} = {level}": F.col(c) == level for c, known in BANK_LAYOUT.categorical.items() for level in known}
    for c in numbers:
        for cut in sorted(set(deciles[c] or [])):
            flags |= {f"{c} < {cut:g}": F.col(c) < cut, f"{c} >= {cut:g}": F.col(c) >= cut}
    return flags


def bank_rule_search(spark: SparkSession, base: str, seed: int = 0, generations: int = 40, out: str | None = None) -> DataFrame:
    """The "any of these" rule that best tells who subscribes, searched over more than 100 properties of a call.

    One row per generation: the mean and best F1 score in it, the best so far, and that rule in words.  All
    individuals are written under ``out``.
    """
    out = out or scratch_path(spark, "bank-rules")
    calls = _typed(spark, base)
    flags = call_flags(calls)
    bits = genetic.pack_flags([F.coalesce(flag, F.lit(False)).cast("int") for flag in flags.values()])
    patterns = genetic.pattern_counts(calls, bits, F.when(F.col("y") == "yes", 1).otherwise(0))
    found = genetic.genetic_select(patterns, len(flags), generations=generations, p_cross=0.9, p_mut=1 / len(flags), seed=seed, density=2 / len(flags), pressure=10)
    found.populations.write.parquet(f"{out}/populations")
    names = F.array(*[F.lit(name) for name in flags])
    rule = F.transform("best_mask", lambda k: F.element_at(names, k + 1))
    history = genetic.search_history(spark.read.parquet(f"{out}/populations"))
    return history.select("generation", "mean_fitness", "max_fitness", "best_fitness", rule.alias("best_rule"))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
BANK_PARSE_CTES = r"""
hdr AS (SELECT DISTINCT line FROM bank_lines WHERE line_no = 1),
body AS (SELECT * FROM bank_lines b WHERE NOT EXISTS (SELECT 1 FROM hdr h WHERE h.line = b.line)),
f AS (SELECT line_id, file_name, line, list_transform(string_split(line, ';'), lambda x: trim(replace(x, '"', ''))) AS v FROM body),
ok AS (
  SELECT * FROM f WHERE trim(line) <> '' AND len(v) = 17
    AND regexp_full_match(v[1], '[+-]?[0-9]+') AND regexp_full_match(v[6], '[+-]?[0-9]+')
    AND regexp_full_match(v[10], '[+-]?[0-9]+') AND regexp_full_match(v[12], '[+-]?[0-9]+')
    AND regexp_full_match(v[13], '[+-]?[0-9]+') AND regexp_full_match(v[14], '[+-]?[0-9]+')
    AND regexp_full_match(v[15], '[+-]?[0-9]+') AND v[17] IN ('yes', 'no')),
parsed AS (
  SELECT line_id, file_name, CAST(v[1] AS DOUBLE) AS age, v[2] AS job, v[3] AS marital, v[4] AS education,
         v[5] AS in_default, CAST(v[6] AS DOUBLE) AS balance, v[7] AS housing, v[8] AS loan, v[9] AS contact,
         CAST(v[10] AS DOUBLE) AS day, v[11] AS month, CAST(v[12] AS DOUBLE) AS duration,
         CAST(v[13] AS DOUBLE) AS campaign, CAST(v[14] AS DOUBLE) AS pdays, CAST(v[15] AS DOUBLE) AS previous,
         v[16] AS poutcome, v[17] AS y, CASE WHEN v[17] = 'no' THEN 1.0 ELSE 0.0 END AS label
  FROM ok),
sc AS (SELECT duration AS score, CASE WHEN y = 'yes' THEN 1 ELSE 0 END AS label FROM parsed),
tot AS (SELECT sum(label) AS P, count(*) - sum(label) AS N FROM sc),
per AS (SELECT score AS threshold, sum(label) AS pos, count(*) - sum(label) AS neg FROM sc GROUP BY score),
cum AS (
  SELECT threshold, pos, neg,
         CAST(sum(pos) OVER (ORDER BY threshold DESC) AS BIGINT) AS tp,
         CAST(sum(neg) OVER (ORDER BY threshold DESC) AS BIGINT) AS fp,
         row_number() OVER (ORDER BY threshold DESC) AS position
  FROM per),
m AS (
  SELECT threshold, tp, fp, pos, neg, position, tp::DOUBLE / (tp + fp) AS precision,
         CASE WHEN (SELECT P FROM tot) = 0 THEN NULL ELSE tp::DOUBLE / (SELECT P FROM tot) END AS recall,
         CASE WHEN (SELECT N FROM tot) = 0 THEN NULL ELSE fp::DOUBLE / (SELECT N FROM tot) END AS fpr
  FROM cum)
"""

BANK_LINES_PARSE_SQL = f"WITH {BANK_PARSE_CTES} SELECT * FROM parsed"
DURATION_THRESHOLD_METRICS_SQL = f"WITH {BANK_PARSE_CTES} SELECT threshold, tp, fp, precision, recall FROM m"
DURATION_F_MEASURE_SQL = f"""WITH {BANK_PARSE_CTES}
SELECT threshold,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CASE WHEN 0.25 * precision + recall = 0 THEN 0.0 ELSE 1.25 * precision * recall / (0.25 * precision + recall) END AS f05
FROM m"""
DURATION_ROC_CURVE_SQL = f"""WITH {BANK_PARSE_CTES}
SELECT CAST(0 AS BIGINT) AS point, 0.0 AS fpr, 0.0 AS tpr
UNION ALL SELECT CAST(position AS BIGINT), fpr, recall FROM m
UNION ALL SELECT CAST((SELECT count(*) FROM m) + 1 AS BIGINT), 1.0, 1.0"""
DURATION_PR_CURVE_SQL = f"""WITH {BANK_PARSE_CTES}
SELECT CAST(0 AS BIGINT) AS point, 0.0 AS recall, precision FROM m WHERE position = 1
UNION ALL SELECT CAST(position AS BIGINT), recall, precision FROM m"""
DURATION_AREA_UNDER_ROC_SQL = f"""WITH {BANK_PARSE_CTES},
pts AS (SELECT 0 AS k, 0.0 AS x, 0.0 AS y UNION ALL SELECT position, fpr, recall FROM m),
seg AS (SELECT x, y, lag(x) OVER (ORDER BY k) AS px, lag(y) OVER (ORDER BY k) AS py FROM pts)
SELECT sum((x - px) * (y + py) / 2) AS area FROM seg WHERE px IS NOT NULL"""
DURATION_AREA_UNDER_PR_SQL = f"""WITH {BANK_PARSE_CTES},
pts AS (SELECT 0 AS k, 0.0 AS x, precision AS y FROM m WHERE position = 1 UNION ALL SELECT position, recall, precision FROM m),
seg AS (SELECT x, y, lag(x) OVER (ORDER BY k) AS px, lag(y) OVER (ORDER BY k) AS py FROM pts)
SELECT sum((x - px) * (y + py) / 2) AS area FROM seg WHERE px IS NOT NULL"""


def _one_hot_sql() -> str:
    parts = []
    for name, slot in BANK_LAYOUT.numeric.items():
        parts.append(f"SELECT line_id, label, {slot} AS slot, {name} AS value FROM parsed WHERE {name} <> 0")
    for name, lv in BANK_LAYOUT.categorical.items():
        cases = " ".join(f"WHEN '{level}' THEN {slot}" for level, slot in lv.items())
        parts.append(
            f"SELECT line_id, label, CASE {name} {cases} END AS slot, 1.0 AS value FROM parsed "
            f"WHERE {name} IN ({', '.join(repr(level) for level in lv)})"
        )
    return f"WITH {BANK_PARSE_CTES} SELECT line_id, label, CAST(slot AS INT) AS slot, CAST(value AS DOUBLE) AS value FROM (" + " UNION ALL ".join(parts) + ")"


BANK_ONE_HOT_SQL = _one_hot_sql()


# Classifiers on the encoded calls.


def _examples(spark: SparkSession, base: str) -> DataFrame:
    return bank_examples(spark, base).persist()


def _scored(spark: SparkSession, base: str, algorithm: str) -> tuple[DataFrame, DataFrame]:
    ex = _examples(spark, base)
    model = classify.fit(algorithm, ex.where(F.col("part") == "train"))
    scored = classify.score(model, ex.where(F.col("part") == "test"), ["example_id", "label"])
    return ex, scored


def _probability_rows(spark: SparkSession, base: str, algorithm: str, out: str | None) -> DataFrame:
    out = out or scratch_path(spark, f"bank-{algorithm}")
    ex, scored = _scored(spark, base, algorithm)
    rows = scored.select("example_id", "label", F.col("score").alias("probability"), "prediction")
    rows.write.parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    curves.error_rate(written).write.parquet(f"{out}/error_rate")
    ex.unpersist()
    return written


def bank_logistic_elastic_net(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Elastic-net logistic regression (reg 0.3, mix 0.8, 10 iterations); test probabilities."""
    return _probability_rows(spark, base, "logistic", out)


def bank_logistic_summary(spark: SparkSession, base: str) -> DataFrame:
    """Coefficient of every slot, intercept, iterations and objective history of the logistic model."""
    ex = _examples(spark, base)
    model = classify.fit("logistic", ex.where(F.col("part") == "train"))
    rows = classify.model_summary(model, [None] * BANK_LAYOUT.width)
    ex.unpersist()
    return spark.createDataFrame(rows, classify.SUMMARY_SCHEMA).drop("name")


def bank_decision_tree(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One gini tree of depth 5; test probabilities and error rate."""
    return _probability_rows(spark, base, "tree", out)


def bank_random_forest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Three gini trees of depth 4 on bootstrap rows; test probabilities and error rate."""
    return _probability_rows(spark, base, "forest", out)


def bank_boosted_trees(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Ten boosting rounds of depth-5 trees, logistic loss; test probabilities and error rate."""
    return _probability_rows(spark, base, "gbt", out)


def bank_classifier_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Test error rate and area under ROC of the five classifiers on one shared split."""
    ex = _examples(spark, base)
    train, test = ex.where(F.col("part") == "train"), ex.where(F.col("part") == "test")
    rows = []
    for algorithm in classify.ALGORITHMS:
        model = classify.fit(algorithm, train)
        scored = classify.score(model, test, ["example_id", "label"]).persist()
        stats = scored.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("e")).first()
        auc = curves.area_under_roc(scored, "score", "label").first()["area"]
        rows.append((algorithm, int(stats["n"]), stats["e"], auc))
        scored.unpersist()
    ex.unpersist()
    return spark.createDataFrame(rows, "algorithm string, test_rows bigint, error_rate double, area_under_roc double")


def term_deposit_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Linear SVM end to end: quarantine, train, save and reload, test margins, AUC and error rate."""
    out = out or scratch_path(spark, "term-deposit")
    lines = read_table(spark, base, "bank_lines")
    _, bad, _ = parse_bank_lines(lines)
    bad.write.parquet(f"{out}/quarantine")
    ex = _examples(spark, base)
    model = classify.fit("svm", ex.where(F.col("part") == "train"))
    path = classify.save_model(model, f"{out}/model/svm")
    reloaded = classify.load_model("svm", path)
    scored = classify.score(reloaded, ex.where(F.col("part") == "test"), ["example_id", "label"])
    scored.select("example_id", "label", "score").write.parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    auc = curves.area_under_roc(written, "score", "label").select(F.lit("area_under_roc").alias("metric"), F.col("area").alias("value"))
    err = written.agg(F.avg((F.when(F.col("score") > 0, 1.0).otherwise(0.0) != F.col("label")).cast("double")).alias("value"))
    auc.unionByName(err.select(F.lit("error_rate").alias("metric"), "value")).write.parquet(f"{out}/metrics")
    ex.unpersist()
    return written


def train_and_save_models(spark: SparkSession, base: str, root: str, algorithms=("svm", "gbt", "forest", "tree")) -> dict[str, str]:
    """Trains each model on the training examples and saves it to its own path under ``root``."""
    parsed = _examples(spark, base)
    parsed.write.parquet(f"{root}/examples")
    parsed.unpersist()
    ex = spark.read.parquet(f"{root}/examples").persist()
    train = ex.where(F.col("part") == "train")
    paths = {}
    for algorithm in algorithms:
        model = classify.fit(algorithm, train)
        paths[algorithm] = classify.save_model(model, classify.model_path(root, algorithm))
        classify.score(model, ex, ["example_id", "label"]).select(
            F.lit(algorithm).alias("model"), "example_id", "label", F.col("score").alias("score_saved")
        ).write.parquet(f"{root}/scores/{algorithm}")
    ex.unpersist()
    return paths


def rescore_saved_models(spark: SparkSession, root: str, paths: dict[str, str]) -> DataFrame:
    """A later job: reload each saved model and score every example next to the saved scores."""
    ex = spark.read.parquet(f"{root}/examples")
    out = None
    for algorithm, path in paths.items():
        model = classify.load_model(algorithm, path)
        fresh = classify.score(model, ex, ["example_id"]).select("example_id", F.col("score").alias("score_reloaded"))
        saved = spark.read.parquet(f"{root}/scores/{algorithm}")
        part = saved.join(fresh, "example_id").select("model", "example_id", "label", "score_saved", "score_reloaded")
        out = part if out is None else out.unionByName(part)
    return out


def model_persist_rescore(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Save four trained models, reload them and compare the scores of every example."""
    root = out or scratch_path(spark, "bank-models")
    paths = train_and_save_models(spark, base, root)
    return rescore_saved_models(spark, root, paths)
