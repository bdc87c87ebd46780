"""Credit approval: parse raw application lines, encode 47 slots, tune, score.

Applications arrive as comma-separated lines with 15 fields and a ``+``/``-``
decision.  The job parses them (quarantining malformed lines), one-hot
encodes the fixed 47-slot layout, merges examples equal in label and every
slot, splits them by a keyed hash, tunes an L2 logistic regression trained by
gradient descent on validation log loss, and scores the test examples.
Label 1.0 is a rejection (``-``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.keyed import keyed_part
from tablelearn.operators import curves, genetic
from tablelearn.operators.features import Layout, dense_features, distinct_examples, levels, one_hot_long
from tablelearn.operators.logistic_gd import GDModel, fit_logistic_gd, linear_margin, weights_table
from tablelearn.functions.scoring import logistic_score
from tablelearn.session import scratch_path
from tablelearn.sources.delimited import Field, parse_lines
from tablelearn.tables import read_table

# Field layout of one application line: position, name and kind.
CREDIT_FIELDS = [
    Field("a0", 0), Field("age", 1, "decimal"), Field("debt", 2, "decimal"), Field("a3", 3), Field("a4", 4),
    Field("a5", 5), Field("a6", 6), Field("years_employed", 7, "decimal"), Field("a8", 8), Field("a9", 9),
    Field("credit_score", 10, "decimal"), Field("a11", 11), Field("a12", 12), Field("zip_code", 13, "decimal"),
    Field("income", 14, "decimal"), Field("decision", 15, "choice", ("+", "-")),
]

# The 47-slot one-hot layout: numeric fields own one slot, categorical
# fields one slot per known level, in this order.
CREDIT_LAYOUT = Layout(
    width=47,
    numeric={"age": 2, "debt": 3, "years_employed": 34, "credit_score": 39, "zip_code": 45, "income": 46},
    categorical={
        "a0": levels(0, ["b", "a"]),
        "a3": levels(4, ["u", "y", "l", "t"]),
        "a4": levels(8, ["g", "p", "gg"]),
        "a5": levels(11, ["c", "d", "cc", "i", "j", "k", "m", "r", "q", "w", "x", "e", "aa", "ff"]),
        "a6": levels(25, ["v", "h", "bb", "j", "n", "z", "dd", "ff", "o"]),
        "a8": levels(35, ["t", "f"]),
        "a9": levels(37, ["t", "f"]),
        "a11": levels(40, ["t", "f"]),
        "a12": levels(42, ["g", "p", "s"]),
    },
)

SPLIT_SEED = "42"
GRID = [(1.0, 1e-6), (1.0, 1e-3), (10.0, 1e-6), (10.0, 1e-3)]
ITERATIONS = 50


def parse_credit_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed applications (label 1.0 for ``-``) and quarantined lines."""
    typed, bad = parse_lines(lines, "line", ["line_id"], ",", CREDIT_FIELDS, n_fields=16)
    typed = typed.withColumn("label", F.when(F.col("decision") == "-", F.lit(1.0)).otherwise(F.lit(0.0))).drop("decision")
    return typed, bad


def _typed(spark: SparkSession, base: str) -> DataFrame:
    typed, _ = parse_credit_lines(read_table(spark, base, "credit_lines"))
    return typed


def credit_lines_parse(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the typed applications and the quarantined lines under ``out``; returns the typed table."""
    out = out or scratch_path(spark, "credit-parse")
    typed, bad = parse_credit_lines(read_table(spark, base, "credit_lines"))
    bad.write.parquet(f"{out}/quarantine")
    typed.write.parquet(f"{out}/typed")
    return spark.read.parquet(f"{out}/typed")


def credit_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Long-form encoding: one row per valid line and non-zero slot."""
    typed = _typed(spark, base)
    return one_hot_long(typed, CREDIT_LAYOUT, ["line_id", "label"])


def credit_examples(spark: SparkSession, base: str) -> DataFrame:
    """Distinct encoded examples: ``example_id, label, features array<double>, lines``."""
    typed = _typed(spark, base).withColumn("features", dense_features(CREDIT_LAYOUT))
    ex = distinct_examples(typed, "line_id", "label", "features")
    return ex.withColumnRenamed("line_id", "example_id")


def credit_distinct_examples(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct example: smallest line id, label and number of lines merged."""
    return credit_examples(spark, base).select("example_id", "label", "lines")


def credit_keyed_split(spark: SparkSession, base: str) -> DataFrame:
    """Every credit line assigned to train, validation or test by its keyed hash."""
    lines = read_table(spark, base, "credit_lines")
    return lines.select("line_id", keyed_part("line_id", SPLIT_SEED, [0.8, 0.1, 0.1], ["train", "validation", "test"]).alias("part"))


def credit_baseline_log_loss(spark: SparkSession, base: str) -> DataFrame:
    """Log loss of always predicting the mean rejection rate."""
    return curves.baseline_log_loss(_typed(spark, base), "label")


def split_examples(examples: DataFrame) -> DataFrame:
    return examples.withColumn(
        "part", keyed_part("example_id", SPLIT_SEED, [0.8, 0.1, 0.1], ["train", "validation", "test"])
    )


def credit_logistic_gd(spark: SparkSession, base: str, step: float = 10.0, reg: float = 1e-6) -> DataFrame:
    """Weights (slot 0..46) and intercept (slot -1) of the gradient-descent model."""
    ex = split_examples(credit_examples(spark, base))
    train = ex.where(F.col("part") == "train")
    (model,) = fit_logistic_gd(train, CREDIT_LAYOUT.width, [(step, reg)], iterations=ITERATIONS)
    return weights_table(spark, model)


def model_probability(model: GDModel) -> Column:
    """The chance of a rejection by the model, from the ``features`` column."""
    return logistic_score(linear_margin(F.col("features"), model.weights, model.intercept))


def _holdout(spark: SparkSession, base: str):
    ex = split_examples(credit_examples(spark, base)).persist()
    train = ex.where(F.col("part") == "train")
    models = fit_logistic_gd(train, CREDIT_LAYOUT.width, GRID, iterations=ITERATIONS)
    valid = ex.where(F.col("part") == "validation")
    losses = valid.agg(
        *[F.avg(curves.log_loss_term(model_probability(m), F.col("label"))).alias(f"l{i}") for i, m in enumerate(models)]
    ).first()
    scores = [losses[f"l{i}"] for i in range(len(models))]
    best = None
    for i, s in enumerate(scores):
        if s is not None and (best is None or s < scores[best]):
            best = i
    test = ex.where(F.col("part") == "test")
    test_loss = None
    if best is not None:
        test_loss = test.agg(F.avg(curves.log_loss_term(model_probability(models[best]), F.col("label"))).alias("l")).first()["l"]
    rows = [
        (m.step, m.reg, scores[i], i == best, test_loss if i == best else None) for i, m in enumerate(models)
    ]
    table = spark.createDataFrame(
        rows, "step double, reg double, validation_log_loss double, best boolean, test_log_loss double"
    )
    return ex, models, best, table


def credit_holdout_search(spark: SparkSession, base: str) -> DataFrame:
    """Validation log loss per grid point, the best marked, and its test log loss."""
    _, _, _, table = _holdout(spark, base)
    return table


def save_winning_model(spark: SparkSession, base: str, path: str) -> None:
    """Writes the weights of the model with the least validation log loss to ``path``."""
    ex, models, best, _ = _holdout(spark, base)
    ex.unpersist()
    weights_table(spark, models[best if best is not None else 0]).write.parquet(path)


def credit_approval_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """End to end; writes quarantine, grid losses, test metrics and predictions under ``out``."""
    out = out or scratch_path(spark, "credit-approval")
    lines = read_table(spark, base, "credit_lines")
    _, bad = parse_credit_lines(lines)
    bad.write.parquet(f"{out}/quarantine")
    ex, models, best, table = _holdout(spark, base)
    table.write.parquet(f"{out}/grid")
    model = models[best if best is not None else 0]
    test = ex.where(F.col("part") == "test")
    prob = model_probability(model)
    pred = test.select(
        "example_id", "label", prob.alias("probability"),
        F.when(prob > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )
    pred.write.parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    metrics = (
        curves.log_loss(written, "probability").withColumn("metric", F.lit("test_log_loss"))
        .select("metric", F.col("log_loss").alias("value"))
        .unionByName(curves.area_under_roc(written, "probability").select(F.lit("area_under_roc").alias("metric"), F.col("area").alias("value")))
        .unionByName(curves.area_under_pr(written, "probability").select(F.lit("area_under_pr").alias("metric"), F.col("area").alias("value")))
    )
    metrics.write.parquet(f"{out}/metrics")
    ex.unpersist()
    return written


def credit_score_curves(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every threshold of the winning credit model on training and test examples, side by side; areas are written under ``out``."""
    out = out or scratch_path(spark, "credit-curves")
    ex, models, best, _ = _holdout(spark, base)
    probability = model_probability(models[best if best is not None else 0])
    ex.where(F.col("part") != "validation").select("part", "label", probability.alias("probability")).write.parquet(f"{out}/scores")
    ex.unpersist()
    tables, areas = [], []
    for part in ("train", "test"):
        scored = spark.read.parquet(f"{out}/scores").where(F.col("part") == part)
        tables.append(curves.score_curves(scored, "probability").select(F.lit(part).alias("part"), "*"))
        for name, area in (("area_under_roc", curves.area_under_roc), ("area_under_pr", curves.area_under_pr)):
            areas.append((part, name, area(scored, "probability").first()["area"]))
    spark.createDataFrame(areas, "part string, metric string, value double").write.parquet(f"{out}/areas")
    return tables[0].unionByName(tables[1])


def credit_genetic_feature_search(
    spark: SparkSession, base: str, seed: int = 0, generations: int = 100, population: int = 100, out: str | None = None
) -> DataFrame:
    """Genetic search over the category slots for the any-set rule that best predicts rejection.

    Writes the full per-generation history (with crossover and mutation
    counts) and every population under ``out``; returns the summary per
    generation with the best mask so far as slot numbers.
    """
    out = out or scratch_path(spark, "credit-genetic")
    slots = CREDIT_LAYOUT.category_slots
    ex = credit_examples(spark, base)
    patterns = genetic.pattern_counts(ex, genetic.pack_flags([F.col("features")[s] for s in slots]), F.col("label"))
    result = genetic.genetic_select(patterns, len(slots), population=population, generations=generations, seed=seed)
    result.populations.write.parquet(f"{out}/populations")
    history = spark.read.parquet(f"{out}/populations")
    full = genetic.search_history(history)
    full.write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history").select(
        F.col("generation").cast("int"), "min_fitness", "max_fitness", "mean_fitness", "best_fitness", _slot_numbers("best_mask").alias("best_mask")
    )


def _slot_numbers(mask: str) -> Column:
    """Bit positions of a mask as sorted slot numbers of the credit layout."""
    lookup = F.array(*[F.lit(s) for s in CREDIT_LAYOUT.category_slots])
    return F.array_sort(F.transform(mask, lambda k: F.element_at(lookup, k + 1)))


def credit_genetic_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """How the genetic search went: crossovers and mutations per generation and so far, fitness sum, best individual so far."""
    out = out or scratch_path(spark, "credit-genetic")
    credit_genetic_feature_search(spark, base, out=out)
    return spark.read.parquet(f"{out}/history").select(
        F.col("generation").cast("int"), "crossovers", "mutations", "total_crossovers", "total_mutations",
        F.col("sum_fitness").alias("fitness_sum"), "best_fitness", F.col("best_generation").cast("int"), _slot_numbers("best_mask").alias("best_mask"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
CREDIT_PARSE_CTES = r"""
f AS (SELECT line_id, line, list_transform(string_split(line, ','), lambda x: trim(x)) AS v FROM credit_lines),
ok AS (
  SELECT * FROM f WHERE trim(line) <> '' AND len(v) = 16
    AND regexp_full_match(v[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(v[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(v[8], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(v[11], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(v[14], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(v[15], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND v[16] IN ('+', '-')),
parsed AS (
  SELECT line_id, v[1] AS a0, CAST(v[2] AS DOUBLE) AS age, CAST(v[3] AS DOUBLE) AS debt, v[4] AS a3, v[5] AS a4,
         v[6] AS a5, v[7] AS a6, CAST(v[8] AS DOUBLE) AS years_employed, v[9] AS a8, v[10] AS a9,
         CAST(v[11] AS DOUBLE) AS credit_score, v[12] AS a11, v[13] AS a12, CAST(v[14] AS DOUBLE) AS zip_code,
         CAST(v[15] AS DOUBLE) AS income, CASE WHEN v[16] = '-' THEN 1.0 ELSE 0.0 END AS label
  FROM ok)
"""

CREDIT_LINES_PARSE_SQL = f"WITH {CREDIT_PARSE_CTES} SELECT * FROM parsed"
CREDIT_KEYED_SPLIT_SQL = """
SELECT line_id, CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS part
FROM (SELECT line_id, ('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS u FROM credit_lines)"""
CREDIT_BASELINE_LOG_LOSS_SQL = f"""WITH {CREDIT_PARSE_CTES},
s AS (SELECT count(*) AS n, avg(label) AS p, sum(label) AS pos FROM parsed),
x AS (SELECT n, p, pos, least(CASE WHEN p < 1 THEN p + 1e-11 ELSE p - 1e-11 END, 1 - 1e-11) AS x FROM s)
SELECT CAST(n AS BIGINT) AS rows, p AS mean_label, (pos * -ln(x) + (n - pos) * -ln(1 - x)) / n AS log_loss FROM x"""


def _one_hot_sql() -> str:
    parts = []
    for name, slot in CREDIT_LAYOUT.numeric.items():
        parts.append(f"SELECT line_id, label, {slot} AS slot, {name} AS value FROM parsed WHERE {name} <> 0")
    for name, lv in CREDIT_LAYOUT.categorical.items():
        cases = " ".join(f"WHEN '{level}' THEN {slot}" for level, slot in lv.items())
        parts.append(
            f"SELECT line_id, label, CASE {name} {cases} END AS slot, 1.0 AS value FROM parsed "
            f"WHERE {name} IN ({', '.join(repr(level) for level in lv)})"
        )
    return f"WITH {CREDIT_PARSE_CTES} SELECT line_id, label, CAST(slot AS INT) AS slot, CAST(value AS DOUBLE) AS value FROM (" + " UNION ALL ".join(parts) + ")"


CREDIT_ONE_HOT_SQL = _one_hot_sql()
CREDIT_DISTINCT_EXAMPLES_SQL = f"""WITH oh AS ({CREDIT_ONE_HOT_SQL}),
{CREDIT_PARSE_CTES.strip()},
sig AS (
  SELECT p.line_id, p.label, coalesce((SELECT list(o.slot || '=' || o.value ORDER BY o.slot) FROM oh o WHERE o.line_id = p.line_id), []) AS s
  FROM parsed p)
SELECT min(line_id) AS example_id, label, CAST(count(*) AS BIGINT) AS lines FROM sig GROUP BY label, s"""
