"""Language identification: multinomial naive Bayes over hashed character n-grams.

Every UTF-8 text is read as overlapping runs of two and of four bytes, each
hashed to one of 32,768 features.  Training counts features by language; the
matrix of log-probabilities has a fixed size and goes to every task, where a
text's score is the sum of its features' rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.llm.arrow_text import flat_bytes, slices
from tablelearn.tables import read_table

FEATURES = 1 << 15
SAMPLE_PER_LANGUAGE = 5000
LETTER = r"\p{L}"
UNKNOWN = "und"
SLICE_BYTES = 1 << 20
LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two hashed features for each byte, of the two and of the four bytes that start there, and each text's first row.

    Three spaces after each text keep a run from reaching into the next text.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    data, starts = flat_bytes(pc.binary_join_element_wise(texts, pa.scalar("   ", pa.large_string()), pa.scalar("", pa.large_string())))
    own = np.ones(len(data), bool)
    own[(starts[1:, None] - np.arange(1, 4)).ravel()] = False
    lower = np.concatenate([LOWER[data], np.full(3, 32, np.uint32)])
    pairs = lower[:-1] | lower[1:] << np.uint32(8)
    fours = pairs[:-2] | pairs[2:] << np.uint32(16)
    kept = int(own.sum())
    out = np.empty((kept, 2), np.int32)
    for k, runs in enumerate((pairs[: len(data)][own] + np.uint32(0x51ED2701), fours[own])):
        runs = runs * np.uint32(0x9E3779B1)
        out[:, k] = ((runs ^ runs >> np.uint32(15)) * np.uint32(0x85EBCA77)) >> np.uint32(17)
    return out, starts - 3 * np.arange(len(starts))


def _count_features(batches: Iterator[pa.RecordBatch], langs: list[str]) -> Iterator[pa.RecordBatch]:
    """Feature counts by language over all batches of a task, in one dense array of fixed size."""
    number = {lang: i for i, lang in enumerate(langs)}
    counts = np.zeros((len(langs), FEATURES), np.int64)
    for batch in slices(batches, limit=SLICE_BYTES):
        features, starts = text_features(batch.column("text"))
        of_text = np.array([number[x] for x in batch.column("lang").to_pylist()], np.int64)
        of_byte = np.repeat(of_text, np.diff(starts))
        for lang in np.unique(of_text):
            counts[lang] += np.bincount(features[of_byte == lang].ravel(), minlength=FEATURES)
    lang, feature = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(lang.astype(np.int32)), pa.array(feature.astype(np.int32)), pa.array(counts[lang, feature])], names=["lang_no", "feature", "n"])


def train_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, seed: int = 5) -> tuple[list[str], np.ndarray]:
    """The languages, sorted, and the log-probability of each feature in each (features x languages).

    Learns from the columns text and lang.  About ``per_language`` texts of each
    language are used, drawn by a hash of the text (all, if there are fewer), and
    languages weigh alike.  Only the counts, of fixed size, reach the driver.
    """
    known = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    langs = sorted(sizes)
    if not langs:
        return [], np.zeros((FEATURES, 0), np.float32)
    share = F.create_map(*[F.lit(x) for lang in langs for x in (lang, min(1.0, per_language / sizes[lang]))])
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = known.where(draw < share[F.col("lang")])
    counted = sample.mapInArrow(lambda batches: _count_features(batches, langs), "lang_no int, feature int, n bigint")
    sums = counted.groupBy("lang_no", "feature").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((FEATURES, len(langs)), 0.5)
    counts[sums["feature"], sums["lang_no"]] += sums["n"]
    return langs, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _score(batches: Iterator[pa.RecordBatch], langs: list[str], weights: np.ndarray, kept: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=SLICE_BYTES):
        features, starts = text_features(batch.column("text"))
        totals = np.zeros((batch.num_rows, len(langs)))
        filled = np.flatnonzero(np.diff(starts))
        for k in range(len(langs) if len(filled) else 0):
            by_byte = weights[:, k][features].sum(axis=1, dtype=np.float64)
            totals[filled, k] = np.add.reduceat(by_byte, starts[filled])
        best = totals.argmax(axis=1)
        odds = np.exp(totals - totals.max(axis=1, keepdims=True))
        top = 1.0 / odds.sum(axis=1)
        letters = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
        names = np.where(letters, np.array(langs, dtype=object)[best], UNKNOWN)
        added = [pa.array(names, pa.string()), pa.array(np.where(letters, top, 0.0))]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added], names=[*kept, "lang_pred", "score"])


def predict_languages(documents: DataFrame, model: tuple[list[str], np.ndarray], keep: list[str] | None = None) -> DataFrame:
    """Adds lang_pred and score, the posterior probability of that language, to the columns ``keep`` (default: all).

    Columns of those names, or has_letter, are replaced.  The whole text is scored.  A text that is
    null or has no letter gets "und" and score 0, as does every text if there was
    nothing to learn from.  Equal scores go to the first language in order.
    """
    langs, weights = model
    kept = [c for c in (keep or documents.columns) if c not in ("lang_pred", "score", "has_letter")]
    if not langs:
        return documents.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    columns = list(dict.fromkeys([*kept, "text"]))
    flagged = documents.select(*columns, F.coalesce(F.col("text").rlike(LETTER), F.lit(False)).alias("has_letter"))
    schema = T.StructType([*(documents.schema[c] for c in kept), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return flagged.mapInArrow(lambda batches: _score(batches, langs, weights, kept), schema)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that training never sees: crc32 of the id as text, modulo 4, is 2."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred and score.

    Learns from the labelled documents that are not held out; labels, sources and
    ids play no part in a prediction.  Repeated rows are answered each.  See
    ``predict_languages`` for texts without letters.
    """
    model = train_languages(documents.where(~held_out(F.col("doc_id"))), per_language)
    rows = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return predict_languages(rows, model, keep=["doc_id", "held_out"])


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return identify_languages(read_table(spark, base, "documents"))
