"""A training corpus from raw documents, in five stages.

Texts without a recognisable language go, then exact and near duplicates; sources
are mixed to target weights, and what is left becomes token ids.  Each stage reads
what the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.keyed import keyed_uniform
from tablelearn.llm import exact_copies, language, mixing, near_copies, pieces
from tablelearn.llm.selection import keep_documents, text_key
from tablelearn.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told (no letters, or odds below one half) and fills in missing labels."""
    model = language.train_languages(docs)
    if not model[0]:
        return docs  # without any label there is nothing to judge by
    others = F.struct(*[c for c in docs.columns if c != "text"])  # held apart, so no column clashes with the answer's
    told = language.predict_languages(docs.select(others.alias("others"), "text"), model).where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5))
    filled = {"text": F.col("text"), "lang": F.coalesce("others.lang", "lang_pred").alias("lang")}
    return told.select(*[filled.get(c, F.col("others")[c].alias(c)) for c in docs.columns])


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return keep_documents(docs, exact_copies.exact_groups(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return keep_documents(docs, near_copies.near_groups(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or drops documents so that sources reach their target weights.

    The mix takes words in blocks, documents are taken whole: one of which the mix
    takes the share x comes floor(x) times, and once more with the chance of the rest.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", "text", text_key().alias("mix_key"))
    mix = mixing.mix_sources(keyed, carry=["mix_key"]).where("taken > 0")
    draw = keyed_uniform(F.concat_ws("/", "doc_id", "mix_key"), "mix")
    copies = mix.select("doc_id", "mix_key", F.floor(F.col("taken") / F.col("size") + draw).cast("int").alias("copies"))
    copies = copies.where("copies > 0").dropDuplicates(["doc_id", "mix_key"])
    match = [keyed["mix_key"] == copies["mix_key"], keyed["doc_id"].eqNullSafe(copies["doc_id"])]
    repeated = keyed.join(copies, match).select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled SentencePiece ids of every document, with a check that they decode to the exact text."""
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    return pieces.encode_texts(docs, vocabulary)


STAGES = [
    ("language", known_language),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table, each written to shared storage before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
