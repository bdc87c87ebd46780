"""Applying an operator's choice of rows to the documents themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = 1 << 24


def text_key(text: str = "text") -> Column:
    """A 64-bit key that, beside the doc_id, tells rows with the same id but other texts apart."""
    return F.xxhash64(text)


def with_possible(frame: DataFrame, keys: DataFrame) -> DataFrame:
    """Adds ``possible``: false only where the row's text_key is surely not in ``keys``.

    A bitmap of fixed size, 2 MB, holds one bit for each key's place in it.  It spares
    most texts a shuffle before an exact join, whose result it cannot change.
    """
    place = F.pmod(F.col("text_key"), F.lit(PLACES))
    word, bit = F.floor(place / 64).alias("word"), (place % 64).cast("int")
    words = keys.select(word, F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    found = frame.withColumn("word", word).join(F.broadcast(words), "word", "left")
    is_set = F.call_function("shiftright", F.col("bits"), bit).bitwiseAND(F.lit(1)) == 1
    return found.withColumn("possible", F.coalesce(is_set, F.lit(False))).drop("word", "bits")


def keep_documents(documents: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents with kept = true in ``judged`` (doc_id, text_key, kept; one row or more for each), with all their columns.

    Of rows with the same doc_id and text, all but one of which are to go, one is
    kept.  A null doc_id matches a null one.
    """
    keyed = documents.select(F.struct(*documents.columns).alias("row"), F.col("doc_id").alias("own_id"), text_key().alias("text_key"))
    parted = with_possible(keyed, judged.where("not kept"))
    wanted = judged.where("kept").select("doc_id", F.col("text_key").alias("kept_key")).distinct()
    match = [F.col("text_key") == F.col("kept_key"), F.col("own_id").eqNullSafe(F.col("doc_id"))]
    doubtful = parted.where("possible").join(wanted, match, "left_semi").dropDuplicates(["own_id", "text_key"])
    return parted.where("not possible").union(doubtful).select("row.*")
