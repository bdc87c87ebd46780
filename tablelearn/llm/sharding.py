"""Sharding a corpus by vector bin packing.

Each document has a size vector: bytes, words and rows.  Equal texts form a
group, and groups are gathered by hash into a bounded number of packets.
Packets go to shards one by one, largest first, each to the shard whose
residual capacity has the highest dot product with the packet's vector, so
the shards come out level in all three measures at once.  Only packet totals
reach the Spark driver; their number does not depend on the corpus.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.session import scratch_path
from tablelearn.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
PACKETS_PER_SHARD = 512


def pack_vectors(vectors: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every vector, by largest dot product with what is left of the shards.

    ``vectors`` has one row per packet, bytes first.  Each measure is scaled by
    its fair share per shard, so all count alike.  A shard that a packet would
    fill beyond its fair share of bytes is taken only if no other is left; then
    the shard with most room for bytes is used.  Ties go to the lower shard.
    """
    total = vectors.sum(axis=0)
    scaled = vectors / np.where(total > 0, total / shards, 1.0)
    left = np.ones((shards, vectors.shape[1]))
    out = np.zeros(len(vectors), dtype=np.int64)
    for i in np.lexsort((np.arange(len(vectors)), -scaled.max(axis=1))):
        room = left[:, 0] - scaled[i, 0]
        score = np.where(room >= 0, left @ scaled[i], room - 1e6)
        shard = int(np.argmax(score))
        out[i] = shard
        left[shard] -= scaled[i]
    return out


def assign_shards(documents: DataFrame, shards: int, packets_per_shard: int = PACKETS_PER_SHARD) -> DataFrame:
    """One row per document with its shard (0 to ``shards - 1``) and its slot there, counted from 0.

    Columns: doc_id, size (UTF-8 bytes of the text plus 8), text_crc32,
    shard, slot.  Shards have nearly equal sizes, word counts and row counts.
    Equal texts share a shard, unless together they exceed what one shard
    should hold; such a group is dealt out in pieces of at most half a shard.  A null text counts as empty, a null doc_id is kept, repeated rows
    each get a slot, and an empty table gives an empty result.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = scratch_path(spark, "shard-sizes")
    documents.select(
        F.col("doc_id"),
        (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"),
        F.xxhash64(text).alias("text_key"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("place"),
    ).write.parquet(measured)
    rows = spark.read.parquet(measured)

    totals = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.sum("rows").alias("rows")]
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("size"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows"))
    whole = groups.agg(*totals).first()
    fair = [max(1.0, (whole[name] or 0) / shards) for name in ("size", "words", "rows")]
    heavy = groups.where((F.col("size") > fair[0]) | (F.col("words") > fair[1]) | (F.col("rows") > fair[2])).where("rows > 1")
    pieces = {}
    for row in heavy.collect():  # fewer than 3 * shards groups can be this large
        pieces[row["text_key"]] = math.ceil(2 * max(row["size"] / fair[0], row["words"] / fair[1], row["rows"] / fair[2]))
    packets = shards * packets_per_shard
    packet = F.pmod(F.col("text_key"), F.lit(packets))
    if pieces:
        names = sorted(pieces)
        firsts = np.concatenate([[0], np.cumsum([pieces[k] for k in names])[:-1]]) + packets
        plan = spark.createDataFrame([(k, int(pieces[k]), int(f)) for k, f in zip(names, firsts)], "text_key bigint, pieces int, first bigint")
        rows = rows.join(F.broadcast(plan), "text_key", "left")
        spread = F.col("first") + F.pmod(F.xxhash64("place"), F.col("pieces"))
        rows = rows.withColumn("packet", F.coalesce(spread, packet)).drop("pieces", "first")
    else:
        rows = rows.withColumn("packet", packet)

    sums = rows.groupBy("packet").agg(F.sum("size").alias("size"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows")).orderBy("packet").toPandas()
    chosen = pack_vectors(sums[["size", "words", "rows"]].to_numpy(dtype=float).reshape(-1, 3), shards)
    places = spark.createDataFrame([(int(p), int(s)) for p, s in zip(sums["packet"], chosen)], "packet bigint, shard int")
    rows = rows.join(F.broadcast(places), "packet")

    # a slot is the rank among the shard's rows of one input partition, after all rows of earlier partitions
    counts = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("here"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("here").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("place")
    ranked = rows.withColumn("rank", F.row_number().over(within))
    return ranked.join(offsets, ["shard", "part"]).select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("rank") - 1).cast("bigint").alias("slot"))


def balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size, with slots; equal texts stay together where they can."""
    out = assign_shards(read_table(spark, base, "documents"), shards=24)
    return out.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
