"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size.  All distinct blocks are sorted and
numbered, so a block's integer name stands for its exact content.  Then
adjacent names are paired and the distinct pairs numbered the same way, again
and again, until every document has a single name.  Two documents with as many
blocks have the same name exactly when their texts are equal: no hash decides.
"""

from __future__ import annotations

import hashlib
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.llm.arrow_text import flat_bytes, slices
from tablelearn.llm.selection import text_key
from tablelearn.session import scratch_path
from tablelearn.tables import read_table

BLOCK_BYTES = 4096
RECENT_BLOCKS = 4096
LISTS = 1 << 16
CUT = "doc_id bigint, text_key bigint, row_key bigint, text_sha256 string, block_keys array<bigint>, new_keys array<bigint>, new_blocks array<binary>"


def _cut_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Blocks of the lower-cased texts; one that repeats soon is written once and pointed to by key.

    A task remembers the blocks it met last, so a very common block leaves a task
    about once and not with every document.
    """
    base = TaskContext.get().partitionId() << 40
    row_key = block_key = base
    recent: OrderedDict[bytes, int] = OrderedDict()
    for batch in slices(batches):
        texts = pc.ascii_lower(pc.fill_null(batch.column("text"), ""))
        data, starts = flat_bytes(texts)
        view = memoryview(np.ascontiguousarray(data))
        n = len(texts)
        keys, new_keys, new_blocks, digests = [], [], [], []
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            digests.append(hashlib.sha256(view[start:end]).hexdigest())
            own, fresh, blocks = [], [], []
            for at in range(start, max(end, start + 1), block_bytes):
                block = bytes(view[at : min(at + block_bytes, end)])
                key = recent.pop(block, None)
                if key is None:
                    key = block_key
                    block_key += 1
                    fresh.append(key)
                    blocks.append(block)
                    if len(recent) >= RECENT_BLOCKS:
                        recent.popitem(last=False)
                recent[block] = key
                own.append(key)
            keys.append(own)
            new_keys.append(fresh)
            new_blocks.append(blocks)
        rows = pa.array(np.arange(row_key, row_key + n, dtype=np.int64))
        row_key += n
        lists = pa.list_(pa.int64())
        columns = [batch.column("doc_id"), batch.column("text_key"), rows, pa.array(digests, pa.string()), pa.array(keys, lists), pa.array(new_keys, lists), pa.array(new_blocks, pa.list_(pa.binary()))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "row_key", "text_sha256", "block_keys", "new_keys", "new_blocks"])


def _numbered(distinct: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``name``: an integer for each distinct row, its rank in one of 65,536 sorted lists."""
    held = distinct.withColumn("list", F.pmod(F.xxhash64(*columns), F.lit(LISTS)))
    rank = F.dense_rank().over(Window.partitionBy("list").orderBy(*columns))
    return held.withColumn("name", F.col("list") * F.lit(1 << 46) + rank).drop("list")


def name_texts(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: doc_id, text_key, row_key, text_sha256, blocks and name.

    (blocks, name) are equal exactly for texts that are identical after
    lower-casing A-Z.  A null text counts as empty.  ``row_key`` tells rows with
    the same doc_id apart.
    """
    spark = documents.sparkSession
    cut = scratch_path(spark, "text-blocks")
    texts = documents.select(F.col("doc_id").cast("bigint"), text_key().alias("text_key"), F.col("text").cast("string"))
    texts.mapInArrow(lambda batches: _cut_blocks(batches, block_bytes), CUT).write.option("compression", "zstd").parquet(cut)
    rows = spark.read.parquet(cut)

    new = rows.select(F.explode(F.arrays_zip("new_keys", "new_blocks")).alias("n")).select(F.col("n.new_keys").alias("key"), F.col("n.new_blocks").alias("block"))
    names = _numbered(new, ["block"]).select("key", "name")
    blocks = rows.select("row_key", F.size("block_keys").alias("blocks"), F.posexplode("block_keys").alias("pos", "key"))
    level = blocks.join(names, "key").select("row_key", "blocks", "pos", "name").checkpoint()
    most = level.agg(F.max("pos")).first()[0] or 0
    done = [level.where("blocks = 1").select("row_key", "blocks", "name")]
    height = 0
    while most >> height:
        # the names two by two; a last one without a partner keeps -1 beside it
        height += 1
        level = level.where(F.col("blocks") > F.lit(1 << (height - 1)))
        side = lambda bit: F.coalesce(F.max(F.when(F.col("pos") % 2 == bit, F.col("name"))), F.lit(-1))
        pairs = level.groupBy("row_key", "blocks", F.floor(F.col("pos") / 2).alias("pos")).agg(side(0).alias("left"), side(1).alias("right"))
        names = _numbered(pairs.select("left", "right").distinct(), ["left", "right"])
        level = pairs.join(names, ["left", "right"]).select("row_key", "blocks", "pos", "name").checkpoint()
        done.append(level.where(F.col("blocks") <= F.lit(1 << height)).select("row_key", "blocks", "name"))
    named = done[0]
    for part in done[1:]:
        named = named.unionByName(part)
    return rows.select("doc_id", "text_key", "row_key", "text_sha256").join(named, "row_key")


def exact_groups(documents: DataFrame) -> DataFrame:
    """Every document with the one that stays of its group of equal texts.

    Columns: doc_id, keep_id (the group's largest doc_id), group_size, kept,
    text_sha256 (of the UTF-8 text after lower-casing A-Z) and text_key (see ``selection``).  Texts are equal when
    identical after that.  A null text counts as empty.  If a whole row is
    repeated, one of the repeats is kept; a null doc_id stays only in a group
    without other ids.  An empty table gives an empty result.
    """
    named = name_texts(documents)
    stays = F.max(F.struct("doc_id", "row_key"))
    groups = named.groupBy("blocks", "name").agg(stays.alias("stays"), F.count(F.lit(1)).alias("group_size"))
    return named.join(groups, ["blocks", "name"]).select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", (F.col("row_key") == F.col("stays.row_key")).alias("kept"), "text_sha256", "text_key"
    )


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """All documents grouped by exact text, with the one of each group that stays."""
    return exact_groups(read_table(spark, base, "documents")).drop("text_key")
