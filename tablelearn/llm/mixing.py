"""Mixing sources to target weights by Sainte-Lague apportionment.

A source's texts form a stream of words, cut into blocks of equal length.
Targets become whole blocks by highest quotients: the next block always goes
to the source with the largest ``target / (2 * blocks so far + 1)``.  The same
rule splits a source's blocks among its shards, and each shard then draws its
quota of blocks by a seeded rule over a seeded order of its documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.keyed import keyed_uniform
from tablelearn.session import scratch_path
from tablelearn.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 32
SHARD_WORDS = 100_000
MOST_SHARDS = 65_536


def capped_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> np.ndarray:
    """Shares ``share * sum(sizes)`` by weight, none above ``most`` times its size; excess is shared again by weight."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    caps, out = most * sizes, np.zeros(len(sizes))
    open_, rest = np.ones(len(sizes), bool), share * sizes.sum()
    while open_.any():
        part = rest * weights / weights[open_].sum()
        full = open_ & (part > caps)
        if not full.any():
            out[open_] = part[open_]
            break
        out[full] = caps[full]
        rest -= caps[full].sum()
        open_ &= ~full
    return out


def highest_quotients(weights: Sequence[float], seats: int, most: Sequence[int]) -> np.ndarray:
    """Sainte-Lague seats: each goes to the highest ``weight / (2 * seats so far + 1)``, ties to the first; none gets over ``most``.

    Giving seats one at a time is too slow for billions, so a divisor that
    gives slightly too few seats is found by halving, and the last ones are
    given by comparing quotients.
    """
    weights, most = np.asarray(weights, float), np.asarray(most, np.int64)
    seats = int(min(seats, most[weights > 0].sum()))
    at = lambda divisor: np.minimum(np.floor(weights / divisor + 0.5), most).astype(np.int64)
    low, high = 0.0, 2 * weights.sum() + 1
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (low, middle) if at(middle).sum() <= seats else (middle, high)
    out = at(high)
    heap = [(-w / (2 * n + 1), i) for i, (w, n, m) in enumerate(zip(weights, out, most)) if w > 0 and n < m]
    heapq.heapify(heap)
    for _ in range(seats - int(out.sum())):
        _, i = heapq.heappop(heap)
        out[i] += 1
        if out[i] < most[i]:
            heapq.heappush(heap, (-weights[i] / (2 * out[i] + 1), i))
    return out


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 17,
    carry: Sequence[str] = (),
) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes.

    Sources, ordered by code point with null last, weigh ``weights``, repeated.
    Together they get ``share`` times all words, none more than ``most`` times
    its own.  Columns: doc_id, size (words; a null text has none), source_size,
    target (of the source) and taken, which counts repeats and never exceeds
    ``most`` (rounded up) times the size.  A document may be taken in part: blocks
    cut across documents.  Columns named in ``carry`` come along.  The result depends only on rows and seed.  Repeated
    rows count each; an empty table gives an empty result.  One total per source
    and per shard reaches the Spark driver, at most 65,536 shards plus one per source.
    """
    spark = documents.sparkSession
    sized = documents.select("doc_id", *carry, "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    counted = scratch_path(spark, "word-counts")
    sized.write.parquet(counted)  # every later step needs the sizes, none the texts
    sized = spark.read.parquet(counted)
    by_source = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals = sorted(((r["source"], r["size"]) for r in by_source), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [size for _, size in totals]
    own = [weights[i % len(weights)] for i in range(len(totals))]
    targets = capped_targets(sizes, own, share, most)
    per_shard = max(shard_words, sum(sizes) // MOST_SHARDS)
    shards = [max(1, -(-size // per_shard)) for size in sizes]
    rows = [(name, i, size, float(t), n) for i, ((name, size), t, n) in enumerate(zip(totals, targets, shards))]
    plan = spark.createDataFrame(rows, "source string, source_no int, source_size bigint, target double, shards int")
    placed = sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"])).drop("source")
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("shards")).cast("int"))

    cells = placed.groupBy("source_no", "shard").agg(F.sum("size").alias("words")).where("words > 0").toPandas().sort_values(["source_no", "shard"])
    cells["blocks"] = -(-cells["words"] // block_words)
    owned = cells.groupby("source_no")["blocks"].sum().reindex(range(len(totals)), fill_value=0).to_numpy()
    quotas = highest_quotients(targets, round(targets.sum() / block_words), np.floor(most * owned).astype(np.int64)) if totals else []
    drawn = []
    for source_no, cell in cells.groupby("source_no"):
        share_out = highest_quotients(cell["words"], int(quotas[source_no]), np.floor(most * cell["blocks"]).astype(np.int64))
        drawn += [(int(source_no), int(s), int(b), int(q)) for s, b, q in zip(cell["shard"], cell["blocks"], share_out)]
    quota = spark.createDataFrame(drawn, "source_no int, shard int, blocks bigint, quota bigint")
    placed = placed.join(F.broadcast(quota), ["source_no", "shard"], "left")

    order = Window.partitionBy("source_no", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    streams = placed.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
    rest = F.expr("quota % blocks")
    first = F.floor(keyed_uniform(F.concat_ws("/", "source_no", "shard"), seed) * F.col("blocks"))
    chosen = lambda block: F.floor((block * rest + first) / F.col("blocks"))  # how many of the first blocks are drawn

    def before(word):
        """Drawn words among the first ``word`` words of the shard's stream."""
        block = F.floor(word / F.lit(block_words))
        return chosen(block) * block_words + (chosen(block + 1) - chosen(block)) * (word - block * block_words)

    taken = F.floor(F.col("quota") / F.col("blocks")) * F.col("size") + before(F.col("end")) - before(F.col("start"))
    return streams.select("doc_id", *carry, "size", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("bigint").alias("taken"))


def weighted_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words taken from every document when sources weigh 5, 2, 1 in turn and fill 150% of the corpus."""
    return mix_sources(read_table(spark, base, "documents"))
