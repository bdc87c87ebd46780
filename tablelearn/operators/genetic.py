"""Genetic search for the subset of flag columns that best predicts a label.

The textbook simple genetic algorithm (Goldberg, 1989): random initial bit
masks, roulette-wheel selection by fitness, one-point crossover, per-bit
mutation and full replacement, with the parents and cut point of every
child recorded.  The fitness of a mask is the F1 score of the rule "predict
1 when any selected flag is set".

Fitness comes from the table.  Each example's flags, however many, are packed
into 64-bit words, and examples are pre-aggregated to ``(bits, pos, n)``
(partial aggregation, so repeated patterns cost nothing further).  A
generation is then one pass over that table: tasks compare whole batches of
patterns with all masks as bit matrices and send two sums per individual; only
the masks and their scores live on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.session import checkpoint_root

#: Flags in one word; the sign bit stays free.
WORD_BITS = 63


@dataclass
class SearchResult:
    populations: DataFrame  # generation, individual, mask, fitness, parent_a, parent_b, cut, mutations
    history: DataFrame      # per generation statistics (see search_history)


def pack_flags(flags: Sequence[str | Column]) -> Column:
    """All flags as an array of words: flag ``k`` is bit ``k % 63`` of word ``k // 63``, set when the flag is non-zero."""
    words = []
    for start in range(0, len(flags), WORD_BITS):
        word = F.lit(0).cast("bigint")
        for k, c in enumerate(flags[start : start + WORD_BITS]):
            word = word + F.when((F.col(c) if isinstance(c, str) else c) != 0, F.lit(1 << k)).otherwise(F.lit(0)).cast("bigint")
        words.append(word)
    return F.array(*words)


def pattern_counts(df: DataFrame, bits: Column, label: Column) -> DataFrame:
    """Examples per distinct set of flags and class: ``bits, pos, n``."""
    return df.groupBy(bits.alias("bits"), (label == 1).alias("pos")).agg(F.count(F.lit(1)).alias("n"))


def _mask_words(masks: np.ndarray) -> np.ndarray:
    """One row of words per mask, laid out as in ``pack_flags``."""
    starts = range(0, masks.shape[1], WORD_BITS)
    return np.column_stack([masks[:, s : s + WORD_BITS] @ (1 << np.arange(min(WORD_BITS, masks.shape[1] - s), dtype=np.int64)) for s in starts])


def _hit_counts(words: np.ndarray):
    """Per task, the examples that each mask hits: one sum for the positives, one for the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(words)))
        total = 0.0
        for batch in batches:
            bits = batch.column("bits").flatten().to_numpy().reshape(-1, words.shape[1])
            pos = batch.column("pos").to_numpy(zero_copy_only=False).astype(bool)
            n = batch.column("n").to_numpy().astype(float)
            hit = np.zeros((len(bits), len(words)), bool)
            for w in range(words.shape[1]):
                hit |= (bits[:, w, None] & words[None, :, w]) != 0
            sums += np.stack([np.where(pos, n, 0.0), np.where(pos, 0.0, n)]) @ hit
            total += n[pos].sum()
        yield pa.RecordBatch.from_arrays([pa.array([[*sums.ravel(), total]], pa.list_(pa.float64()))], names=["sums"])

    return run


def f1_scores(patterns: DataFrame, masks: Sequence[np.ndarray]) -> list[float]:
    """F1 of the any-set rule for each mask; 0 when nothing is predicted or the mask is empty."""
    parts = patterns.select("bits", F.coalesce("pos", F.lit(False)).alias("pos"), "n").mapInArrow(_hit_counts(_mask_words(np.array(masks))), "sums array<double>")
    row = parts.agg(Summarizer.sum(array_to_vector("sums")).alias("s")).first()
    sums = row["s"].toArray() if row["s"] is not None else np.zeros(2 * len(masks) + 1)
    tp, fp, positives = sums[: len(masks)], sums[len(masks) : -1], sums[-1]
    return [float(2 * t / (t + f + positives)) if t + f > 0 and positives > 0 else 0.0 for t, f in zip(tp, fp)]


def _roulette(rng: np.random.Generator, fitness: np.ndarray) -> int:
    total = float(fitness.sum())
    if total <= 0:
        return int(rng.integers(len(fitness)))
    return int(np.searchsorted(np.cumsum(fitness), rng.random() * total, side="right").clip(0, len(fitness) - 1))


def genetic_select(
    patterns: DataFrame,
    n_bits: int,
    population: int = 100,
    generations: int = 100,
    p_cross: float = 0.5,
    p_mut: float = 0.1,
    seed: int = 0,
    density: float = 0.5,
    pressure: float = 1.0,
) -> SearchResult:
    """Runs the search over the pre-aggregated ``patterns`` table.

    ``density`` is the share of bits set at first.  Parents are drawn in proportion to ``fitness ** pressure``:
    among many flags most changes make a rule worse, and a pressure above 1 keeps the good ones from getting lost.
    """
    spark = patterns.sparkSession
    checkpoint_root(spark)
    patterns = patterns.checkpoint().persist(StorageLevel.MEMORY_AND_DISK)  # generations plan over stored rows, not over all flag expressions
    rng = np.random.default_rng(seed)
    pop = rng.random((population, n_bits)) < density
    fit = np.array(f1_scores(patterns, list(pop)))
    rows = [(0, i, [int(k) for k in np.flatnonzero(pop[i])], float(fit[i]), None, None, None, 0) for i in range(population)]
    for gen in range(1, generations + 1):
        children, lineage = [], []
        while len(children) < population:
            a, b = _roulette(rng, fit**pressure), _roulette(rng, fit**pressure)
            ca, cb = pop[a].copy(), pop[b].copy()
            cut = None
            if rng.random() < p_cross and n_bits > 1:
                cut = int(rng.integers(1, n_bits))
                ca[cut:], cb[cut:] = pop[b][cut:].copy(), pop[a][cut:].copy()
            for child in (ca, cb):
                flips = rng.random(n_bits) < p_mut
                child ^= flips
                if len(children) < population:
                    children.append(child)
                    lineage.append((a, b, cut, int(flips.sum())))
        pop = np.array(children)
        fit = np.array(f1_scores(patterns, list(pop)))
        rows += [
            (gen, i, [int(k) for k in np.flatnonzero(pop[i])], float(fit[i]), lineage[i][0], lineage[i][1], lineage[i][2], lineage[i][3])
            for i in range(population)
        ]
    patterns.unpersist()
    pops = spark.createDataFrame(
        rows,
        "generation int, individual int, mask array<int>, fitness double, parent_a int, parent_b int, cut int, mutations int",
    )
    return SearchResult(pops, search_history(pops))


def search_history(populations: DataFrame) -> DataFrame:
    """Per generation: fitness min, max, mean and sum, crossed pairs and flipped bits, their running totals, best so far.

    The best individual so far is a running maximum over generations (one
    row each, so the window is as long as the search).
    """
    per_gen = populations.groupBy("generation").agg(
        F.min("fitness").alias("min_fitness"),
        F.max("fitness").alias("max_fitness"),
        F.avg("fitness").alias("mean_fitness"),
        F.sum("fitness").alias("sum_fitness"),
        F.count_if(F.col("cut").isNotNull() & (F.col("individual") % 2 == 0)).alias("crossovers"),
        F.coalesce(F.sum("mutations"), F.lit(0)).cast("bigint").alias("mutations"),
        F.max_by(F.col("mask"), F.struct(F.col("fitness"), -F.col("individual"))).alias("gen_best_mask"),
    )
    upto = Window.orderBy("generation").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = F.max_by(F.struct(F.col("max_fitness").alias("f"), F.col("gen_best_mask").alias("m"), F.col("generation").alias("g")), F.struct(F.col("max_fitness"), -F.col("generation"))).over(upto)
    return per_gen.withColumn("__b", best).select(
        "generation", "min_fitness", "max_fitness", "mean_fitness", "sum_fitness", "crossovers", "mutations",
        F.sum("crossovers").over(upto).alias("total_crossovers"), F.sum("mutations").over(upto).alias("total_mutations"),
        F.col("__b.f").alias("best_fitness"), F.col("__b.m").alias("best_mask"), F.col("__b.g").alias("best_generation"),
    )
