"""Cosine similarity between the columns of a wide table, exact and sampled.

Each row of the table holds one value per column.  For every row the
products of its non-zero values, scaled by the column norms, are emitted
pair by pair inside the row (a higher-order function over the row's own
entries, so there is no self-join), and a grouped sum per column pair adds
them up with partial aggregation.  The shuffle carries at most one row per
column pair per task.

The sampled estimate (DIMSUM, Zadeh and Carlsson 2013) keeps entry ``(r, j)``
with probability ``min(1, sqrt(γ)/‖c_j‖)`` and divides the kept value by
``min(sqrt(γ), ‖c_j‖)``, with ``γ = 10 ln(columns) / threshold``.  The keep
decision hashes ``(seed, row key, column)``, so recomputing a lost partition
keeps the same entries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.keyed import keyed_uniform
from tablelearn.operators.upsert import shares

#: Rows of a table that one block product covers.
ROW_TILE = 1024


def column_norms(df: DataFrame, cols: Sequence[str]) -> list[float]:
    row = df.agg(*[F.sqrt(F.sum(F.col(c).cast("double") * F.col(c).cast("double"))).alias(f"n{k}") for k, c in enumerate(cols)]).first()
    return [float(row[f"n{k}"] or 0.0) for k in range(len(cols))]


def _pair_products(df: DataFrame, entries: Column) -> DataFrame:
    """Sum over rows of ``a.v * b.v`` for every pair of entries ``a.j < b.j`` of a row."""
    pairs = F.flatten(
        F.transform(
            entries,
            lambda a: F.transform(
                F.filter(entries, lambda b: b["j"] > a["j"]),
                lambda b: F.struct(a["j"].alias("i"), b["j"].alias("j"), (a["v"] * b["v"]).alias("p")),
            ),
        )
    )
    exploded = df.select(F.explode(pairs).alias("q")).select("q.i", "q.j", "q.p")
    return exploded.groupBy("i", "j").agg(F.sum("p").alias("value"))


def _entries(cols: Sequence[str], scale: Sequence[float], keep: Sequence[Column] | None = None) -> Column:
    items = []
    for k, c in enumerate(cols):
        v = F.col(c).cast("double")
        cond = v != 0
        if keep is not None:
            cond = cond & keep[k]
        items.append(F.when(cond, F.struct(F.lit(k).alias("j"), (v / F.lit(scale[k])).alias("v"))))
    return F.filter(F.array(*items), lambda e: e.isNotNull())


def column_similarity(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact cosine of every column pair ``i < j`` that shares a non-zero row: ``i, j, similarity``."""
    norms = column_norms(df, cols)
    scale = [n if n > 0 else 1.0 for n in norms]
    out = _pair_products(df, _entries(cols, scale))
    return out.select(F.col("i").cast("int"), F.col("j").cast("int"), F.col("value").alias("similarity"))


def dimsum_gamma(n_cols: int, threshold: float) -> float:
    return 10.0 * math.log(n_cols) / threshold


def column_similarity_approx(
    df: DataFrame, cols: Sequence[str], key: str, threshold: float = 0.1, seed: str = "0"
) -> DataFrame:
    """DIMSUM estimate of the column cosines: ``i, j, approx`` for pairs that receive a sample."""
    norms = column_norms(df, cols)
    sg = math.sqrt(dimsum_gamma(len(cols), threshold))
    keep_p = [min(1.0, sg / n) if n > 0 else 1.0 for n in norms]
    q = [min(sg, n) if n > 0 else 1.0 for n in norms]
    keep = [
        F.lit(True) if p >= 1.0 else keyed_uniform(F.concat_ws(":", F.col(key).cast("string"), F.lit(str(k))), seed) < F.lit(p)
        for k, p in enumerate(keep_p)
    ]
    out = _pair_products(df, _entries(cols, q, keep))
    return out.select(F.col("i").cast("int"), F.col("j").cast("int"), F.col("value").alias("approx"))


def _block_similarity(key: tuple[pa.Scalar, ...], packed: pa.Table) -> pa.Table:
    """Sums over the rows at hand for all pairs of columns of two blocks: shared rows, products and sampled products."""
    low, high = key[0].as_py(), key[1].as_py()
    lists = {c: packed[c].combine_chunks() for c in ("col", "value", "scaled")}
    length = lists["col"].value_lengths().to_numpy()
    row = np.repeat(packed["row"].combine_chunks().dictionary_encode().indices.to_numpy(), length)
    block = np.repeat(packed["block"].to_numpy(), length)
    found = lists["col"].flatten().dictionary_encode()
    order = pc.array_sort_indices(found.dictionary)
    names, col = found.dictionary.take(order), np.argsort(order.to_numpy())[found.indices.to_numpy()]
    value, scaled = (lists[c].flatten().to_numpy() for c in ("value", "scaled"))
    sides = []
    for side in (low, high):
        own = np.flatnonzero(block == side)
        own = own[np.argsort(row[own], kind="stable")]
        used, codes = np.unique(col[own], return_inverse=True)
        sides.append((row[own], codes, used, (np.ones(len(own)), value[own], scaled[own])))
    shape = len(sides[0][2]), len(sides[1][2])
    shared, exact, approx = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    for first in range(0, int(row.max()) + 1, ROW_TILE):
        tiles = []
        for rows, codes, used, values in sides:
            here = slice(*np.searchsorted(rows, (first, first + ROW_TILE)))
            matrices = np.zeros((3, len(used), ROW_TILE))
            for matrix, v in zip(matrices, values):
                matrix[codes[here], rows[here] - first] = v[here]
            tiles.append(matrices)
        for total, a, b in zip((shared, exact, approx), *tiles):
            total += a @ b.T
    a, b = np.nonzero(np.triu(shared, 1) if low == high else shared)
    one, other = sides[0][2][a], sides[1][2][b]
    return pa.table({
        "col_a": names.take(pa.array(np.minimum(one, other))), "col_b": names.take(pa.array(np.maximum(one, other))),
        "shared": shared[a, b].round().astype(np.int64), "exact": exact[a, b], "approx": approx[a, b],
    })


def entry_similarity(entries: DataFrame, threshold: float = 0.1, seed: str = "0", block: int = 1024, most: int = 1 << 21) -> DataFrame:
    """Exact and sampled cosine of all pairs of columns that share a row, for any number of columns.

    ``entries`` are the non-zero ``row, col, value`` of the table, each place once; ``col`` is text.  Returns
    ``col_a, col_b`` (a first), ``shared`` (rows both have), ``exact`` and ``approx``, null if the sample drops the pair.
    Columns are dealt into blocks of about ``block``, and each pair of blocks is one matrix product, so a
    row that nearly all columns have costs no list of pairs.  If a pair of blocks would get more than ``most`` entries, its rows
    are cut into parts whose sums are added.  The sample is DIMSUM's: a column keeps about γ of its entries.

    The entries of a row in a block are packed into lists before they are repeated for every other block, and each
    shuffle has as many partitions as its rows need, so the memory of a task does not grow with the table.
    """
    norms = entries.groupBy("col").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"), F.count(F.lit(1)).alias("n"))
    columns, total = norms.agg(F.count(F.lit(1)), F.sum("n")).first()
    total = total or 0
    root = math.sqrt(dimsum_gamma(max(columns, 2), threshold))
    blocks = max(1, math.ceil(columns / block))
    parts = max(1, math.ceil(2 * total / blocks / most))
    keep = keyed_uniform(F.concat_ws(":", F.col("row").cast("string"), "col"), seed) < root / F.col("norm")
    scaled = F.when((F.col("norm") <= root) | keep, F.col("value") / F.least("norm", F.lit(root))).otherwise(0.0)
    own = F.pmod(F.xxhash64("col"), F.lit(blocks)).cast("int")
    # The result lists pairs of columns, so the columns themselves are few enough to send to every task.
    held = entries.join(F.broadcast(norms), "col").select("row", own.alias("block"), F.struct("col", (F.col("value") / F.col("norm")).alias("value"), scaled.alias("scaled")).alias("e"))
    packed = held.repartition(shares(total), "row", "block").groupBy("row", "block").agg(F.collect_list("e").alias("e")).select("row", "block", "e.col", "e.value", "e.scaled")
    dealt = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other")
    products = dealt.repartition(blocks * (blocks + 1) // 2 * parts, "low", "high", "part").groupBy("low", "high", "part")
    sums = products.applyInArrow(_block_similarity, "col_a string, col_b string, shared bigint, exact double, approx double")
    if parts > 1:
        by_pair = sums.repartition(shares(columns * columns // 2 * parts), "col_a", "col_b").groupBy("col_a", "col_b")
        sums = by_pair.agg(*[F.sum(c).alias(c) for c in ("shared", "exact", "approx")])
    return sums.withColumn("approx", F.when(F.col("approx") != 0, F.col("approx")))


def similarity_error(exact: DataFrame, approx: DataFrame) -> DataFrame:
    """``pairs, mae`` over the exact pairs; a missing estimate counts as 0."""
    j = exact.join(approx, ["i", "j"], "left")
    return j.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(F.col("similarity") - F.coalesce("approx", F.lit(0.0)))).alias("mae"),
    )


def angular(u: Column, mode: str = "similarity") -> Column:
    """``2·acos(1 - u)/π`` (``similarity``: grows with similarity) or ``2·acos(u)/π`` (``distance``)."""
    c = F.least(F.greatest(u, F.lit(0.0)), F.lit(1.0))
    inner = F.lit(1.0) - c if mode == "similarity" else c
    return F.lit(2.0) * F.acos(inner) / F.lit(math.pi)
