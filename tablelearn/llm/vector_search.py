"""Exact top-k search with vector-approximation files.

Every component of a vector is an integer.  For each block of vectors the range
of a component is cut into 64 cells, and the cell numbers give an upper bound of
the inner product with a query.  Exact vectors are then read in the order of their
bounds until the k-th best score is at least the next bound.  Queries and vectors
meet in blocks, so no side is held whole and memory is bounded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.tables import read_table

CELLS = 64
VECTORS = 8192
QUERIES = 2048
FOUND = "query_id bigint, query_key bigint, vec_id bigint, score bigint"


def approximate(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell number of every component, and the edges of the cells of each dimension (cells + 1 rows)."""
    low, high = vectors.min(axis=0).astype(float), vectors.max(axis=0).astype(float)
    edges = low + np.arange(CELLS + 1)[:, None] * ((high - low) / CELLS)
    edges[-1] = high
    width = np.where(high > low, (high - low) / CELLS, 1.0)
    cells = np.clip(((vectors - low) / width).astype(np.int64), 0, CELLS - 1)
    return cells.astype(np.uint8), edges


def search_block(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, the positions and scores of its k best vectors, ties to smaller ids; ``own`` is the id each leaves out."""
    cells, edges = approximate(vectors)
    dims = np.arange(vectors.shape[1])
    # one part in a billion of slack covers rounding, so a bound is never too low
    low, high = edges[cells, dims], edges[cells + 1, dims]
    out = []
    for start in range(0, len(queries), 128):
        some = queries[start : start + 128].astype(float)
        bounds = np.maximum(some, 0) @ high.T + np.minimum(some, 0) @ low.T
        slack = 1 + 1e-9 * (np.abs(some) @ np.maximum(np.abs(low), np.abs(high)).max(axis=0))
        for i, bound in enumerate(bounds + slack[:, None], start):
            bound[ids == own[i]] = -np.inf
            order = np.argsort(-bound)
            order = order[: np.count_nonzero(bound > -np.inf)]
            scores, read = np.zeros(0, np.int64), 0
            while read < len(order):
                if len(scores) >= k and bound[order[read]] < np.partition(scores, -k)[-k]:
                    break
                scores = np.concatenate([scores, vectors[order[read : read + 4 * k]] @ queries[i]])
                read += 4 * k
            seen = order[:read]
            best = np.lexsort((ids[seen], -scores))[:k]
            out.append((seen[best], scores[best]))
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: query_id, rank, vec_id and score.

    Both tables have vec_id and an array column ``vector`` of integers; their
    products must fit 64 bits.  A query meets all vectors of its own length but those
    with its own id.  Ties go to the smaller vec_id, fewer than ``k`` vectors
    give fewer rows, repeated vectors count each, and repeated queries are answered once.
    """
    sizes = vectors.agg(F.count(F.lit(1))).first()[0], queries.agg(F.count(F.lit(1))).first()[0]
    parts, groups = max(1, -(-sizes[0] // VECTORS)), max(1, -(-sizes[1] // QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select(F.col("vec_id").alias("query_id"), "vector", F.xxhash64("vector").alias("query_key")).distinct()
    asked = asked.withColumn("group", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int")).withColumn("part", every(parts))
    held = vectors.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)).cast("int").alias("part")).withColumn("group", every(groups))
    keys = ["part", "group", "size"]

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "query_key": [], "vec_id": [], "score": []}, dtype="int64")
        ids, own = left["vec_id"].to_numpy(), right["query_id"].to_numpy()
        found = search_block(np.stack(right["vector"]), np.stack(left["vector"]), ids, own, k)
        counts = [len(at) for at, _ in found]
        return pd.DataFrame({
            "query_id": np.repeat(own, counts), "query_key": np.repeat(right["query_key"].to_numpy(), counts),
            "vec_id": ids[np.concatenate([at for at, _ in found])], "score": np.concatenate([s for _, s in found]),
        })

    sized = lambda frame: frame.withColumn("size", F.size("vector")).groupBy(*keys)
    found = sized(held).cogroup(sized(asked)).applyInPandas(search, FOUND)
    best = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: float = 1024.0) -> DataFrame:
    """Columns vec_id and vector, ``floor(scale * x)`` of each component; rows that are null, empty or not finite are left out."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(finite)
    return usable.select(F.col("vec_id").cast("bigint"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matches, among all embeddings, for each one whose id is divisible by 100."""
    vectors = whole_vectors(read_table(spark, base, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
