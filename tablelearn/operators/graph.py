"""Property graphs as two DataFrames, and the analytics run on them.

A graph is ``vertices(id, ...)`` and ``edges(src, dst, ...)``.  Parallel
edges are separate rows.  Degree counts, distance totals and PageRank are
aggregations and joins that Catalyst plans; the vertex attributes join in
late, after the edge-side work has been reduced to one row per vertex.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.session import checkpoint_root


class Graph(NamedTuple):
    vertices: DataFrame
    edges: DataFrame


def build_graph(
    rows: DataFrame,
    src: tuple[str, str],
    dst: tuple[str, str],
    attrs: dict[str, str],
    dedupe: bool = True,
) -> Graph:
    """Edges from ``rows``, and vertices from both endpoints.

    ``src`` and ``dst`` are ``(id column, label column)`` pairs.  ``attrs``
    maps edge attribute names to row columns.  With ``dedupe`` rows equal in
    ``(src, dst, attrs)`` merge into one edge; edges between the same pair
    with different attributes stay parallel.  Vertices are every id seen at
    either end, labelled with the smallest label given for it.
    """
    needed = [src[0], dst[0], *attrs.values()]
    present = F.lit(True)
    for c in needed:
        present = present & F.col(c).isNotNull()
    usable = rows.where(present)
    edges = usable.select(
        F.col(src[0]).alias("src"),
        F.col(dst[0]).alias("dst"),
        *[F.col(c).alias(name) for name, c in attrs.items()],
    )
    if dedupe:
        edges = edges.distinct()
    ends = usable.select(F.col(src[0]).alias("id"), F.col(src[1]).alias("label")).unionByName(
        usable.select(F.col(dst[0]).alias("id"), F.col(dst[1]).alias("label"))
    )
    vertices = ends.groupBy("id").agg(F.min("label").alias("label"))
    return Graph(vertices, edges)


def triplets(g: Graph, label: str = "label") -> DataFrame:
    """Each edge with both endpoints' labels as ``src_label`` and ``dst_label``."""
    sv = g.vertices.select(F.col("id").alias("src"), F.col(label).alias("src_label"))
    dv = g.vertices.select(F.col("id").alias("dst"), F.col(label).alias("dst_label"))
    return g.edges.join(sv, "src", "left").join(dv, "dst", "left")


def degrees(g: Graph) -> DataFrame:
    """``id, in_degree, out_degree, degree`` for every vertex, 0 where there are none.

    One pass over the edges: each edge yields its two endpoints, and a single
    grouped count (partial per task, then final) gives both directions.
    """
    ends = g.edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(0).alias("is_in")),
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("is_in")),
            )
        ).alias("e")
    ).select("e.id", "e.is_in")
    counts = ends.groupBy("id").agg(
        F.sum("is_in").cast("bigint").alias("in_degree"),
        F.sum(F.lit(1) - F.col("is_in")).cast("bigint").alias("out_degree"),
    )
    out = g.vertices.join(counts, "id", "left")
    return out.select(
        *g.vertices.columns,
        F.coalesce("in_degree", F.lit(0).cast("bigint")).alias("in_degree"),
        F.coalesce("out_degree", F.lit(0).cast("bigint")).alias("out_degree"),
    ).withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def out_totals(g: Graph, weight: str) -> DataFrame:
    """Per source vertex: the 64-bit sum of ``weight`` and the number of edges leaving it."""
    return g.edges.groupBy("src").agg(
        F.sum(F.col(weight).cast("bigint")).alias("total"),
        F.count(F.lit(1)).alias("edges"),
    )


def pagerank(
    g: Graph,
    tol: float = 0.1,
    reset: float = 0.15,
    max_iter: int = 100,
    normalize: bool = False,
    checkpoint_every: int = 1,
) -> DataFrame:
    """PageRank in the delta-propagation form, run until no vertex sends.

    Every vertex starts with ``rank = delta = reset``.  In each round the
    vertices whose delta exceeds ``tol`` send ``delta / out_degree`` along
    every outgoing edge (parallel edges each carry a share); a vertex that
    receives sets ``delta = (1 - reset) * received`` and adds it to its
    rank, the others drop their delta to 0.  Parallel edges are collapsed
    once into weights.  The vertex state is checkpointed to the shared
    checkpoint folder so the lineage does not grow with the rounds.

    Returns ``id, pagerank``; with ``normalize`` the ranks are scaled to sum
    to the number of vertices.
    """
    checkpoint_root(g.vertices.sparkSession)
    weighted = g.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))
    outdeg = weighted.groupBy("src").agg(F.sum("w").alias("out_w"))
    shares = (
        weighted.join(outdeg, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share")).checkpoint()
    )
    state = g.vertices.select("id", F.lit(reset).alias("rank"), F.lit(reset).alias("delta")).checkpoint()
    keep = 1.0 - reset
    for round_no in range(1, max_iter + 1):
        senders = state.where(F.col("delta") > F.lit(tol)).select(F.col("id").alias("src"), "delta")
        if senders.isEmpty():
            break
        received = (
            senders.join(shares, "src")
            .groupBy("dst")
            .agg(F.sum(F.col("delta") * F.col("share")).alias("received"))
            .withColumnRenamed("dst", "id")
        )
        delta = F.coalesce(F.lit(keep) * F.col("received"), F.lit(0.0))
        state = state.join(received, "id", "left").select("id", (F.col("rank") + delta).alias("rank"), delta.alias("delta"))
        if round_no % checkpoint_every == 0:
            state = state.checkpoint()
    ranks = state.select("id", F.col("rank").alias("pagerank"))
    if normalize:
        totals = ranks.agg(F.sum("pagerank").alias("s"), F.count(F.lit(1)).alias("n")).first()
        if totals["n"]:
            scale = float(totals["n"]) / float(totals["s"])
            ranks = ranks.select("id", (F.col("pagerank") * F.lit(scale)).alias("pagerank"))
    return ranks


def shortest_paths(g: Graph, source, weight: str, max_iter: int | None = None) -> DataFrame:
    """Single-source shortest path costs over non-negative edge weights: ``id, distance``.

    Frontier relaxation (Bellman-Ford): each round only vertices whose
    distance dropped send ``distance + weight`` along their edges, and each
    receiver keeps the minimum.  Parallel edges collapse to their cheapest
    weight once.  Unreachable vertices keep infinity.  The vertex state is
    checkpointed every round.
    """
    checkpoint_root(g.vertices.sparkSession)
    inf = F.lit(float("inf"))
    cheapest = g.edges.groupBy("src", "dst").agg(F.min(F.col(weight).cast("double")).alias("w")).checkpoint()
    is_source = F.col("id") == F.lit(source)
    state = g.vertices.select(
        "id", F.when(is_source, F.lit(0.0)).otherwise(inf).alias("distance"), is_source.alias("changed")
    ).checkpoint()
    rounds = max_iter if max_iter is not None else max(1, state.count())
    for _ in range(rounds):
        frontier = state.where("changed").select(F.col("id").alias("src"), "distance")
        if frontier.isEmpty():
            break
        offers = (
            frontier.join(cheapest, "src")
            .groupBy("dst")
            .agg(F.min(F.col("distance") + F.col("w")).alias("offer"))
            .withColumnRenamed("dst", "id")
        )
        joined = state.drop("changed").join(offers, "id", "left")
        better = F.coalesce(F.col("offer") < F.col("distance"), F.lit(False))
        state = joined.select(
            "id", F.when(better, F.col("offer")).otherwise(F.col("distance")).alias("distance"), better.alias("changed")
        ).checkpoint()
    return state.select("id", "distance")


def count_edges(edges: DataFrame, cond: Column, name: str = "edges") -> DataFrame:
    return edges.agg(F.count_if(cond).alias(name))


def map_edges(edges: DataFrame, name: str, expr: Column) -> DataFrame:
    return edges.withColumn(name, expr)


def map_vertices(vertices: DataFrame, name: str, expr: Column) -> DataFrame:
    return vertices.withColumn(name, expr)
