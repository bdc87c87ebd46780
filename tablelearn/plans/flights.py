"""Flight route graph: edges, vertices, degrees, distances, delays, PageRank.

The feed (``flight_records``) has one row per delivery of a flight record,
with repeated deliveries and later corrections.  The route graph keeps the
classic flight-graph semantics: an edge is a distinct ``(origin, destination,
distance, arrival delay)`` tuple of rows that carry all four, so flights
equal in those merge and different delays on one route stay parallel edges.
Vertices are every airport seen at either end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.keyed import keyed_uniform
from tablelearn.operators import graph as G
from tablelearn.operators.ranking import arg_max, top_k
from tablelearn.tables import read_table

HUB_ID = 10397
LOOKUP_CODE = "BOS"
LONG_ROUTE_MILES = 1000
FEED_COLUMNS = [
    "record_id", "fl_date", "day_of_month", "day_of_week", "carrier", "tail_num", "flight_num",
    "origin_id", "origin_code", "dest_id", "dest_code", "sched_dep_time", "actual_dep_time",
    "dep_delay_mins", "sched_arr_time", "act_arr_time", "arrival_delay", "elapsed_time", "dist",
    "report_ts",
]


def route_graph_from_feed(feed: DataFrame, dedupe: bool = True) -> G.Graph:
    """The airport graph of a flight feed; vertices carry ``id`` and ``label`` (the code)."""
    return G.build_graph(
        feed,
        src=("origin_id", "origin_code"),
        dst=("dest_id", "dest_code"),
        attrs={"dist": "dist", "delay": "arrival_delay"},
        dedupe=dedupe,
    )


def route_graph(spark: SparkSession, base: str) -> G.Graph:
    return route_graph_from_feed(read_table(spark, base, "flight_records"))


def _airports(g: G.Graph) -> DataFrame:
    return g.vertices.select(F.col("id").alias("airport_id"), F.col("label").alias("code"))


def flight_graph_edges(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (src, dst, dist, delay) route edges."""
    return route_graph(spark, base).edges


def flight_graph_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Every airport at either end of a usable row, with its code."""
    return _airports(route_graph(spark, base))


def route_triplets(spark: SparkSession, base: str) -> DataFrame:
    """Each edge with its endpoint codes."""
    t = G.triplets(route_graph(spark, base))
    return t.select("src", "dst", "dist", "delay", F.col("src_label").alias("origin_code"), F.col("dst_label").alias("dest_code"))


def airport_lookup(spark: SparkSession, base: str, code: str = LOOKUP_CODE, airport_id: int = HUB_ID) -> DataFrame:
    """Airports whose code is ``code`` or whose id is ``airport_id``."""
    v = _airports(route_graph(spark, base))
    return v.where((F.col("code") == F.lit(code)) | (F.col("airport_id") == F.lit(airport_id)))


def long_route_count(spark: SparkSession, base: str, miles: int = LONG_ROUTE_MILES) -> DataFrame:
    """Number of edges longer than ``miles``."""
    return G.count_edges(route_graph(spark, base).edges, F.col("dist") > F.lit(miles))


def edge_cost_map(spark: SparkSession, base: str) -> DataFrame:
    """Each edge with travel cost ``50 + dist / 20`` in doubles."""
    e = route_graph(spark, base).edges
    return G.map_edges(e, "cost", F.lit(50.0) + F.col("dist").cast("double") / F.lit(20.0))


def shortest_path_seed(spark: SparkSession, base: str, origin: int = HUB_ID) -> DataFrame:
    """Start values of a single-source shortest-path search: 0 at ``origin``, infinity elsewhere."""
    v = _airports(route_graph(spark, base))
    seed = F.when(F.col("airport_id") == F.lit(origin), F.lit(0.0)).otherwise(F.lit(float("inf")))
    return G.map_vertices(v, "seed", seed)


def longest_routes_from_bos(
    spark: SparkSession, base: str, code: str = LOOKUP_CODE, miles: int = LONG_ROUTE_MILES, k: int = 5
) -> DataFrame:
    """Top ``k`` edges leaving ``code`` above ``miles``, by distance then delay."""
    t = G.triplets(route_graph(spark, base))
    cand = t.where((F.col("src_label") == F.lit(code)) & (F.col("dist") > F.lit(miles)))
    best = top_k(cand, [F.col("dist").desc(), F.col("delay").desc(), F.col("dst").asc()], k)
    return best.select(
        "rank", F.col("src_label").alias("origin_code"), F.col("dst_label").alias("dest_code"), "dist", "delay"
    )


def origin_distance_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per origin: 64-bit total distance and number of outgoing edges."""
    g = route_graph(spark, base)
    totals = G.out_totals(g, "dist").withColumnRenamed("src", "airport_id")
    return totals.join(_airports(g), "airport_id", "left").select(
        "airport_id", "code", F.col("total").alias("total_dist"), "edges"
    )


def busiest_origin(spark: SparkSession, base: str) -> DataFrame:
    """The origin with the largest summed edge distance; the lowest id wins ties."""
    g = route_graph(spark, base)
    totals = G.out_totals(g, "dist")
    best = top_k(totals, [F.col("total").desc(), F.col("src").asc()], 1)
    return best.join(_airports(g), best["src"] == F.col("airport_id")).select(
        "airport_id", "code", F.col("total").alias("total_dist")
    )


def bos_to_lax_edges(spark: SparkSession, base: str, origin: str = "BOS", dest: str = "LAX") -> DataFrame:
    """Number of edges from code ``origin`` to code ``dest``."""
    t = G.triplets(route_graph(spark, base))
    return G.count_edges(t, (F.col("src_label") == F.lit(origin)) & (F.col("dst_label") == F.lit(dest)))


def _degrees(g: G.Graph) -> DataFrame:
    d = G.degrees(g)
    return d.select(F.col("id").alias("airport_id"), F.col("label").alias("code"), "in_degree", "out_degree", "degree")


def airport_degrees(spark: SparkSession, base: str) -> DataFrame:
    """In, out and total degree of every airport, parallel edges counted."""
    return _degrees(route_graph(spark, base))


def max_degree_airports(spark: SparkSession, base: str) -> DataFrame:
    """The airport with the highest in, out and total degree; the lowest id wins ties."""
    d = _degrees(route_graph(spark, base))
    long = d.select(
        "airport_id",
        "code",
        F.explode(
            F.array(
                F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
                F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
                F.struct(F.lit("total").alias("direction"), F.col("degree").alias("degree")),
            )
        ).alias("d"),
    ).select("d.direction", "airport_id", "code", "d.degree")
    best = arg_max(long, ["direction"], F.col("degree"), F.col("airport_id"), ["airport_id", "code", "degree"])
    return best.select("direction", "airport_id", "code", "degree")


def _top_degree(spark: SparkSession, base: str, column: str, k: int) -> DataFrame:
    d = _degrees(route_graph(spark, base))
    best = top_k(d, [F.col(column).desc(), F.col("airport_id").asc()], k)
    return best.select("rank", "airport_id", "code", column)


def top_incoming_airports(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The ``k`` airports with the most incoming edges."""
    return _top_degree(spark, base, "in_degree", k)


def top_outgoing_airports(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The ``k`` airports with the most outgoing edges."""
    return _top_degree(spark, base, "out_degree", k)


def top_edges(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` longest edges (then by delay), with endpoint codes.

    The top-k runs on the bare edge table first, so the code lookups join
    only ``k`` rows.
    """
    g = route_graph(spark, base)
    best = top_k(g.edges, [F.col("dist").desc(), F.col("delay").desc(), F.col("src").asc(), F.col("dst").asc()], k)
    t = G.triplets(G.Graph(g.vertices, best))
    return t.select(
        "rank", F.col("src_label").alias("origin_code"), F.col("dst_label").alias("dest_code"), "dist", "delay"
    )


def delay_profile(spark: SparkSession, base: str) -> DataFrame:
    """Largest arrival delay in the feed, and early, on-time and delayed edge counts.

    One pass: rows are grouped on the edge key (every row, usable or not,
    so the maximum sees the whole feed), then the groups are summarised.
    """
    feed = read_table(spark, base, "flight_records")
    usable = (
        F.col("origin_id").isNotNull() & F.col("dest_id").isNotNull() & F.col("dist").isNotNull()
        & F.col("arrival_delay").isNotNull()
    )
    groups = feed.groupBy("origin_id", "dest_id", "dist", "arrival_delay").agg(
        F.max("arrival_delay").alias("gmax"), F.max(usable.cast("int")).alias("is_edge")
    )
    edge = F.col("is_edge") == F.lit(1)
    return groups.agg(
        F.max("gmax").alias("max_arrival_delay"),
        F.count_if(edge & (F.col("arrival_delay") <= 0)).alias("early_or_on_time"),
        F.count_if(edge & (F.col("arrival_delay") >= 0)).alias("delayed_or_on_time"),
        F.count_if(edge & (F.col("arrival_delay") > 0)).alias("delayed"),
    )


def flight_distance_summary(spark: SparkSession, base: str) -> DataFrame:
    """Maximum, mean, 64-bit total and count of ``dist`` over every delivered row."""
    feed = read_table(spark, base, "flight_records")
    return feed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("dist").alias("max_dist"),
        F.avg("dist").alias("avg_dist"),
        F.sum(F.col("dist").cast("bigint")).alias("sum_dist"),
    )


def _ranks(g: G.Graph, normalize: bool = False) -> DataFrame:
    pr = G.pagerank(g, tol=0.1, reset=0.15, max_iter=100, normalize=normalize)
    return pr.join(_airports(g), pr["id"] == F.col("airport_id")).select("airport_id", "code", "pagerank")


def airport_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of every airport, delta form to tolerance 0.1, unnormalised."""
    return _ranks(route_graph(spark, base))


def top_ranked_airports(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` airports with the highest PageRank."""
    pr = _ranks(route_graph(spark, base))
    return top_k(pr, [F.col("pagerank").desc(), F.col("airport_id").asc()], k).select(
        "rank", "airport_id", "code", "pagerank"
    )


def flight_hub_report(spark: SparkSession, base: str) -> DataFrame:
    """Per airport: degrees, 64-bit outbound distance and PageRank."""
    g = route_graph(spark, base)
    g = G.Graph(g.vertices, g.edges.persist())
    d = _degrees(g)
    dist = G.out_totals(g, "dist").select(F.col("src").alias("airport_id"), F.col("total").alias("out_distance"))
    pr = G.pagerank(g).withColumnRenamed("id", "airport_id")
    out = d.join(dist, "airport_id", "left").join(pr, "airport_id", "left")
    return out.select(
        "airport_id", "code", "in_degree", "out_degree",
        F.coalesce("out_distance", F.lit(0).cast("bigint")).alias("out_distance"), "pagerank",
    )


def flight_shortest_paths(spark: SparkSession, base: str, origin: int = HUB_ID) -> DataFrame:
    """Cheapest travel cost from ``origin`` to every airport, edge cost ``50 + dist / 20``.

    The search the shortest-path seed values prepare: infinity for airports
    that cannot be reached.
    """
    g = route_graph(spark, base)
    costed = G.Graph(g.vertices, G.map_edges(g.edges, "cost", F.lit(50.0) + F.col("dist").cast("double") / F.lit(20.0)))
    dist = G.shortest_paths(costed, origin, "cost")
    return dist.join(_airports(g), dist["id"] == F.col("airport_id")).select("airport_id", "code", "distance")


def flight_sample_fraction(spark: SparkSession, base: str, fraction: float = 5e-5, seed: str = "0") -> DataFrame:
    """Rows whose keyed uniform value is below ``fraction``; all deliveries of a record together."""
    feed = read_table(spark, base, "flight_records")
    return feed.where(keyed_uniform("record_id", seed) < F.lit(fraction)).select(*FEED_COLUMNS)


def flight_sample_n(spark: SparkSession, base: str, n: int = 5, seed: str = "42") -> DataFrame:
    """Exactly ``n`` rows without replacement, the smallest keyed uniform values first."""
    feed = read_table(spark, base, "flight_records").withColumn("u", keyed_uniform("record_id", seed))
    return feed.orderBy("u", "record_id", "report_ts").limit(n).select(*FEED_COLUMNS, "u")


def flight_graph_report(spark: SparkSession, base: str) -> DataFrame:
    """The route graph report as one table of labelled findings.

    One row per finding (``section, item, airport_id, code, value``): graph
    size, the busiest airport by distance, highest degrees, top incoming and
    outgoing airports, longest routes, delay counts and the top PageRank.
    """
    g = route_graph(spark, base)
    g = G.Graph(g.vertices.persist(), g.edges.persist())
    airports = _airports(g)
    d = _degrees(g).persist()
    sections = []

    def row(section, item, airport_id, code, value):
        return F.struct(
            F.lit(section).alias("section"), item.cast("string").alias("item"), airport_id.cast("int").alias("airport_id"),
            code.cast("string").alias("code"), value.cast("double").alias("value"),
        )

    size = g.edges.agg(F.count(F.lit(1)).alias("n")).select(row("size", F.lit("edges"), F.lit(None), F.lit(None), F.col("n")).alias("r"))
    vsize = g.vertices.agg(F.count(F.lit(1)).alias("n")).select(row("size", F.lit("vertices"), F.lit(None), F.lit(None), F.col("n")).alias("r"))
    sections += [size, vsize]
    totals = G.out_totals(g, "dist")
    busiest = top_k(totals, [F.col("total").desc(), F.col("src").asc()], 1).join(
        airports, F.col("src") == F.col("airport_id")
    )
    sections.append(busiest.select(row("busiest", F.lit("total_dist"), F.col("airport_id"), F.col("code"), F.col("total")).alias("r")))
    for column, section in (("in_degree", "top_incoming"), ("out_degree", "top_outgoing"), ("degree", "top_total")):
        best = top_k(d, [F.col(column).desc(), F.col("airport_id").asc()], 3)
        sections.append(best.select(row(section, F.col("rank"), F.col("airport_id"), F.col("code"), F.col(column)).alias("r")))
    t = G.triplets(g)
    longest = top_k(
        t.where((F.col("src_label") == F.lit(LOOKUP_CODE)) & (F.col("dist") > F.lit(LONG_ROUTE_MILES))),
        [F.col("dist").desc(), F.col("delay").desc(), F.col("dst").asc()], 5,
    )
    sections.append(longest.select(row("longest_from_" + LOOKUP_CODE, F.concat_ws("-", "src_label", "dst_label"), F.col("dst"), F.col("dst_label"), F.col("dist")).alias("r")))
    counts = g.edges.agg(
        F.count_if(F.col("dist") > LONG_ROUTE_MILES).alias("long"),
        F.count_if(F.col("delay") <= 0).alias("early_or_on_time"),
        F.count_if(F.col("delay") >= 0).alias("delayed_or_on_time"),
        F.count_if(F.col("delay") > 0).alias("delayed"),
    )
    for c in ("long", "early_or_on_time", "delayed_or_on_time", "delayed"):
        sections.append(counts.select(row("edge_counts", F.lit(c), F.lit(None), F.lit(None), F.col(c)).alias("r")))
    ranked = _ranks(g)
    best_pr = top_k(ranked, [F.col("pagerank").desc(), F.col("airport_id").asc()], 5)
    sections.append(best_pr.select(row("top_pagerank", F.col("rank"), F.col("airport_id"), F.col("code"), F.col("pagerank")).alias("r")))
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out.select("r.*")


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
ROUTE_GRAPH_CTES = """
usable AS (
  SELECT * FROM flight_records
  WHERE origin_id IS NOT NULL AND dest_id IS NOT NULL AND dist IS NOT NULL AND arrival_delay IS NOT NULL),
edges AS (SELECT DISTINCT origin_id AS src, dest_id AS dst, dist, arrival_delay AS delay FROM usable),
vertices AS (
  SELECT id AS airport_id, min(code) AS code FROM (
    SELECT origin_id AS id, origin_code AS code FROM usable
    UNION ALL SELECT dest_id, dest_code FROM usable) GROUP BY id),
degs AS (
  SELECT v.airport_id, v.code,
         CAST((SELECT count(*) FROM edges e WHERE e.dst = v.airport_id) AS BIGINT) AS in_degree,
         CAST((SELECT count(*) FROM edges e WHERE e.src = v.airport_id) AS BIGINT) AS out_degree
  FROM vertices v)
"""

FLIGHT_GRAPH_EDGES_SQL = f"WITH {ROUTE_GRAPH_CTES} SELECT src, dst, dist, delay FROM edges"
FLIGHT_GRAPH_VERTICES_SQL = f"WITH {ROUTE_GRAPH_CTES} SELECT airport_id, code FROM vertices"
ROUTE_TRIPLETS_SQL = f"""WITH {ROUTE_GRAPH_CTES}
SELECT e.src, e.dst, e.dist, e.delay, a.code AS origin_code, b.code AS dest_code
FROM edges e JOIN vertices a ON e.src = a.airport_id JOIN vertices b ON e.dst = b.airport_id"""
AIRPORT_LOOKUP_SQL = f"WITH {ROUTE_GRAPH_CTES} SELECT airport_id, code FROM vertices WHERE code = 'BOS' OR airport_id = 10397"
LONG_ROUTE_COUNT_SQL = f"WITH {ROUTE_GRAPH_CTES} SELECT CAST(count(*) AS BIGINT) AS edges FROM edges WHERE dist > 1000"
EDGE_COST_MAP_SQL = f"WITH {ROUTE_GRAPH_CTES} SELECT src, dst, dist, delay, 50 + dist / 20.0 AS cost FROM edges"
SHORTEST_PATH_SEED_SQL = f"""WITH {ROUTE_GRAPH_CTES}
SELECT airport_id, code, CASE WHEN airport_id = 10397 THEN 0.0 ELSE 'Infinity'::DOUBLE END AS seed FROM vertices"""
LONGEST_ROUTES_FROM_BOS_SQL = f"""WITH {ROUTE_GRAPH_CTES}
SELECT CAST(row_number() OVER (ORDER BY e.dist DESC, e.delay DESC, e.dst) AS INT) AS rank,
       a.code AS origin_code, b.code AS dest_code, e.dist, e.delay
FROM edges e JOIN vertices a ON e.src = a.airport_id JOIN vertices b ON e.dst = b.airport_id
WHERE a.code = 'BOS' AND e.dist > 1000
ORDER BY rank LIMIT 5"""
ORIGIN_DISTANCE_TOTALS_SQL = f"""WITH {ROUTE_GRAPH_CTES}
SELECT e.src AS airport_id, v.code, CAST(sum(e.dist) AS BIGINT) AS total_dist, CAST(count(*) AS BIGINT) AS edges
FROM edges e JOIN vertices v ON e.src = v.airport_id GROUP BY e.src, v.code"""
BUSIEST_ORIGIN_SQL = f"""WITH {ROUTE_GRAPH_CTES}
SELECT e.src AS airport_id, v.code, CAST(sum(e.dist) AS BIGINT) AS total_dist
FROM edges e JOIN vertices v ON e.src = v.airport_id GROUP BY e.src, v.code
ORDER BY total_dist DESC, airport_id LIMIT 1"""
BOS_TO_LAX_EDGES_SQL = f"""WITH {ROUTE_GRAPH_CTES}
SELECT CAST(count(*) AS BIGINT) AS edges
FROM edges e JOIN vertices a ON e.src = a.airport_id JOIN vertices b ON e.dst = b.airport_id
WHERE a.code = 'BOS' AND b.code = 'LAX'"""
AIRPORT_DEGREES_SQL = f"WITH {ROUTE_GRAPH_CTES} SELECT airport_id, code, in_degree, out_degree, in_degree + out_degree AS degree FROM degs"
MAX_DEGREE_AIRPORTS_SQL = f"""WITH {ROUTE_GRAPH_CTES},
long AS (
  SELECT 'in' AS direction, airport_id, code, in_degree AS degree FROM degs
  UNION ALL SELECT 'out', airport_id, code, out_degree FROM degs
  UNION ALL SELECT 'total', airport_id, code, in_degree + out_degree FROM degs),
ranked AS (SELECT *, row_number() OVER (PARTITION BY direction ORDER BY degree DESC, airport_id) AS rn FROM long)
SELECT direction, airport_id, code, degree FROM ranked WHERE rn = 1"""
TOP_INCOMING_AIRPORTS_SQL = f"""WITH {ROUTE_GRAPH_CTES}
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, airport_id) AS INT) AS rank, airport_id, code, in_degree
FROM degs ORDER BY rank LIMIT 3"""
TOP_OUTGOING_AIRPORTS_SQL = f"""WITH {ROUTE_GRAPH_CTES}
SELECT CAST(row_number() OVER (ORDER BY out_degree DESC, airport_id) AS INT) AS rank, airport_id, code, out_degree
FROM degs ORDER BY rank LIMIT 3"""
TOP_EDGES_SQL = f"""WITH {ROUTE_GRAPH_CTES}
SELECT CAST(row_number() OVER (ORDER BY e.dist DESC, e.delay DESC, e.src, e.dst) AS INT) AS rank,
       a.code AS origin_code, b.code AS dest_code, e.dist, e.delay
FROM edges e JOIN vertices a ON e.src = a.airport_id JOIN vertices b ON e.dst = b.airport_id
ORDER BY rank LIMIT 10"""
DELAY_PROFILE_SQL = f"""WITH {ROUTE_GRAPH_CTES}
SELECT (SELECT max(arrival_delay) FROM flight_records) AS max_arrival_delay,
       CAST(count(*) FILTER (WHERE delay <= 0) AS BIGINT) AS early_or_on_time,
       CAST(count(*) FILTER (WHERE delay >= 0) AS BIGINT) AS delayed_or_on_time,
       CAST(count(*) FILTER (WHERE delay > 0) AS BIGINT) AS delayed
FROM edges"""
FLIGHT_DISTANCE_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, max(dist) AS max_dist, avg(dist) AS avg_dist, CAST(sum(dist) AS BIGINT) AS sum_dist
FROM flight_records"""
FLIGHT_SAMPLE_FRACTION_SQL = f"""
SELECT {', '.join(FEED_COLUMNS)} FROM flight_records
WHERE ('0x' || substr(md5('0:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 5e-5"""
FLIGHT_SAMPLE_N_SQL = f"""
SELECT {', '.join(FEED_COLUMNS)}, u FROM (
  SELECT *, ('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS u
  FROM flight_records) ORDER BY u, record_id, report_ts LIMIT 5"""


def _pagerank_sql(rounds: int = 100, tol: float = 0.1, reset: float = 0.15) -> str:
    """PageRank unrolled into one materialised CTE per round."""
    keep = 1.0 - reset
    parts = [
        ROUTE_GRAPH_CTES.strip(),
        "w AS (SELECT src, dst, CAST(count(*) AS DOUBLE) AS w FROM edges GROUP BY src, dst)",
        "od AS (SELECT src, sum(w) AS out_w FROM w GROUP BY src)",
        "sh AS (SELECT w.src, w.dst, w.w / od.out_w AS share FROM w JOIN od ON w.src = od.src)",
        f"s0 AS MATERIALIZED (SELECT airport_id AS id, CAST({reset} AS DOUBLE) AS rank, CAST({reset} AS DOUBLE) AS delta FROM vertices)",
    ]
    for k in range(1, rounds + 1):
        parts.append(
            f"r{k} AS (SELECT sh.dst AS id, sum(s.delta * sh.share) AS received FROM s{k-1} s JOIN sh ON s.id = sh.src "
            f"WHERE s.delta > {tol} GROUP BY sh.dst)"
        )
        parts.append(
            f"s{k} AS MATERIALIZED (SELECT s.id, s.rank + coalesce({keep} * r.received, 0.0) AS rank, "
            f"coalesce({keep} * r.received, 0.0) AS delta FROM s{k-1} s LEFT JOIN r{k} r ON s.id = r.id)"
        )
    return "WITH " + ",\n".join(parts) + f"\nSELECT v.airport_id, v.code, s.rank AS pagerank FROM vertices v JOIN s{rounds} s ON v.airport_id = s.id"


AIRPORT_PAGERANK_SQL = _pagerank_sql()
TOP_RANKED_AIRPORTS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY pagerank DESC, airport_id) AS INT) AS rank, airport_id, code, pagerank
FROM ({AIRPORT_PAGERANK_SQL}) ORDER BY rank LIMIT 5"""
FLIGHT_HUB_REPORT_SQL = f"""WITH {ROUTE_GRAPH_CTES},
pr AS ({AIRPORT_PAGERANK_SQL})
SELECT d.airport_id, d.code, d.in_degree, d.out_degree,
       CAST(coalesce((SELECT sum(e.dist) FROM edges e WHERE e.src = d.airport_id), 0) AS BIGINT) AS out_distance,
       pr.pagerank
FROM degs d JOIN pr ON d.airport_id = pr.airport_id"""
