"""Genre analysis of the movie catalogue.

Movies are rows and the 19 genre flags are columns of a 0/1 matrix.  The
jobs count genres, compare genre columns by cosine similarity (exactly and
by DIMSUM sampling), turn similarities into angular values, reshape those
into one row per genre, and cluster genres with power iteration, k-means,
PCA plus k-means, and bisecting k-means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import cluster, linalg, similarity
from tablelearn.session import scratch_path
from tablelearn.sources.movies import GENRES, clean_movies
from tablelearn.tables import read_table

THRESHOLD = 0.1
SAMPLE_SEED = "0"
WIDTH = len(GENRES)


def _genre_names(spark: SparkSession, col: str = "i", name: str = "genre") -> DataFrame:
    return spark.createDataFrame([(k, g) for k, g in enumerate(GENRES)], f"{col} int, {name} string")


def movie_flags(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct movie: ``movie_id`` and the 19 flags as 0/1."""
    movies = read_table(spark, base, "movies").select("movie_id", *GENRES).distinct()
    return movies.select("movie_id", *[(F.col(g) != 0).cast("int").alias(g) for g in GENRES])


def movie_catalog_clean(spark: SparkSession, base: str) -> DataFrame:
    return clean_movies(read_table(spark, base, "movies"))


def genre_totals(spark: SparkSession, base: str) -> DataFrame:
    flags = movie_flags(spark, base)
    wide = flags.agg(*[F.count_if(F.col(g) != 0).alias(g) for g in GENRES])
    rows = [F.struct(F.lit(g).alias("genre"), F.col(g).cast("bigint").alias("movies")) for g in GENRES]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def romance_drama_overlap(spark: SparkSession, base: str) -> DataFrame:
    flags = movie_flags(spark, base)
    return flags.agg(F.count_if((F.col("romance") != 0) & (F.col("drama") != 0)).alias("movies"))


def genre_matrix_shape(spark: SparkSession, base: str) -> DataFrame:
    flags = movie_flags(spark, base)
    return flags.agg(F.count(F.lit(1)).alias("rows"), F.lit(WIDTH).alias("width"))


def genre_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """``MᵀM`` of the movie-genre matrix as non-zero entries ``(i, j, count)``, both triangles."""
    g = linalg.gram_matrix(movie_flags(spark, base), GENRES, upper=False)
    return g.where(F.col("value") != 0).select(F.col("i").cast("int"), F.col("j").cast("int"), F.col("value").cast("bigint").alias("count"))


def _named(df: DataFrame, spark: SparkSession) -> DataFrame:
    return df.join(F.broadcast(_genre_names(spark, "i", "genre_i")), "i").join(F.broadcast(_genre_names(spark, "j", "genre_j")), "j")


def exact_pairs(spark: SparkSession, base: str) -> DataFrame:
    return similarity.column_similarity(movie_flags(spark, base), GENRES)


def approx_pairs(spark: SparkSession, base: str) -> DataFrame:
    return similarity.column_similarity_approx(movie_flags(spark, base), GENRES, "movie_id", THRESHOLD, SAMPLE_SEED)


def genre_similarity_exact(spark: SparkSession, base: str) -> DataFrame:
    named = _named(exact_pairs(spark, base), spark)
    return named.select("i", "j", "genre_i", "genre_j", "similarity")


def genre_similarity_dimsum(spark: SparkSession, base: str) -> DataFrame:
    return approx_pairs(spark, base)


def genre_similarity_error(spark: SparkSession, base: str) -> DataFrame:
    return similarity.similarity_error(exact_pairs(spark, base), approx_pairs(spark, base))


def genre_angular_transform(spark: SparkSession, base: str) -> DataFrame:
    e = exact_pairs(spark, base)
    return e.select("i", "j", similarity.angular(F.col("similarity")).alias("angular"))


def genre_rows(spark: SparkSession, base: str) -> DataFrame:
    """``i, values``: one 19-wide row per genre index with angular values in the upper triangle."""
    ang = genre_angular_transform(spark, base).select("i", "j", F.col("angular").alias("value"))
    return linalg.entries_to_rows(ang, WIDTH)


def genre_similarity_rows(spark: SparkSession, base: str) -> DataFrame:
    rows = genre_rows(spark, base)
    return rows.select("i", F.posexplode("values").alias("j", "value")).select("i", F.col("j").cast("int"), "value")


def genre_pca(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    rows = genre_rows(spark, base).persist()
    pc = cluster.pca_components(rows, "values", k)
    proj = cluster.project(rows, "values", pc)
    return proj.select("i", F.posexplode("projected").alias("c", "value")).select("i", F.col("c").cast("int"), "value")


def _write_clusters(spark: SparkSession, out: str | None, label: str, assigned: DataFrame, model, rows: DataFrame, vec: str) -> DataFrame:
    """Writes assignments, centres and the within-cluster sum of squares; returns the assignments."""
    out = out or scratch_path(spark, label)
    assigned.write.parquet(f"{out}/assignments")
    cluster.centres_table(spark, model).write.parquet(f"{out}/centres")
    cluster.cluster_cost(rows, vec, model.clusterCenters()).write.parquet(f"{out}/cost")
    return spark.read.parquet(f"{out}/assignments")


def genre_kmeans(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    rows = genre_rows(spark, base).persist()
    assigned, model = cluster.kmeans(rows, "i", "values", k=2, max_iter=20)
    written = _write_clusters(spark, out, "genre-kmeans", assigned, model, rows, "values")
    rows.unpersist()
    return written


def _projected_rows(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    rows = genre_rows(spark, base).persist()
    pc = cluster.pca_components(rows, "values", k)
    return cluster.project(rows, "values", pc)


def genre_pca_kmeans(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    rows = _projected_rows(spark, base)
    assigned, model = cluster.kmeans(rows, "i", "projected", k=2, max_iter=20)
    return _write_clusters(spark, out, "genre-pca-kmeans", assigned, model, rows, "projected")


def genre_bisecting_kmeans(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    rows = genre_rows(spark, base).persist()
    assigned, model = cluster.bisecting_kmeans(rows, "i", "values", k=6)
    written = _write_clusters(spark, out, "genre-bisecting", assigned, model, rows, "values")
    rows.unpersist()
    return written


def _pic(spark: SparkSession, base: str) -> DataFrame:
    approx = approx_pairs(spark, base).select(F.col("i").alias("src"), F.col("j").alias("dst"), F.col("approx").alias("weight"))
    assigned = cluster.power_iteration_clusters(approx, k=2, max_iter=5)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = assigned.join(sizes, "cluster").join(F.broadcast(_genre_names(spark, "id", "genre")), "id")
    return out.select(F.col("id").alias("i"), "genre", "cluster", "cluster_size")


def genre_power_iteration_clusters(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Two-way power iteration clustering; writes each cluster's sorted members and size."""
    out = out or scratch_path(spark, "genre-pic")
    _pic(spark, base).write.parquet(f"{out}/assignments")
    assigned = spark.read.parquet(f"{out}/assignments")
    cluster.cluster_members(assigned, "i").orderBy("size", "cluster").write.parquet(f"{out}/members")
    return assigned


def genre_cluster_members(spark: SparkSession, base: str) -> DataFrame:
    """Sorted genre indices and size of every cluster, for each clustering method.

    Methods: power iteration on the sampled similarity graph, k-means and
    PCA plus k-means with two clusters, and bisecting k-means with up to six.
    """
    rows = genre_rows(spark, base).persist()
    km, _ = cluster.kmeans(rows, "i", "values", k=2, max_iter=20)
    pc = cluster.pca_components(rows, "values", 10)
    pkm, _ = cluster.kmeans(cluster.project(rows, "values", pc), "i", "projected", k=2, max_iter=20)
    bkm, _ = cluster.bisecting_kmeans(rows, "i", "values", k=6)
    parts = [("power_iteration", _pic(spark, base)), ("kmeans", km), ("pca_kmeans", pkm), ("bisecting_kmeans", bkm)]
    out = None
    for method, assigned in parts:
        members = cluster.cluster_members(assigned.select("i", "cluster"), "i").select(
            F.lit(method).alias("method"), "cluster", "members", "size"
        )
        out = members if out is None else out.unionByName(members)
    return out


def genre_similarity_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Pairs with exact, sampled and angular values; writes totals, overlap, error and clusters."""
    out = out or scratch_path(spark, "genre-similarity")
    genre_totals(spark, base).write.parquet(f"{out}/genre_totals")
    romance_drama_overlap(spark, base).write.parquet(f"{out}/romance_drama_overlap")
    exact = exact_pairs(spark, base).persist()
    approx = approx_pairs(spark, base).persist()
    similarity.similarity_error(exact, approx).write.parquet(f"{out}/similarity_error")
    pic = _pic(spark, base)
    cluster.cluster_members(pic, "i").write.parquet(f"{out}/power_iteration_clusters")
    rows = genre_rows(spark, base).persist()
    km, km_model = cluster.kmeans(rows, "i", "values", k=2, max_iter=20)
    km.write.parquet(f"{out}/kmeans")
    cluster.cluster_cost(rows, "values", km_model.clusterCenters()).write.parquet(f"{out}/kmeans_cost")
    pc = cluster.pca_components(rows, "values", 10)
    pkm, _ = cluster.kmeans(cluster.project(rows, "values", pc), "i", "projected", k=2, max_iter=20)
    pkm.write.parquet(f"{out}/pca_kmeans")
    bkm, bkm_model = cluster.bisecting_kmeans(rows, "i", "values", k=6)
    bkm.write.parquet(f"{out}/bisecting_kmeans")
    cluster.centres_table(spark, bkm_model).write.parquet(f"{out}/bisecting_centres")
    cluster.cluster_cost(rows, "values", bkm_model.clusterCenters()).write.parquet(f"{out}/bisecting_cost")
    pairs = exact.join(approx, ["i", "j"], "left").select(
        "i", "j", F.col("similarity").alias("exact"), "approx", similarity.angular(F.col("similarity")).alias("angular")
    )
    pairs.write.parquet(f"{out}/pairs")
    for cached in (exact, approx, rows):
        cached.unpersist()
    return spark.read.parquet(f"{out}/pairs")


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
_FLAGS = "SELECT DISTINCT movie_id, " + ", ".join(GENRES) + " FROM movies"
_ENTRIES = " UNION ALL ".join(f"SELECT movie_id, {k} AS j FROM m WHERE {g} <> 0" for k, g in enumerate(GENRES))
_NAMES = "SELECT * FROM (VALUES " + ", ".join(f"({k}, '{g}')" for k, g in enumerate(GENRES)) + ") t(k, name)"
_SIM_CTES = f"""m AS ({_FLAGS}), e AS ({_ENTRIES}), nj AS (SELECT j, count(*) AS n FROM e GROUP BY j),
co AS (SELECT a.j AS i, b.j AS j, count(*) AS c FROM e a JOIN e b ON a.movie_id = b.movie_id AND a.j < b.j GROUP BY a.j, b.j),
sim AS (SELECT co.i, co.j, co.c / sqrt(ni.n * nj2.n) AS similarity FROM co JOIN nj ni ON co.i = ni.j JOIN nj nj2 ON co.j = nj2.j),
names AS ({_NAMES})"""

MOVIE_CATALOG_CLEAN_SQL = """
SELECT DISTINCT movie_id, trim(title) AS title, trim(release_date) AS release_date, trim(video_release_date) AS video_release_date,
       CASE WHEN regexp_matches(imdb_url, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN NULL
            ELSE try(url_decode(replace(imdb_url, '+', ' '))) END AS imdb_url,
       unknown, action, adventure, animation, childrens, comedy, crime, documentary, drama, fantasy, film_noir,
       horror, musical, mystery, romance, sci_fi, thriller, war, western FROM movies"""
GENRE_TOTALS_SQL = f"WITH m AS ({_FLAGS}) " + " UNION ALL ".join(
    f"SELECT '{g}' AS genre, CAST(count(*) FILTER (WHERE {g} <> 0) AS BIGINT) AS movies FROM m" for g in GENRES
)
ROMANCE_DRAMA_OVERLAP_SQL = f"WITH m AS ({_FLAGS}) SELECT CAST(count(*) FILTER (WHERE romance <> 0 AND drama <> 0) AS BIGINT) AS movies FROM m"
GENRE_MATRIX_SHAPE_SQL = f"WITH m AS ({_FLAGS}) SELECT CAST(count(*) AS BIGINT) AS rows, 19 AS width FROM m"
GENRE_COOCCURRENCE_SQL = f"""WITH m AS ({_FLAGS}), e AS ({_ENTRIES})
SELECT a.j AS i, b.j AS j, CAST(count(*) AS BIGINT) AS count FROM e a JOIN e b ON a.movie_id = b.movie_id GROUP BY a.j, b.j"""
GENRE_SIMILARITY_EXACT_SQL = f"""WITH {_SIM_CTES}
SELECT sim.i, sim.j, a.name AS genre_i, b.name AS genre_j, similarity FROM sim JOIN names a ON sim.i = a.k JOIN names b ON sim.j = b.k"""
GENRE_ANGULAR_TRANSFORM_SQL = f"""WITH {_SIM_CTES}
SELECT i, j, 2 * acos(1 - least(greatest(similarity, 0), 1)) / pi() AS angular FROM sim"""
GENRE_SIMILARITY_ROWS_SQL = f"""WITH {_SIM_CTES},
ang AS (SELECT i, j, 2 * acos(1 - least(greatest(similarity, 0), 1)) / pi() AS angular FROM sim),
ids AS (SELECT DISTINCT i FROM ang)
SELECT ids.i, CAST(k.j AS INT) AS j, coalesce(ang.angular, 0.0) AS value
FROM ids CROSS JOIN range(19) k(j) LEFT JOIN ang ON ang.i = ids.i AND ang.j = k.j"""
