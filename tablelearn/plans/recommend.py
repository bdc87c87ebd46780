"""Movie recommendations by shared genres.

How alike two movies are depends only on their genre sets, and their order among
equals only on release years and ids.  So genre sets are compared instead of
movies, and only the closest sets that together hold enough movies stay candidates.
Each candidate set then offers, for a release year, its few movies nearest to that
year.  No movie is paired with all others, and no list of years with another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.sources.movies import GENRES
from tablelearn.tables import read_table

#: Divisible by every possible number of genres, 1 to 19, so that similarities compare as integers.
COMMON = 232792560
#: Further apart than any two years of four digits: an unknown year comes last.
UNKNOWN_APART = 10000
#: Tasks that share the joins.  Their inputs are small and their results are not, so sizes seen by Spark would leave them in one task.
TASKS = 96


def _candidate_sets(sets: DataFrame, k: int) -> DataFrame:
    """The closest genre sets of every set, until closer ones hold more than ``k`` movies: genres, near, shared and closeness.

    ``sets`` has genres, as bits, and movies.  All pairs of sets are gone through twice and never kept: first to count
    the movies at each closeness, then to pick the sets that are close enough.
    """
    other = F.broadcast(sets.select(F.col("genres").alias("near"), F.col("movies").alias("held")))
    shared = F.bit_count(F.col("genres").bitwiseAND(F.col("near")))
    closeness = F.expr(f"bit_count(genres & near) * bit_count(genres & near) * ({COMMON}L div bit_count(near))")
    spread = sets.repartition(TASKS, "genres")
    levels = spread.join(other, shared > 0).groupBy("genres", closeness.alias("closeness")).agg(F.sum("held").alias("held"))
    closer = Window.partitionBy("genres").orderBy(F.desc("closeness")).rowsBetween(Window.unboundedPreceding, -1)
    enough = levels.withColumn("before", F.coalesce(F.sum("held").over(closer), F.lit(0))).where(F.col("before") <= k)
    least = enough.groupBy("genres").agg(F.min("closeness").alias("least"))
    return least.join(other, (shared > 0) & (closeness >= F.col("least"))).select("genres", "near", shared.alias("shared"), closeness.alias("closeness"))


def _nearest(shelf: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """For each year of ``asked``, the first ``k`` movies of one genre set by distance from it, then by id."""
    shelf = shelf.take(pc.sort_indices(shelf, [("movie_id", "ascending")], null_placement="at_start"))
    made, years = shelf["made"].to_numpy(), asked["year"].to_numpy()
    places, distances = [np.empty(0, np.int64)], [np.empty(0, np.int16)]
    for year in years:
        apart = np.where((made >= 0) & (year >= 0), np.abs(made - year), UNKNOWN_APART).astype(np.int16)
        places.append(np.argsort(apart, kind="stable")[:k])
        distances.append(apart[places[-1]])
    row = np.repeat(np.arange(len(years)), [len(p) for p in places[1:]])
    found = asked.select(["near", "year"]).take(row)
    return found.append_column("apart", pa.array(np.concatenate(distances), pa.int32())).append_column("movie_id", shelf["movie_id"].take(np.concatenate(places)))


def _nearest_movies(known: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """The first ``k`` movies of a genre set by distance from a year, for each near and year of ``wanted``: near, year, apart and movie_id."""
    first = Window.partitionBy("genres", "year").orderBy("movie_id")
    cells = known.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k)
    shelves = cells.select(F.col("genres").alias("near"), F.col("year").alias("made"), "movie_id").repartition(TASKS, "near").groupBy("near")
    asked = wanted.select("near", "year").distinct().repartition(TASKS, "near").groupBy("near")
    kind = dict(known.dtypes)["movie_id"]
    return shelves.cogroup(asked).applyInArrow(lambda shelf, years: _nearest(shelf, years, k), f"near int, year int, apart int, movie_id {kind}")


def recommend_movies(movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` other movies most like each movie: movie_id, rank, recommended_id and similarity.

    Similarity is the cosine of the genre flags.  Ties go to the nearest release
    year, an unknown one last, then to the smallest movie_id.  Movies without genres
    have no rows.
    """
    genres = sum((F.when(F.coalesce(F.col(g), F.lit(0)) != 0, 1 << i).otherwise(0) for i, g in enumerate(GENRES)), F.lit(0))
    year = F.coalesce(F.regexp_extract("release_date", r"([0-9]{4})\s*$", 1).try_cast("int"), F.lit(-1))
    known = movies.select("movie_id", genres.alias("genres"), year.alias("year")).where("genres != 0").distinct()

    pairs = _candidate_sets(known.groupBy("genres").agg(F.count(F.lit(1)).alias("movies")), k)
    wanted = known.select("genres", "year").distinct().join(pairs, "genres")
    offers = _nearest_movies(known, wanted, k + 1).repartition(TASKS, "near", "year")
    offered = wanted.repartition(TASKS, "near", "year").join(offers, ["near", "year"])
    similarity = F.col("shared") / F.sqrt(F.bit_count("genres") * F.bit_count("near"))
    found = offered.select("genres", "year", "closeness", similarity.alias("similarity"), "apart", "movie_id")
    best = Window.partitionBy("genres", "year").orderBy(F.desc("closeness"), "apart", "movie_id")
    top = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    lists = top.groupBy("genres", "year").agg(F.sort_array(F.collect_list(F.struct("place", "movie_id", "similarity"))).alias("all"))

    answered = known.join(lists, ["genres", "year"])
    others = F.slice(F.filter("all", lambda m: m["movie_id"] != F.col("movie_id")), 1, k)
    ranked = answered.select("movie_id", F.posexplode(others).alias("at", "m"))
    return ranked.select("movie_id", (F.col("at") + 1).alias("rank"), F.col("m.movie_id").alias("recommended_id"), "m.similarity")


def movie_recommendation_job(spark: SparkSession, base: str) -> DataFrame:
    """Ten recommendations for every movie of the catalogue."""
    return recommend_movies(read_table(spark, base, "movies").select("movie_id", "title", "release_date", *GENRES))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
MOVIE_RECOMMENDATION_JOB_SQL = f"""
WITH m AS (
  SELECT DISTINCT movie_id, [{', '.join(f'coalesce({g}, 0) <> 0' for g in GENRES)}] AS f,
         try_cast(regexp_extract(release_date, '([0-9]{{4}})\\s*$', 1) AS INT) AS y
  FROM movies),
n AS (SELECT *, len(list_filter(f, lambda x: x)) AS n FROM m WHERE list_contains(f, true)),
p AS (
  SELECT a.movie_id, b.movie_id AS recommended_id, a.n AS n, b.n AS bn, abs(a.y - b.y) AS apart,
         len(list_filter(list_zip(a.f, b.f), lambda x: x[1] AND x[2])) AS shared
  FROM n a JOIN n b ON a.movie_id <> b.movie_id)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY shared * shared * ({COMMON} // bn) DESC, apart NULLS LAST, recommended_id) AS INT) AS rank,
       recommended_id, shared / sqrt(n * bn) AS similarity
FROM p WHERE shared > 0 QUALIFY rank <= 10"""
