"""Movie recommendations: what is compared stays small, however many years and movies a genre set has."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tablelearn.plans.recommend import UNKNOWN_APART, _nearest_movies


def test_a_genre_set_offers_few_movies_for_each_year(spark):
    # Made-up catalogue: one genre set, six movies in each of 60 years, and six of unknown year.
    years = [-1, *range(1900, 1960)]
    known = spark.range(6 * len(years)).select(
        F.col("id").alias("movie_id"), F.lit(5).alias("genres"), F.array(*map(F.lit, years))[(F.col("id") % len(years)).cast("int")].alias("year")
    )
    wanted = known.select("year", F.col("genres").alias("near"))
    got = [tuple(r) for r in _nearest_movies(known, wanted, 11).select("year", "apart", "movie_id").collect()]
    assert Counter(y for y, _, _ in got) == dict.fromkeys(years, 11)
    movies = [(i, years[i % len(years)]) for i in range(6 * len(years))]
    for year in years:
        apart = lambda made: abs(made - year) if made >= 0 and year >= 0 else UNKNOWN_APART
        assert sorted(g[1:] for g in got if g[0] == year) == sorted((apart(made), i) for i, made in movies)[:11]
