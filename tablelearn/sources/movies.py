"""Movie catalogue cleaning: one row per movie, trimmed text, decoded title URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The 19 genre flag columns, in table order.
GENRES = [
    "unknown", "action", "adventure", "animation", "childrens", "comedy", "crime", "documentary", "drama",
    "fantasy", "film_noir", "horror", "musical", "mystery", "romance", "sci_fi", "thriller", "war", "western",
]
TEXT_COLUMNS = ["title", "release_date", "video_release_date"]


def decode_url(col: str) -> F.Column:
    """UTF-8 percent-decoding with ``+`` as a space; an invalid escape gives null."""
    return F.try_url_decode(F.col(col))


def clean_movies(movies: DataFrame) -> DataFrame:
    """Exact repeats once, text trimmed, ``imdb_url`` decoded; flags unchanged."""
    unique = movies.distinct()
    cols = []
    for c in movies.columns:
        if c in TEXT_COLUMNS:
            cols.append(F.regexp_replace(c, r"^\s+|\s+$", "").alias(c))
        elif c == "imdb_url":
            cols.append(decode_url(c).alias(c))
        else:
            cols.append(F.col(c))
    return unique.select(*cols)
