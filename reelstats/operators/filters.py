"""Row filters of the two classic jobs: gender cohort, one movie, a threshold.

Parameters are bound as literals so Catalyst can push the plain comparisons
into the Parquet scan.  Ids are compared as text: '010' is not movie '10'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import parse_rating


def filter_gender(users: DataFrame, gender: str = "F") -> DataFrame:
    """Profile rows whose gender equals ``gender`` exactly (case, spaces count)."""
    return users.where(F.col("gender") == F.lit(gender))


def filter_movie(ratings: DataFrame, movie_id: str = "10") -> DataFrame:
    """Ratings of one movie; the id is compared as text."""
    return ratings.where(F.col("movie_id") == F.lit(str(movie_id)))


def filter_min_rating(ratings: DataFrame, min_rating: int = 4) -> DataFrame:
    """Rows with a valid rating of at least ``min_rating``; rating becomes an int.

    The range is not checked, so '6' and '10' pass a threshold of 4.
    """
    return ratings.withColumn("rating", parse_rating("rating")).where(
        F.col("rating") >= F.lit(int(min_rating))
    )


def project_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Narrow rows to the named columns, e.g. ratings to (movie_id, rating).

    A plain projection: Catalyst prunes the other columns from the scan.
    """
    return df.select(*columns)


def cohort_ids(users: DataFrame, gender: str = "F") -> DataFrame:
    """The user ids with at least one profile row of the given gender."""
    return filter_gender(users, gender).select("user_id")
