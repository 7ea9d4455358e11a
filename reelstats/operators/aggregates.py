"""Per-movie and per-user aggregates over valid rating lines.

Every aggregate is a plain ``groupBy().agg()`` so Spark computes partial
results map-side; a hot movie or user shuffles one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def agg_avg_rating(valid: DataFrame, key: str = "movie_id") -> DataFrame:
    """Mean rating and rating count per key, no rounding, no minimum count.

    Sums are taken as 64-bit integers, so a sum of 32-bit ratings cannot wrap.
    """
    return valid.groupBy(key).agg(
        (F.sum(F.col("rating").cast("bigint")) / F.count("rating")).alias("avg_rating"),
        F.count("rating").alias("n_ratings"),
    )


def movie_rating_summary(valid: DataFrame) -> DataFrame:
    """Per movie: lines, distinct raters, mean, lowest and highest rating.

    Distinct raters are counted in two aggregation levels, first per (movie,
    user) and then per movie, so no row is duplicated for a distinct count and
    both levels combine map-side even for a hot movie.
    """
    per_pair = valid.groupBy("movie_id", "user_id").agg(
        F.count("rating").alias("n"),
        F.sum(F.col("rating").cast("bigint")).alias("s"),
        F.min("rating").alias("lo"),
        F.max("rating").alias("hi"),
    )
    return per_pair.groupBy("movie_id").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_raters"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
        F.min("lo").alias("min_rating"),
        F.max("hi").alias("max_rating"),
    )


def user_rating_summary(valid: DataFrame) -> DataFrame:
    """Per user: lines, distinct movies, mean rating, first and last rating time."""
    per_pair = valid.groupBy("user_id", "movie_id").agg(
        F.count("rating").alias("n"),
        F.sum(F.col("rating").cast("bigint")).alias("s"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
    )
    return per_pair.groupBy("user_id").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_movies"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
        F.min("first").alias("first_ts"),
        F.max("last").alias("last_ts"),
    )


def rating_histogram(valid: DataFrame) -> DataFrame:
    """Per (movie, rating value): the number of lines and their share of the movie.

    The counts are aggregated first (combined map-side, so a hot movie ships
    one partial row per value and task); the movie totals are then a window
    over those few rows per movie, never over the raw lines.
    """
    counts = valid.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n_rows"))
    per_movie = Window.partitionBy("movie_id")
    return counts.select(
        "movie_id",
        "rating",
        "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(per_movie)).alias("share"),
    )
