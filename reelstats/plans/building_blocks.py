"""The building blocks of the classic jobs, each runnable on its own.

Every function takes a Spark session and a data folder holding the landed
tables and returns a lazy DataFrame; the plans are the same operators the
end-to-end jobs are made of, so each step can be inspected and timed alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.aggregates import agg_avg_rating
from reelstats.operators.filters import (
    cohort_ids,
    filter_gender,
    filter_min_rating,
    filter_movie,
    project_columns,
)
from reelstats.operators.joins import join_broadcast_users, join_titles, lines_of_cohort
from reelstats.operators.latest import dedup_dimension, dedup_rating_per_user
from reelstats.operators.lines import distinct_lines, valid_rating_rows, valid_ratings
from reelstats.operators.ordering import with_global_position
from reelstats.operators.topk import top_k, top_k_distinct_scores
from reelstats.sources import tables

RATING_COLUMNS = ["user_id", "movie_id", "rating", "src_file", "line_no"]


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_ratings(spark, data_dir).select(*RATING_COLUMNS)


SCORE_COLUMNS = ["movie_id", "rating", "src_file", "line_no"]


def _score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating lines with only the columns a per-movie score needs.

    Copies of a line are equal in every column, so de-duplicating this
    narrow projection is exact and shuffles fewer bytes.
    """
    return valid_ratings(tables.load_ratings(spark, data_dir).select(*SCORE_COLUMNS))


def movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid rating per movie over all raters (the scores of the top-k jobs)."""
    return agg_avg_rating(_score_lines(spark, data_dir)).select("movie_id", "avg_rating")


def project_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating lines, counted once, narrowed to (movie_id, rating)."""
    return project_columns(_score_lines(spark, data_dir), "movie_id", "rating")


def filter_gender_job(spark: SparkSession, data_dir: str, gender: str = "F") -> DataFrame:
    """Profile rows of one gender, compared exactly."""
    users = tables.load_users(spark, data_dir)
    return filter_gender(users, gender).select("user_id", "gender", "age", "src_file", "line_no")


def filter_movie_job(spark: SparkSession, data_dir: str, movie_id: str = "10") -> DataFrame:
    """Rating rows of one movie id, compared as text, rating kept raw."""
    return filter_movie(_ratings(spark, data_dir), movie_id)


def filter_min_rating_job(spark: SparkSession, data_dir: str, min_rating: int = 4) -> DataFrame:
    """Rating rows with a valid integer rating of at least ``min_rating``."""
    return filter_min_rating(_ratings(spark, data_dir), min_rating)


def join_semi_cohort_job(spark: SparkSession, data_dir: str, gender: str = "F") -> DataFrame:
    """Rating lines by users with a profile row of ``gender``, counted once."""
    users = tables.load_users(spark, data_dir)
    lines = lines_of_cohort(_ratings(spark, data_dir), users, cohort_ids(users, gender))
    return lines.select("src_file", "line_no", "movie_id", "rating")


def join_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per movie with the title of its last catalogue line."""
    scores = movie_scores(spark, data_dir)
    titled = join_titles(scores, tables.load_movies(spark, data_dir))
    return titled.select("movie_id", "title", "avg_rating")


def join_broadcast_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating line with the gender and age of the rater's last profile."""
    joined = join_broadcast_users(_ratings(spark, data_dir), tables.load_users(spark, data_dir), distinct=True)
    return joined.select("src_file", "line_no", "user_id", "movie_id", "rating", "gender", "age")


def agg_avg_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and number of valid lines per movie."""
    return agg_avg_rating(_score_lines(spark, data_dir))


def dedup_rating_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's last valid rating line in file order.

    Copies of a line cannot change which line is last, so no line
    de-duplication runs before the per-user aggregation.
    """
    return dedup_rating_per_user(valid_rating_rows(_ratings(spark, data_dir))).select(
        "user_id", "movie_id", "rating", "src_file", "line_no"
    )


def dedup_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's last profile row in file order, all columns."""
    return dedup_dimension(tables.load_users(spark, data_dir))


def top_k_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k best movies over all raters, ties by movie id as text."""
    return top_k(movie_scores(spark, data_dir), k).select("pos", "movie_id", "avg_rating").orderBy("pos")


def top_k_distinct_scores_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k highest distinct scores, each with the greatest movie id holding it."""
    best = top_k_distinct_scores(movie_scores(spark, data_dir), k)
    return best.select("avg_rating", "movie_id").orderBy(F.col("avg_rating").desc())


def sort_by_text_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per movie id, in binary text order of the id, with positions."""
    lines = distinct_lines(_ratings(spark, data_dir).select("movie_id", "src_file", "line_no"))
    counts = (
        lines.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return with_global_position(counts, ["movie_id"]).select("pos", "movie_id", "n_rows")
