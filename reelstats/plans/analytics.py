"""Analytic jobs over the rating history beyond the two classic questions.

Each job reads the landed tables from a data folder and returns a lazy
DataFrame.  Profiles enter through each user's last row and titles through
each movie's last catalogue line, so no join can fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.aggregates import (
    agg_avg_rating,
    movie_rating_summary,
    rating_histogram,
    user_rating_summary,
)
from reelstats.operators.latest import dedup_dimension, latest_titles
from reelstats.operators.lines import distinct_lines, valid_rating_rows, valid_ratings
from reelstats.operators.sampling import sample_lines
from reelstats.operators.sketches import approx_distinct_raters, approx_median_rating, popular_movies
from reelstats.operators.skew import join_dimension
from reelstats.operators.topk import top_k_per_group
from reelstats.functions import parse_rating, utc_day
from reelstats.sources import tables

RATING_COLUMNS = ["user_id", "movie_id", "rating", "src_file", "line_no"]


def _valid(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    ratings = tables.load_ratings(spark, data_dir).select(*RATING_COLUMNS, *extra)
    return valid_ratings(ratings)


def _current_gender(users: DataFrame) -> DataFrame:
    return dedup_dimension(users.select("user_id", "gender", "src_file", "line_no")).select(
        "user_id", "gender"
    )


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie: lines, distinct raters, mean, min, max, and the latest title."""
    summary = movie_rating_summary(valid_ratings(ratings.select(*RATING_COLUMNS)))
    titles = latest_titles(movies).select("movie_id", "title")
    return summary.join(titles, on="movie_id", how="left").select(
        "movie_id", "title", "n_ratings", "n_raters", "avg_rating", "min_rating", "max_rating"
    )


def fan_counts(ratings: DataFrame, users: DataFrame, min_rating: int = 4) -> DataFrame:
    """Per movie: fan ratings, distinct fans, and distinct fans by current gender.

    Fans are first reduced to one row per (movie, user) with a line count;
    only those pairs meet the profiles, then a second aggregation counts them.
    """
    valid = valid_ratings(ratings.select(*RATING_COLUMNS))
    pairs = (
        valid.where(F.col("rating") >= F.lit(int(min_rating)))
        .groupBy("movie_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    with_gender = join_dimension(pairs, _current_gender(users), "user_id", "left", rows_at_most=users)
    return with_gender.groupBy("movie_id").agg(
        F.sum("n").alias("n_fan_ratings"),
        F.count(F.lit(1)).alias("n_fans"),
        F.count(F.when(F.col("gender") == F.lit("F"), F.lit(1))).alias("n_female_fans"),
        F.count(F.when(F.col("gender") == F.lit("M"), F.lit(1))).alias("n_male_fans"),
    )


def gender_rating_gap(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Per movie rated by both: mean rating of female and of male raters, and the gap."""
    valid = valid_rating_rows(ratings.select(*RATING_COLUMNS))
    genders = _current_gender(users).where(F.col("gender").isin("F", "M"))
    rated = join_dimension(valid, genders, "user_id", "inner", rows_at_most=users, distinct=True)
    value = F.col("rating").cast("bigint")
    is_f, is_m = F.col("gender") == F.lit("F"), F.col("gender") == F.lit("M")
    per_movie = rated.groupBy("movie_id").agg(
        F.sum(F.when(is_f, value)).alias("s_f"),
        F.count(F.when(is_f, F.lit(1))).alias("n_female"),
        F.sum(F.when(is_m, value)).alias("s_m"),
        F.count(F.when(is_m, F.lit(1))).alias("n_male"),
    )
    return (
        per_movie.where((F.col("n_female") > 0) & (F.col("n_male") > 0))
        .withColumn("avg_female", F.col("s_f") / F.col("n_female"))
        .withColumn("avg_male", F.col("s_m") / F.col("n_male"))
        .select(
            "movie_id",
            "avg_female",
            "avg_male",
            (F.col("avg_female") - F.col("avg_male")).alias("gap"),
            "n_female",
            "n_male",
        )
    )


def orphan_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating lines whose user has no profile row or whose movie is not catalogued.

    The known ids are reduced to distinct keys and joined with a marker, so
    each line is looked up once per table whatever the table's repeats.
    """
    lines = ratings.select("user_id", "movie_id", "src_file", "line_no")
    known_users = users.select("user_id").distinct().withColumn("__user", F.lit(True))
    known_movies = movies.select("movie_id").distinct().withColumn("__movie", F.lit(True))
    with_users = join_dimension(lines, known_users, "user_id", "left", rows_at_most=users, distinct=True)
    flagged = (
        join_dimension(with_users, known_movies, "movie_id", "left", rows_at_most=movies)
        .select(
            "src_file",
            "line_no",
            "user_id",
            "movie_id",
            F.col("__user").isNull().alias("no_user"),
            F.col("__movie").isNull().alias("no_movie"),
        )
    )
    return flagged.where(F.col("no_user") | F.col("no_movie"))


def movie_rating_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie rating summary with titles."""
    return movie_rating_stats(tables.load_ratings(spark, data_dir), tables.load_movies(spark, data_dir))


def fan_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan ratings and distinct fans per movie, split by gender."""
    return fan_counts(tables.load_ratings(spark, data_dir), tables.load_users(spark, data_dir))


def gender_rating_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female versus male mean rating per movie."""
    return gender_rating_gap(tables.load_ratings(spark, data_dir), tables.load_users(spark, data_dir))


def user_rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user activity over valid rating lines."""
    return user_rating_summary(_valid(spark, data_dir, ("ts",)))


def orphan_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines that point at no profile or no catalogue entry."""
    return orphan_ratings(
        tables.load_ratings(spark, data_dir),
        tables.load_users(spark, data_dir),
        tables.load_movies(spark, data_dir),
    )


def _score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = tables.load_ratings(spark, data_dir).select("movie_id", "rating", "src_file", "line_no")
    return valid_ratings(ratings)


def rating_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of rating values per movie."""
    return rating_histogram(_score_lines(spark, data_dir))


def approx_distinct_raters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie from a HyperLogLog sketch.

    Copies of a line do not change a distinct count, so the sketch reads the
    valid rows directly and skips the line de-duplication shuffle.
    """
    rows = tables.load_ratings(spark, data_dir).select("user_id", "movie_id", "rating")
    valid_rows = rows.where(parse_rating("rating").isNotNull() & F.col("movie_id").isNotNull())
    return approx_distinct_raters(valid_rows)


def approx_median_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median rating per movie from a quantile summary."""
    return approx_median_rating(_score_lines(spark, data_dir))


def approx_popular_movies_job(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Movies with at least one percent of all rating lines, with estimated counts."""
    lines = distinct_lines(
        tables.load_ratings(spark, data_dir).select("movie_id", "src_file", "line_no")
    ).where(F.col("movie_id").isNotNull())
    return popular_movies(lines, min_share)


def sample_ratings_job(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible one-percent sample of rating lines."""
    ratings = tables.load_ratings(spark, data_dir).select(
        "user_id", "movie_id", "rating", "ts", "src_file", "line_no"
    )
    return sample_lines(ratings, fraction, seed)


# Catalogue value meaning "no genre": such movies belong to no genre ranking.
NO_GENRES = "(no genres listed)"


def genre_top_movies(ratings: DataFrame, movies: DataFrame, k: int = 5) -> DataFrame:
    """The k best-rated movies of each genre, over all raters.

    Genres come from each movie's last catalogue line, split on '|'; a movie
    listed under a genre twice counts once.  Scores are the mean valid
    rating per movie, ties by movie id as text.  The per-genre ranking is a
    window that Spark trims to k rows per genre before the shuffle.
    """
    lines = valid_ratings(ratings.select("movie_id", "rating", "src_file", "line_no"))
    scores = agg_avg_rating(lines).select("movie_id", "avg_rating")
    catalogue = latest_titles(movies, ("title", "genres"))
    genres = (
        catalogue.where(F.col("genres").isNotNull() & (F.col("genres") != F.lit(NO_GENRES)))
        .select("movie_id", "title", F.explode(F.split("genres", r"\|")).alias("genre"))
        .where(F.col("genre") != F.lit(""))
        .distinct()
    )
    ranked = top_k_per_group(genres.join(scores, on="movie_id", how="inner"), "genre", k)
    return ranked.select("genre", "pos", "movie_id", "title", "avg_rating")


def movie_ratings_timeline(ratings: DataFrame) -> DataFrame:
    """Per movie and calendar month of the event time (UTC): lines and mean rating.

    Months are computed from whole days since the epoch, so the result does
    not depend on the session time zone.  Lines without ts, or with one that is no
    date of the years 1 to 9999, are left out.
    """
    lines = valid_ratings(ratings.select("movie_id", "rating", "ts", "src_file", "line_no"))
    dated = lines.withColumn("month", F.trunc(utc_day(), "month")).where(F.col("month").isNotNull())
    return dated.groupBy("movie_id", "month").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        (F.sum(F.col("rating").cast("bigint")) / F.count(F.lit(1))).alias("avg_rating"),
    )


def user_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Users by month of first rating, and how many rate again n months later.

    Activity is reduced to distinct (user, month) pairs first, so a very
    active user adds at most one row per month; each user's first month is a
    per-user minimum over those pairs.
    """
    lines = valid_ratings(ratings.select("user_id", "movie_id", "rating", "ts", "src_file", "line_no"))
    months = lines.select("user_id", F.trunc(utc_day(), "month").alias("month"))
    active = months.where(F.col("month").isNotNull()).distinct()
    first = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    offsets = active.join(first, on="user_id").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "user_id",
    )
    return offsets.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("n_users"))


# Length of the recent window of the drift report, in days before the last rating.
RECENT_DAYS = 90


def movie_rating_drift(ratings: DataFrame) -> DataFrame:
    """Per movie: mean rating in the last 90 days of the history against before.

    The cut is the latest ts of all valid lines minus 90 days, a scalar
    subquery; lines with ts after the cut are recent.  Only movies with both
    recent and earlier lines are reported; drift = recent mean - earlier mean.
    """
    lines = valid_ratings(ratings.select("movie_id", "rating", "ts", "src_file", "line_no")).where(
        F.col("ts").isNotNull()
    )
    cut = lines.agg(F.max("ts")).scalar() - F.lit(RECENT_DAYS * 86400)
    recent = F.col("ts") > cut
    value = F.col("rating").cast("bigint")
    per_movie = lines.groupBy("movie_id").agg(
        F.count(F.when(recent, F.lit(1))).alias("n_recent"),
        F.sum(F.when(recent, value)).alias("s_recent"),
        F.count(F.when(~recent, F.lit(1))).alias("n_earlier"),
        F.sum(F.when(~recent, value)).alias("s_earlier"),
    )
    return (
        per_movie.where((F.col("n_recent") > 0) & (F.col("n_earlier") > 0))
        .withColumn("avg_recent", F.col("s_recent") / F.col("n_recent"))
        .withColumn("avg_earlier", F.col("s_earlier") / F.col("n_earlier"))
        .select(
            "movie_id",
            "n_recent",
            "avg_recent",
            "n_earlier",
            "avg_earlier",
            (F.col("avg_recent") - F.col("avg_earlier")).alias("drift"),
        )
    )


def user_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of raters by month of their first rating."""
    return user_cohort_retention(tables.load_ratings(spark, data_dir))


def movie_rating_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies' recent mean rating against their earlier mean."""
    return movie_rating_drift(tables.load_ratings(spark, data_dir))


def genre_top_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best-rated movies per genre of the catalogue."""
    return genre_top_movies(tables.load_ratings(spark, data_dir), tables.load_movies(spark, data_dir))


def movie_ratings_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rating count and mean per movie."""
    return movie_ratings_timeline(tables.load_ratings(spark, data_dir))
