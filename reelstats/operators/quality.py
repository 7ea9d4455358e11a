"""Data-quality classification of the landed tables.

Each row gets the first status that applies.  Copies of a line are counted in
one aggregation over all columns (which doubles as the de-duplication), and
"is there a later line of the same key" is answered with a per-key maximum
joined back, never a window.  A user's ratings of one movie are dealt to one task
first, so counting copies, the maximum and the join shuffle the lines only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import AGE_BUCKETS, GENDERS, parse_rating
from reelstats.operators.skew import join_dimension

LINE = ("src_file", "line_no")


def _line_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in LINE])


def lines_with_copies(df: DataFrame) -> DataFrame:
    """One row per distinct line with ``n_copies``, how often it was loaded."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def _has_later_line(
    lines: DataFrame,
    keys: list[str],
    candidate: F.Column,
    rows_at_most: DataFrame,
) -> DataFrame:
    """Flag lines for which a candidate line with the same keys comes later.

    One aggregation gives each key's last candidate line and its number of
    lines; the counts let the join split hot keys without another pass.
    """
    per_key = lines.groupBy(*keys).agg(
        F.max(F.when(candidate, _line_struct())).alias("__last"),
        F.count(F.lit(1)).alias("n"),
    )
    joined = join_dimension(
        lines,
        per_key.select(*keys, "__last"),
        keys,
        "left",
        key_counts=per_key.select(*keys, "n"),
        rows_at_most=rows_at_most,
    )
    return joined.withColumn(
        "__later", F.coalesce(F.col("__last") > _line_struct(), F.lit(False))
    ).drop("__last")


def classify_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct rating lines with ``n_copies`` and their quality ``status``.

    Statuses, first applying: null_movie (missing or empty movie id),
    invalid_rating, out_of_range (outside 1..5), rerated (a later line has the
    same user and movie and a valid rating), ok.  Extra copies of a line are
    reported separately as repeated_line.
    """
    has_movie = F.coalesce(F.col("movie_id") != "", F.lit(False))
    # Lines without a movie are never compared, so any task can take them.
    spread = F.when(has_movie, F.lit(0)).otherwise(F.xxhash64(*LINE))
    keys = ["user_id", "movie_id", "__spread"]
    lines = lines_with_copies(ratings.withColumn("__spread", spread).repartition(*keys)).withColumn(
        "__value", parse_rating("rating")
    )
    last = lines.where(F.col("__value").isNotNull() & has_movie).groupBy(*keys).agg(F.max(_line_struct()).alias("__last"))
    flagged = lines.join(last, keys, "left").withColumn("__later", F.coalesce(F.col("__last") > _line_struct(), F.lit(False)))
    status = (
        F.when(F.col("movie_id").isNull() | (F.col("movie_id") == ""), F.lit("null_movie"))
        .when(F.col("__value").isNull(), F.lit("invalid_rating"))
        .when((F.col("__value") < 1) | (F.col("__value") > 5), F.lit("out_of_range"))
        .when(F.col("__later"), F.lit("rerated"))
        .otherwise(F.lit("ok"))
    )
    return flagged.withColumn("status", status).drop("__value", "__later", "__last", "__spread")


def classify_profiles(users: DataFrame) -> DataFrame:
    """Distinct users lines with ``n_copies`` and their quality ``status``.

    Statuses, first applying: bad_gender (not exactly 'F' or 'M'), bad_age
    (not exactly one of the age buckets), superseded (the same user has a
    later line), ok.  Extra copies are reported as repeated_line.
    """
    lines = lines_with_copies(users)
    flagged = _has_later_line(lines, ["user_id"], F.lit(True), rows_at_most=users)
    status = (
        F.when(~F.coalesce(F.col("gender").isin(*GENDERS), F.lit(False)), F.lit("bad_gender"))
        .when(~F.coalesce(F.col("age").isin(*AGE_BUCKETS), F.lit(False)), F.lit("bad_age"))
        .when(F.col("__later"), F.lit("superseded"))
        .otherwise(F.lit("ok"))
    )
    return flagged.withColumn("status", status).drop("__later")


def status_rows(classified: DataFrame) -> DataFrame:
    """Expand classified lines into (status, weight) rows, copies included.

    Each distinct line stands for one row of its own status; a line loaded n
    times adds n - 1 rows of status repeated_line.
    """
    outcomes = F.array(
        F.struct(F.col("status"), F.lit(1).cast("bigint").alias("weight")),
        F.struct(F.lit("repeated_line").alias("status"), (F.col("n_copies") - 1).alias("weight")),
    )
    others = [c for c in classified.columns if c != "status"]
    return classified.select(*others, F.inline(outcomes)).where(F.col("weight") > 0)


def rating_quality_report(ratings: DataFrame) -> DataFrame:
    """Rows of the rating history per quality status."""
    rows = status_rows(classify_ratings(ratings))
    return rows.groupBy("status").agg(F.sum("weight").alias("n_rows"))


def profile_quality_report(users: DataFrame) -> DataFrame:
    """Rows and distinct users of the profile table per quality status."""
    rows = status_rows(classify_profiles(users))
    per_user = rows.groupBy("status", "user_id").agg(F.sum("weight").alias("w"))
    return per_user.groupBy("status").agg(
        F.sum("w").alias("n_rows"), F.count(F.lit(1)).alias("n_users")
    )


def catalogue_quality_report(movies: DataFrame) -> DataFrame:
    """Catalogue ids whose title lookup breaks or depends on which line wins.

    One row per movie id with several distinct lines, or whose last line has a
    missing (null or empty) title or one with leading or trailing spaces.
    """
    distinct = movies.select("movie_id", "title", "src_file", "line_no").distinct()
    per_movie = distinct.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.max(F.struct(*[F.col(c) for c in LINE], F.col("title"))).alias("__last"),
    )
    problem = (
        F.when(F.col("last_title").isNull() | (F.col("last_title") == ""), F.lit("missing"))
        .when(F.col("last_title") != F.btrim("last_title", F.lit(" ")), F.lit("spaces"))
    )
    return (
        per_movie.withColumn("last_title", F.col("__last.title"))
        .withColumn("title_problem", problem)
        .where((F.col("n_versions") > 1) | F.col("title_problem").isNotNull())
        .select("movie_id", "n_versions", "last_title", "title_problem")
    )


def rating_quarantine(ratings: DataFrame) -> DataFrame:
    """Rating lines with a status other than ok, with how many rows each stands for."""
    rows = status_rows(classify_ratings(ratings)).where(F.col("status") != "ok")
    return rows.select(
        "src_file", "line_no", "user_id", "movie_id", "rating", "ts", "status",
        F.col("weight").alias("n_rows"),
    )
