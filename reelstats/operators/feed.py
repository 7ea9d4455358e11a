"""Validation and parsing of delivered feed lines.

A delivered line is cleaned (one leading byte-order mark and one trailing
carriage return removed), split on '::' and checked against its layout.  The
first applying reason wins:

    redelivered  an earlier delivery holds the same (src_file, line_no)
    blank        empty or only spaces
    header       a users line whose first field is 'UserID'
    short        fewer fields than the layout needs (ratings 3, users 3, movies 2)
    bad_id       first field (or second, for ratings) is not ASCII digits
    bad_rating   ratings field 3, without surrounding spaces, is not an integer
    empty_title  movies field 2 is empty

A line with no reason is accepted.  The earliest delivery of each line comes from
a window over its deliveries, so the feed is read and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import (
    MIN_FIELDS,
    USERS_HEADER_FIELD,
    clean_line,
    field,
    is_blank,
    is_digits,
    parse_int,
    split_fields,
)

LINE = ["src_file", "line_no"]


def _needed_fields() -> Column:
    expr = None
    for feed, n in MIN_FIELDS.items():
        cond = F.col("feed") == F.lit(feed)
        expr = F.when(cond, F.lit(n)) if expr is None else expr.when(cond, F.lit(n))
    return expr


def with_fields(feed: DataFrame) -> DataFrame:
    """Add ``clean`` (the cleaned line) and ``fields`` (its '::' fields)."""
    return feed.withColumn("clean", clean_line("line")).withColumn(
        "fields", split_fields("clean")
    )


def with_first_arrival(feed: DataFrame) -> DataFrame:
    """Add ``first_arrival``: the earliest arrived_at of the row's line."""
    return feed.withColumn("first_arrival", F.min("arrived_at").over(Window.partitionBy(*LINE)))


def reason_expr() -> Column:
    """The rejection reason of a row carrying ``clean``, ``fields``, ``first_arrival``."""
    fields = F.col("fields")
    f1, f2, f3 = field(fields, 1), field(fields, 2), field(fields, 3)
    is_ratings = F.col("feed") == F.lit("ratings")
    return (
        F.when(F.col("arrived_at") > F.col("first_arrival"), F.lit("redelivered"))
        .when(is_blank("clean"), F.lit("blank"))
        .when((F.col("feed") == F.lit("users")) & (f1 == F.lit(USERS_HEADER_FIELD)), F.lit("header"))
        .when(F.size(fields) < _needed_fields(), F.lit("short"))
        .when(~is_digits(f1) | (is_ratings & ~is_digits(f2)), F.lit("bad_id"))
        .when(is_ratings & parse_int(f3).isNull(), F.lit("bad_rating"))
        .when((F.col("feed") == F.lit("movies")) & (f2 == F.lit("")), F.lit("empty_title"))
    )


def classify_feed_lines(feed: DataFrame) -> DataFrame:
    """Every delivered row with ``accepted``, ``reason`` and its parsed ``fields``."""
    rows = with_fields(with_first_arrival(feed))
    reason = reason_expr()
    return rows.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def validate_feed_lines(feed: DataFrame) -> DataFrame:
    """One row per delivered row: accepted or rejected, with the reason."""
    return classify_feed_lines(feed).select(
        "src_file", "line_no", "arrived_at", "feed", "accepted", "reason"
    )


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Rejected rows with their raw text and reason."""
    return (
        classify_feed_lines(feed)
        .where(~F.col("accepted"))
        .select("src_file", "line_no", "arrived_at", "feed", "line", "reason")
    )


def feed_quality_report(feed: DataFrame) -> DataFrame:
    """Per delivered file and outcome: the number of rows, layout and first arrival.

    One aggregation per (file, reason) gives the counts; the file's layout
    and first arrival cover all its rows, so they are the minimum over the
    file's few outcome rows, a window over the aggregated table.
    """
    counts = classify_feed_lines(feed).groupBy("src_file", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("feed").alias("__feed"),
        F.min("arrived_at").alias("__first"),
    )
    per_file = Window.partitionBy("src_file")
    return counts.select(
        "src_file",
        "reason",
        F.min("__feed").over(per_file).alias("feed"),
        "n_lines",
        F.min("__first").over(per_file).alias("first_arrival"),
    )


def parse_accepted_ratings(classified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Accepted ratings rows as typed columns; one row per line (first delivery).

    ``extra`` names further columns of the input to carry along.
    """
    fields = F.col("fields")
    ts_text = field(fields, 4)
    return classified.where(
        (F.col("feed") == F.lit("ratings")) & F.col("accepted")
    ).select(
        "src_file",
        "line_no",
        field(fields, 1).alias("user_id"),
        field(fields, 2).alias("movie_id"),
        parse_int(field(fields, 3)).alias("rating"),
        F.when(is_digits(ts_text), ts_text.try_cast("bigint")).alias("ts"),
        *extra,
    )


def accepted_ratings(feed: DataFrame) -> DataFrame:
    """Delivered ratings lines that pass validation, typed, counted once."""
    ratings_feed = feed.where(F.col("feed") == F.lit("ratings"))
    return parse_accepted_ratings(classify_feed_lines(ratings_feed))


def profile_updates(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delivered users lines that count as profile updates, and those that do not.

    A line counts with at least 3 fields and an all-digit first field (so
    header lines do not).  Fields past the end are null; values are untrimmed.
    Every delivery counts, in arrival order.  Returns (updates, rejected).
    """
    rows = with_fields(feed.where(F.col("feed") == F.lit("users")))
    fields = F.col("fields")
    reason = (
        F.when(is_blank("clean"), F.lit("blank"))
        .when(field(fields, 1) == F.lit(USERS_HEADER_FIELD), F.lit("header"))
        .when(F.size(fields) < F.lit(MIN_FIELDS["users"]), F.lit("short"))
        .when(~is_digits(field(fields, 1)), F.lit("bad_id"))
    )
    rows = rows.withColumn("reason", reason)
    updates = rows.where(F.col("reason").isNull()).select(
        field(fields, 1).alias("user_id"),
        field(fields, 2).alias("gender"),
        field(fields, 3).alias("age"),
        field(fields, 4).alias("occupation"),
        field(fields, 5).alias("zip"),
        "arrived_at",
        "src_file",
        "line_no",
    )
    rejected = rows.where(F.col("reason").isNotNull()).select(
        "src_file", "line_no", "arrived_at", "feed", "line", "reason"
    )
    return updates, rejected


def catalogue_updates(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delivered movies lines that count as catalogue updates, and those that do not.

    A line counts when its first field is ASCII digits and its title (field 2)
    is non-empty; genres (field 3) is null when missing.  Returns
    (updates, rejected).
    """
    rows = with_fields(feed.where(F.col("feed") == F.lit("movies")))
    fields = F.col("fields")
    reason = (
        F.when(is_blank("clean"), F.lit("blank"))
        .when(F.size(fields) < F.lit(MIN_FIELDS["movies"]), F.lit("short"))
        .when(~is_digits(field(fields, 1)), F.lit("bad_id"))
        .when(field(fields, 2) == F.lit(""), F.lit("empty_title"))
    )
    rows = rows.withColumn("reason", reason)
    updates = rows.where(F.col("reason").isNull()).select(
        field(fields, 1).alias("movie_id"),
        field(fields, 2).alias("title"),
        field(fields, 3).alias("genres"),
        "arrived_at",
        "src_file",
        "line_no",
    )
    rejected = rows.where(F.col("reason").isNotNull()).select(
        "src_file", "line_no", "arrived_at", "feed", "line", "reason"
    )
    return updates, rejected


__all__ = [
    "accepted_ratings",
    "catalogue_updates",
    "classify_feed_lines",
    "feed_quality_report",
    "feed_quarantine",
    "parse_accepted_ratings",
    "profile_updates",
    "validate_feed_lines",
    "with_fields",
    "with_first_arrival",
]
