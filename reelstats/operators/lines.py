"""Line-level cleaning of the rating history.

The history is loaded line by line and some lines were loaded twice; a copy
shares its (src_file, line_no) with the original and equals it in every
column.  These operators count each line once and read its rating text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import line_key, parse_rating


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per (src_file, line_no).

    Copies of a line are equal in every column, so a distinct over the
    selected columns (which must include the line key) is exact, and runs as a
    hash aggregation without aggregate buffers.  It combines map-side first,
    so even a line copied many times sends at most one row per task through
    the shuffle.
    """
    missing = [c for c in line_key() if c not in df.columns]
    if missing:
        raise ValueError(f"distinct_lines needs the line key columns, missing {missing}")
    return df.distinct()


def with_rating_value(df: DataFrame, column: str = "rating_value") -> DataFrame:
    """Add the integer value of the raw rating text (null when invalid)."""
    return df.withColumn(column, parse_rating("rating"))


def valid_rating_rows(ratings: DataFrame) -> DataFrame:
    """Rows with a valid integer rating and a movie id, copies not removed.

    For aggregations that copies cannot change (the last line per key, a
    minimum or maximum) this skips the de-duplication shuffle; counts and
    means need ``valid_ratings``.
    """
    return ratings.withColumn("rating", parse_rating("rating")).where(
        F.col("rating").isNotNull() & F.col("movie_id").isNotNull()
    )


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Lines counted once, with a valid integer rating and a movie id.

    The rating column is replaced by its integer value.  Filters run before the
    de-duplication shuffle: copies are identical, so they pass or fail together.
    """
    rows = (
        ratings.withColumn("rating", parse_rating("rating"))
        .where(F.col("rating").isNotNull() & F.col("movie_id").isNotNull())
    )
    return distinct_lines(rows)
