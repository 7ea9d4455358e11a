"""Merging delivered updates into the current tables.

Each merge is one aggregation per key over the union of the current rows and
the updates: the row with the greatest precedence wins.  Precedence is a
struct compared left to right, so "updates beat the table, later arrivals
beat earlier ones, then file order" is a single ``max``, computed map-side
first.  Merging the same updates into the merged result gives the same
result, so reruns change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.latest import latest_by_key

PROFILE_COLUMNS = ["user_id", "gender", "age", "occupation", "zip"]
CATALOGUE_COLUMNS = ["movie_id", "title", "genres"]


def _apply_updates(current: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Replace each key's current row by its last update, if it has one.

    ``current`` holds one row per key.  ``updates`` has its columns and arrived_at; the
    update with the greatest (arrived_at, src_file, line_no) wins, and any update beats the
    current row.  The result has the columns of ``current``, so it can be merged into again.
    """
    base = current.select("*", F.lit(0).alias("__from_feed"), F.lit(None).cast("timestamp").alias("__arrived"))
    newer = updates.select(*current.columns, F.lit(1).alias("__from_feed"), F.col("arrived_at").alias("__arrived"))
    order = ["__from_feed", "__arrived", "src_file", "line_no"]
    payload = [c for c in current.columns if c != key]
    return latest_by_key(base.unionByName(newer), key, order, payload).select(*current.columns)


def current_profiles(users: DataFrame) -> DataFrame:
    """Each user's last profile row in file order, with all columns."""
    return latest_by_key(users, "user_id", ("src_file", "line_no")).select(*users.columns)


def upsert_profiles(current: DataFrame, updates: DataFrame) -> DataFrame:
    """One current profile per user after applying delivered profile lines.

    A delivered profile counts as written when it arrived.
    """
    return _apply_updates(current, updates.withColumn("updated_at", F.col("arrived_at")), "user_id")


def current_catalogue(movies: DataFrame) -> DataFrame:
    """Each movie's last catalogue row in file order, with all columns."""
    return latest_by_key(movies, "movie_id", ("src_file", "line_no")).select(*movies.columns)


def upsert_catalogue(current: DataFrame, updates: DataFrame) -> DataFrame:
    """One current catalogue entry per movie after applying delivered lines."""
    return _apply_updates(current, updates, "movie_id")


def merge_latest_ratings(history: DataFrame, feed_ratings: DataFrame) -> DataFrame:
    """One current rating per (user_id, movie_id): the newest event wins.

    ``history`` holds valid rating lines (integer rating, movie id present);
    ``feed_ratings`` holds accepted delivered lines.  The greatest ts wins, a
    null ts being oldest; ties go to the feed, then the greater src_file, then
    line_no.
    """
    cols = ["user_id", "movie_id", "rating", "ts", "src_file", "line_no"]
    both = history.select(*cols, F.lit(0).alias("__from_feed")).unionByName(
        feed_ratings.select(*cols, F.lit(1).alias("__from_feed"))
    )
    order = [F.col("ts").isNotNull(), F.col("ts"), F.col("__from_feed"), F.col("src_file"), F.col("line_no")]
    return latest_by_key(
        both, ["user_id", "movie_id"], order, ["rating", "ts", "src_file", "line_no"]
    ).select(*cols)
