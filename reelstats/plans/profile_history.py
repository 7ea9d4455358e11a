"""Every version of each user's profile, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.operators.feed import profile_updates
from reelstats.operators.merges import PROFILE_COLUMNS
from reelstats.sources import tables
from reelstats.workspace import new_run_dir

DETAILS = PROFILE_COLUMNS[1:]


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Every delivered line once, as it first arrived."""
    first = F.min(F.struct("arrived_at", "feed", "line")).alias("first")
    return feed.groupBy("src_file", "line_no").agg(first).select("first.*", "src_file", "line_no")


def profile_history(users: DataFrame, feed: DataFrame) -> DataFrame:
    """One row for each user and change of profile: valid_from, valid_to and the details.

    Stored rows hold from updated_at, delivered lines from their first arrival.  Of versions
    that begin together a delivered line wins, then the last in file order.  A version that
    repeats the one before is no change.  ``valid_to`` is null for the version that still
    holds.  Stored rows without updated_at are left out.
    """
    updates, _ = profile_updates(first_deliveries(feed.where(F.col("feed") == tables.USERS)))
    place = ("src_file", "line_no", *DETAILS)
    stored = users.where(F.col("updated_at").isNotNull()).select("user_id", F.col("updated_at").alias("valid_from"), F.lit(0).alias("delivered"), *place)
    newer = updates.select("user_id", F.col("arrived_at").alias("valid_from"), F.lit(1).alias("delivered"), *place)
    last = F.max(F.struct("delivered", *place)).alias("last")
    versions = stored.unionAll(newer).groupBy("user_id", "valid_from").agg(last)
    in_time = Window.partitionBy("user_id").orderBy("valid_from")
    details = F.struct(*(F.col(f"last.{c}").alias(c) for c in DETAILS))
    told = versions.select("user_id", "valid_from", details.alias("details")).withColumn("before", F.lag("details").over(in_time))
    changes = told.where(~F.col("details").eqNullSafe(F.col("before")))
    return changes.select("user_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "details.*")


def run_profile_history(users: DataFrame, feed: DataFrame, table_path: str, undated_path: str) -> DataFrame:
    """Write the history table, and the stored rows that have no start to a table of their own."""
    users.where(F.col("updated_at").isNull()).distinct().write.mode("errorifexists").parquet(undated_path)
    profile_history(users, feed).write.mode("errorifexists").parquet(table_path)
    return users.sparkSession.read.parquet(table_path)


def user_profile_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile history of all users, written as a new table."""
    base = new_run_dir(spark, "user_profile_history")
    users, feed = tables.load_users(spark, data_dir), tables.load_feed_lines(spark, data_dir)
    return run_profile_history(users, feed, f"{base}/history", f"{base}/undated")
