"""Batch jobs that bring delivered feed files into the tables.

* ``run_ingest_ratings``: accepted ratings lines are appended to a rating
  history table, rejected ones go to a quarantine table.  Lines already in
  the history (same src_file and line_no) are skipped, so a rerun over the
  same deliveries appends nothing.
* ``run_upsert_users`` / ``run_upsert_movies``: delivered profile and
  catalogue lines replace the current rows of their key; the merged table is
  written as a new version.
* ``run_merge_ratings_latest``: one current rating per (user, movie) from the
  history and the accepted feed lines, newest event first.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from reelstats.operators.feed import (
    accepted_ratings,
    catalogue_updates,
    classify_feed_lines,
    parse_accepted_ratings,
    profile_updates,
)
from reelstats.operators.lines import valid_rating_rows
from reelstats.operators.merges import (
    CATALOGUE_COLUMNS,
    PROFILE_COLUMNS,
    current_catalogue,
    current_profiles,
    merge_latest_ratings,
    upsert_catalogue,
    upsert_profiles,
)
from reelstats.sources import tables
from reelstats.workspace import ensure_checkpoint_dir, glob_paths, new_run_dir, path_exists

HISTORY_COLUMNS = ["src_file", "line_no", "user_id", "movie_id", "rating", "ts"]
HISTORY_SCHEMA = (
    "src_file STRING, line_no BIGINT, user_id STRING, movie_id STRING, rating INT, ts BIGINT"
)


@dataclass
class IngestRun:
    """Rows appended by one ingest run and where the tables live."""

    appended: DataFrame
    history_path: str
    quarantine_path: str


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def run_ingest_ratings(
    spark: SparkSession, feed: DataFrame, history_path: str, quarantine_path: str
) -> IngestRun:
    """Append accepted delivered ratings to the history; quarantine the rest.

    Appends only lines whose (src_file, line_no) the history does not hold
    yet, so running again over the same deliveries adds no rows.  The
    quarantine keeps one row per rejected delivered row (file, line, arrival,
    raw text, reason), also without repeats across runs.
    """
    ensure_checkpoint_dir(spark)
    ratings_feed = feed.where(feed["feed"] == "ratings")
    # Both outputs come from one classification (and its shuffle): it is
    # cached for this run only and released before returning.
    classified = classify_feed_lines(ratings_feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = parse_accepted_ratings(classified)
        # Only history lines of the files being delivered can collide; the
        # small set of delivered file names cuts the history keys before the
        # anti join.
        delivered = accepted.select("src_file").distinct()
        existing = (
            _read_or_empty(spark, history_path, HISTORY_SCHEMA)
            .select("src_file", "line_no")
            .join(delivered, on="src_file", how="left_semi")
        )
        fresh = accepted.join(existing, on=["src_file", "line_no"], how="left_anti")
        # Pin the new rows before appending: recomputed afterwards, the anti
        # join would find them in the history and return nothing.
        fresh = fresh.select(*HISTORY_COLUMNS).checkpoint(eager=True)

        rejected = classified.where(~classified["accepted"]).select(
            "src_file", "line_no", "arrived_at", "feed", "line", "reason"
        )
        quarantine_schema = (
            "src_file STRING, line_no BIGINT, arrived_at TIMESTAMP, feed STRING, line STRING, "
            "reason STRING"
        )
        seen = _read_or_empty(spark, quarantine_path, quarantine_schema).select(
            "src_file", "line_no", "arrived_at"
        )
        new_rejects = rejected.join(seen, on=["src_file", "line_no", "arrived_at"], how="left_anti")
        new_rejects.write.mode("append").parquet(quarantine_path)
        fresh.write.mode("append").parquet(history_path)
    finally:
        classified.unpersist()
    return IngestRun(fresh, history_path, quarantine_path)


def run_upsert_users(
    users: DataFrame, feed: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write the merged profile table and the quarantined users lines; return the profiles.

    The saved table has the columns of ``users``, so the next run can start from it.
    """
    updates, rejected = profile_updates(feed)
    merged = upsert_profiles(current_profiles(users), updates)
    rejected.write.mode("errorifexists").parquet(quarantine_path)
    merged.write.mode("errorifexists").parquet(table_path)
    return merged.sparkSession.read.parquet(table_path).select(*PROFILE_COLUMNS)


def run_upsert_movies(
    movies: DataFrame, feed: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write the merged catalogue and the quarantined movies lines; return the catalogue.

    The saved table has the columns of ``movies``, so the next run can start from it.
    """
    updates, rejected = catalogue_updates(feed)
    merged = upsert_catalogue(current_catalogue(movies), updates)
    rejected.write.mode("errorifexists").parquet(quarantine_path)
    merged.write.mode("errorifexists").parquet(table_path)
    return merged.sparkSession.read.parquet(table_path).select(*CATALOGUE_COLUMNS)


def current_ratings(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """One rating per (user, movie) from history and accepted feed lines.

    Picking the newest candidate per pair is unaffected by copies of a line,
    so the history needs no line de-duplication first.
    """
    history = valid_rating_rows(
        ratings.select("user_id", "movie_id", "rating", "ts", "src_file", "line_no")
    )
    return merge_latest_ratings(history, accepted_ratings(feed))


def newest_ratings_version(spark: SparkSession, table_path: str) -> str | None:
    """Folder of the newest complete version of the current-ratings table, or None."""
    done = glob_paths(spark, f"{table_path.rstrip('/')}/version-*/_SUCCESS")
    return done[-1].rsplit("/", 1)[0] if done else None


def run_merge_ratings_latest(ratings: DataFrame, feed: DataFrame, table_path: str) -> DataFrame:
    """Write a new version of the current-ratings table; the same inputs always give the same rows.

    Versions lie side by side in ``table_path`` and count once they are complete, so a run
    stopped midway leaves readers the version before.
    """
    spark = ratings.sparkSession
    number = len(glob_paths(spark, f"{table_path.rstrip('/')}/version-*"))
    version = f"{table_path.rstrip('/')}/version-{number:08d}-{uuid.uuid4().hex}"
    current_ratings(ratings, feed).write.parquet(version)
    return spark.read.parquet(version)


def ingest_rating_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted delivered ratings appended to a new history table."""
    base = new_run_dir(spark, "ingest_rating_feed")
    run = run_ingest_ratings(
        spark, tables.load_feed_lines(spark, data_dir), f"{base}/history", f"{base}/quarantine"
    )
    return run.appended


def upsert_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table after merging delivered profile lines."""
    base = new_run_dir(spark, "upsert_users")
    return run_upsert_users(
        tables.load_users(spark, data_dir),
        tables.load_feed_lines(spark, data_dir),
        f"{base}/users",
        f"{base}/quarantine",
    )


def upsert_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue after merging delivered movies lines."""
    base = new_run_dir(spark, "upsert_movies")
    return run_upsert_movies(
        tables.load_movies(spark, data_dir),
        tables.load_feed_lines(spark, data_dir),
        f"{base}/movies",
        f"{base}/quarantine",
    )


def merge_ratings_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per user and movie, written as a new table."""
    base = new_run_dir(spark, "merge_ratings_latest")
    return run_merge_ratings_latest(
        tables.load_ratings(spark, data_dir),
        tables.load_feed_lines(spark, data_dir),
        f"{base}/current_ratings",
    )
