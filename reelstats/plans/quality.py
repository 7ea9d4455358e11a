"""Data-quality jobs: reports on the landed tables and quarantine folders.

The reports tell whether the exact-text rules of the analytic jobs (gender
'F', ratings 1..5, one title per movie) can be trusted on a given load, and
the quarantine keeps the offending lines for the team that owns the feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.feed import classify_feed_lines, feed_quality_report
from reelstats.operators.quality import (
    catalogue_quality_report,
    classify_ratings,
    profile_quality_report,
    status_rows,
)
from reelstats.sources import tables
from reelstats.workspace import new_run_dir


@dataclass
class QuarantinedReport:
    """A report and the folder holding the lines it set aside."""

    report: DataFrame
    quarantine_path: str


RATING_STATUSES = ("repeated_line", "null_movie", "invalid_rating", "out_of_range", "rerated", "ok")


def run_rating_quality(ratings: DataFrame, quarantine_path: str) -> QuarantinedReport:
    """Save the non-ok history lines as Parquet and count rows per status.

    The counts are gathered by an observation on the classified lines while
    the quarantine is written, so the history is classified once.
    """
    spark = ratings.sparkSession
    observation = Observation("rating_status")
    rows = status_rows(classify_ratings(ratings))
    metrics = [
        F.sum(F.when(F.col("status") == F.lit(s), F.col("weight")).otherwise(F.lit(0))).alias(s)
        for s in RATING_STATUSES
    ]
    observed = rows.observe(observation, *metrics)
    observed.where(F.col("status") != F.lit("ok")).select(
        "src_file", "line_no", "user_id", "movie_id", "rating", "ts", "status",
        F.col("weight").alias("n_rows"),
    ).write.mode("errorifexists").parquet(quarantine_path)
    counts = observation.get
    report = spark.createDataFrame(
        [(s, int(counts[s])) for s in RATING_STATUSES if counts[s]], "status STRING, n_rows BIGINT"
    )
    return QuarantinedReport(report, quarantine_path)


def run_validate_feed(feed: DataFrame, output_path: str) -> QuarantinedReport:
    """Classify every delivered row once and save it, partitioned by outcome.

    The rows go to ``output_path`` with their raw text, in ``accepted=true``
    and ``accepted=false`` sub-folders; the latter is the quarantine of
    rejected lines with their reasons.  The returned report reads the saved
    rows back, so the classification (and its shuffle) runs once.
    """
    spark = feed.sparkSession
    classified = classify_feed_lines(feed).select(
        "src_file", "line_no", "arrived_at", "feed", "line", "reason", "accepted"
    )
    classified.write.partitionBy("accepted").mode("errorifexists").parquet(output_path)
    saved = spark.read.schema(classified.schema).parquet(output_path).select(
        "src_file",
        "line_no",
        "arrived_at",
        "feed",
        "accepted",
        "reason",
    )
    return QuarantinedReport(saved, f"{output_path}/accepted=false")


def rating_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating history rows per quality status; non-ok lines go to a quarantine folder."""
    ratings = tables.load_ratings(spark, data_dir)
    return run_rating_quality(ratings, new_run_dir(spark, "rating_quarantine")).report


def profile_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows and users per quality status."""
    return profile_quality_report(tables.load_users(spark, data_dir))


def catalogue_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue ids with missing titles or several versions."""
    return catalogue_quality_report(tables.load_movies(spark, data_dir))


def validate_feed_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row, accepted or rejected with a reason; rejects quarantined."""
    feed = tables.load_feed_lines(spark, data_dir)
    return run_validate_feed(feed, new_run_dir(spark, "feed_validation")).report


def feed_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, the number of rows of each outcome."""
    return feed_quality_report(tables.load_feed_lines(spark, data_dir))
