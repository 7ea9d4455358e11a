"""Compare delivered files with the line counts their senders announced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources import tables
from reelstats.workspace import ensure_checkpoint_dir, new_run_dir


def delivery_status(manifests: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per announced or delivered file: expected and distinct lines, first arrival, status.

    The newest manifest of a file counts.  Lines are counted in two aggregations, so
    repeated deliveries add nothing and a very long file is spread over many tasks.
    """
    announced = manifests.groupBy("src_file").agg(F.max_by("expected_lines", "sent_at").alias("expected_lines"))
    delivered = (
        feed.groupBy("src_file", "line_no")
        .agg(F.min("arrived_at").alias("arrived_at"))
        .groupBy("src_file")
        .agg(F.count("line_no").alias("n_lines"), F.min("arrived_at").alias("first_arrival"))
    )
    status = (
        F.when(F.col("n_lines") == F.col("expected_lines"), "complete")
        .when(F.col("first_arrival").isNull(), "missing")
        .when(F.col("expected_lines").isNull(), "uncounted")
        .when(F.col("n_lines") < F.col("expected_lines"), "truncated")
        .otherwise("overlong")
    )
    return (
        announced.join(delivered, "src_file", "full")
        .withColumn("n_lines", F.coalesce("n_lines", F.lit(0)))
        .select("src_file", "expected_lines", "n_lines", "first_arrival", status.alias("status"))
    )


def run_reconcile_deliveries(
    manifests: DataFrame, feed: DataFrame, holding_path: str, request_path: str
) -> DataFrame:
    """Hold back the lines of truncated files and list the files to request again."""
    ensure_checkpoint_dir(feed.sparkSession)
    report = delivery_status(manifests, feed).checkpoint()
    truncated = report.where("status = 'truncated'").select("src_file")
    feed.join(truncated, "src_file", "left_semi").write.parquet(holding_path)
    report.where("status IN ('missing', 'truncated')").write.parquet(request_path)
    return report


def reconcile_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status of every announced or delivered file."""
    base = new_run_dir(spark, "reconcile_deliveries")
    return run_reconcile_deliveries(
        tables.load_table(spark, data_dir, tables.FEED_MANIFESTS),
        tables.load_feed_lines(spark, data_dir),
        f"{base}/held_lines",
        f"{base}/requests",
    )
