"""Readers for the landed Parquet tables.

The tables keep every value as text, exactly as delivered; the readers only
pick the columns a job needs so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS = "ratings"
USERS = "users"
MOVIES = "movies"
FEED_LINES = "feed_lines"
FEED_MANIFESTS = "feed_manifests"


def table_path(data_dir: str, name: str) -> str:
    """Location of one landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, RATINGS)


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, USERS)


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, MOVIES)


def load_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, FEED_LINES)
