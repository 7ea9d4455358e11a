"""Catalogue entries that seem to describe one movie under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.feed import catalogue_updates
from reelstats.operators.merges import current_catalogue, upsert_catalogue
from reelstats.operators.similar_texts import similar_texts
from reelstats.sources import tables
from reelstats.workspace import ensure_checkpoint_dir


def duplicate_movies(movies: DataFrame, feed: DataFrame) -> DataFrame:
    """Pairs of movies whose current titles differ by at most a tenth of their characters.

    Delivered catalogue lines count.  Only letters and digits are compared, in lower case, and
    the digits must be the same, so that sequels and remakes don't pair.  Different titles are
    compared once, however many movies bear them.
    """
    ensure_checkpoint_dir(movies.sparkSession)
    updates, _ = catalogue_updates(feed)
    current = upsert_catalogue(current_catalogue(movies), updates)
    text = F.regexp_replace(F.lower("title"), r"[^\p{L}\p{Nd}]", "")
    titled = current.select("movie_id", "title", text.alias("text")).where(F.col("text") != "").checkpoint()
    texts = titled.select("text").distinct().withColumn("digits", F.regexp_replace("text", r"\P{Nd}", ""))
    equal = texts.select("text", F.col("text").alias("other_text"), F.lit(0).alias("n_edits"))
    alike = similar_texts(texts, "digits").unionAll(equal)
    others = titled.select(F.col("movie_id").alias("other_movie_id"), F.col("title").alias("other_title"), F.col("text").alias("other_text"))
    pairs = titled.join(alike, "text").join(others, "other_text")
    pairs = pairs.where((F.col("text") != F.col("other_text")) | (F.col("movie_id") < F.col("other_movie_id")))
    in_order = F.col("movie_id") < F.col("other_movie_id")
    pick = lambda a, b: F.when(in_order, F.col(a)).otherwise(F.col(b))
    return pairs.select(
        pick("movie_id", "other_movie_id").alias("movie_id"),
        pick("other_movie_id", "movie_id").alias("other_movie_id"),
        pick("title", "other_title").alias("title"),
        pick("other_title", "title").alias("other_title"),
        "n_edits",
    )


def duplicate_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies that editors may want to merge."""
    return duplicate_movies(tables.load_movies(spark, data_dir), tables.load_feed_lines(spark, data_dir))
