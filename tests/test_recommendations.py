"""Recommendations, predictions, ages at rating time and erasure on small tables worked out by hand."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.operators import also_liked as pairs
from reelstats.plans import erasure
from reelstats.sources import tables
from tests.compare import assert_same_rows

RATINGS = "src_file string, line_no long, user_id string, movie_id string, rating string, ts long"
MOVIES = "movie_id string, title string, genres string, src_file string, line_no long"


def test_active_users_are_split(spark, monkeypatch):
    # User x likes everything; lists of three movies force pairs across lists.
    monkeypatch.setattr(pairs, "LIST", 3)
    likes = {"x": range(20), "y": range(0, 20, 2), "z": range(0, 20, 3), "w": [0]}
    fans = spark.createDataFrame([(u, f"{m:02}") for u, ms in likes.items() for m in ms], "user_id string, movie_id string")
    by_movie = {f"{m:02}": {u for u, ms in likes.items() if m in ms} for m in range(20)}
    expected = []
    for movie, mine in by_movie.items():
        others = [(-len(mine & of) / len(mine | of), -len(mine & of), other) for other, of in by_movie.items() if other != movie and len(mine & of) >= 2]
        expected += [(movie, pos, other, -n, -s) for pos, (s, n, other) in enumerate(sorted(others)[:4], 1)]
    assert_same_rows(pairs.also_liked(fans, 4, 2).collect(), expected)


def test_pairs_of_liked_movies_are_not_shuffled(spark):
    # One user who likes 3,000 movies would give 4.5 million pairs.
    fans = spark.range(3000).select(F.explode(F.array(F.lit("x"), F.concat(F.lit("u"), F.col("id") % 7))).alias("user_id"), F.col("id").cast("string").alias("movie_id"))
    found = pairs.also_liked(fans, 3, 2)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "explode(flatten" not in plan
    # The movies with the same two fans are all equally alike.
    assert found.where("pos = 1 and n_common = 2 and similarity = 1").count() == 3000


def test_erasing_again_erases_nothing_and_a_stopped_run_publishes_nothing(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    stored = {n: tables.load_table(spark, folder, n) for n in erasure.ERASED_FROM}
    report = erasure.erase_users(stored, ["7", "10"], scratch_dir)
    assert {r.table_name for r in report.collect()} >= {"ratings", "users"}
    version = erasure.published_version(spark, scratch_dir)
    left = {n: tables.load_table(spark, version, n) for n in erasure.ERASED_FROM}
    for name, table in left.items():
        assert table.columns == stored[name].columns
        gone = report.where(F.col("table_name") == name).agg(F.coalesce(F.sum("n_erased"), F.lit(0))).first()[0]
        assert table.count() == stored[name].count() - gone
    assert left["ratings"].where("user_id in ('7', '10')").count() == 0
    assert erasure.erase_users(left, ["7", "10"], scratch_dir).count() == 0
    newest = erasure.published_version(spark, scratch_dir)
    broken = left | {"feed_lines": left["feed_lines"].withColumn("line", F.raise_error(F.lit("disk lost")).cast("string"))}
    with pytest.raises(Exception, match="disk lost"):
        erasure.erase_users(broken, ["8"], scratch_dir)
    assert erasure.published_version(spark, scratch_dir) == newest
