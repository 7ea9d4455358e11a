"""Feed ingestion and merges are idempotent: running again changes nothing."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from reelstats.operators.latest import dedup_dimension, latest_titles
from reelstats.plans import feeds
from reelstats.plans.quality import run_validate_feed
from reelstats.sources import tables
from tests.compare import assert_same_rows


def test_ingest_twice_appends_once(spark, sf001, scratch_dir):
    feed = tables.load_feed_lines(spark, sf001)
    history, quarantine = os.path.join(scratch_dir, "history"), os.path.join(scratch_dir, "quarantine")
    first = feeds.run_ingest_ratings(spark, feed, history, quarantine)
    n_first = first.appended.count()
    n_rejected = spark.read.parquet(quarantine).count()
    assert n_first > 0 and n_rejected > 0
    second = feeds.run_ingest_ratings(spark, feed, history, quarantine)
    assert second.appended.count() == 0
    assert spark.read.parquet(history).count() == n_first
    assert spark.read.parquet(quarantine).count() == n_rejected
    keys = spark.read.parquet(history).select("src_file", "line_no")
    assert keys.distinct().count() == n_first


@pytest.mark.parametrize(
    "table, run, later_jobs",
    [("users", feeds.run_upsert_users, dedup_dimension), ("movies", feeds.run_upsert_movies, latest_titles)],
)
def test_upsert_into_its_own_result_changes_nothing(spark, sf001, scratch_dir, table, run, later_jobs):
    feed, before = tables.load_feed_lines(spark, sf001), tables.load_table(spark, sf001, table)
    first = run(before, feed, os.path.join(scratch_dir, "t1"), os.path.join(scratch_dir, "q1"))
    saved = spark.read.parquet(os.path.join(scratch_dir, "t1"))
    assert saved.columns == before.columns
    again = run(saved, feed, os.path.join(scratch_dir, "t2"), os.path.join(scratch_dir, "q2"))
    assert_same_rows(again.collect(), first.collect())
    assert_same_rows(spark.read.parquet(os.path.join(scratch_dir, "t2")).collect(), saved.collect())
    assert later_jobs(saved).count() == saved.count() == first.select(first.columns[0]).distinct().count()


def test_merge_latest_is_repeatable(spark, sf001, scratch_dir):
    ratings = tables.load_ratings(spark, sf001)
    feed = tables.load_feed_lines(spark, sf001)
    a = feeds.run_merge_ratings_latest(ratings, feed, os.path.join(scratch_dir, "c1"))
    first = sorted(map(tuple, a.collect()))
    assert len({(r[0], r[1]) for r in first}) == len(first)
    b = feeds.run_merge_ratings_latest(ratings, feed, os.path.join(scratch_dir, "c1"))
    assert sorted(map(tuple, b.collect())) == first
    # A run that stopped midway leaves a folder that doesn't count.
    os.makedirs(os.path.join(scratch_dir, "c1", "version-00000009-stopped"))
    newest = feeds.newest_ratings_version(spark, os.path.join(scratch_dir, "c1"))
    assert sorted(map(tuple, spark.read.parquet(newest).collect())) == first
    assert feeds.newest_ratings_version(spark, os.path.join(scratch_dir, "c2")) is None


def test_validated_feed_by_hand_and_empty(spark, scratch_dir):
    schema = "src_file STRING, line_no BIGINT, arrived_at TIMESTAMP, feed STRING, line STRING"
    rows = [
        ("r", 1, datetime(2024, 1, 1), "ratings", "1::10::5"),
        ("r", 1, datetime(2024, 1, 2), "ratings", "1::10::5"),
        ("r", 2, datetime(2024, 1, 2), "ratings", "1::10"),
        (None, 3, datetime(2024, 1, 2), "ratings", "1::10::4"),
    ]
    feed = spark.createDataFrame(rows, schema)
    report = run_validate_feed(feed, os.path.join(scratch_dir, "some")).report
    found = {(r.src_file, r.line_no, r.arrived_at.day): (r.accepted, r.reason) for r in report.collect()}
    assert found == {
        ("r", 1, 1): (True, None),
        ("r", 1, 2): (False, "redelivered"),
        ("r", 2, 2): (False, "short"),
        (None, 3, 2): (True, None),
    }
    assert run_validate_feed(feed.limit(0), os.path.join(scratch_dir, "none")).report.count() == 0
