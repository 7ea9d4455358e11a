"""Streaming jobs stopped and restarted end with the batch rules' rows.

The delivered lines below are made up for the test: two sets of files
arrive; the later set holds a re-delivery of an earlier file, a late line, a
header, blank and malformed lines.  Each stream runs over the first set,
stops, and resumes on the same checkpoint after the later set has landed.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from reelstats.operators.feed import accepted_ratings
from reelstats.operators.merges import PROFILE_COLUMNS, current_profiles, upsert_profiles
from reelstats.operators.feed import profile_updates
from reelstats.streaming import jobs
from reelstats.streaming.tables import FEED_SCHEMA, feed_stream

DAY = 86400
T0 = 1735689600  # 2025-01-01 00:00:00 UTC


def _ts(seconds: int) -> datetime:
    return datetime.fromtimestamp(seconds, tz=timezone.utc)


FIRST_DELIVERIES = [
    ("incoming/d1/ratings-1.dat", T0 + DAY + 300, [
        "\ufeff1::10::5::%d" % (T0 + 100),
        "2::10::4::%d" % (T0 + 200),
        "3::20:: 3 ::%d\r" % (T0 + 300),
        "",
        "# comment",
        "4::10::x::%d" % (T0 + 400),
    ]),
    ("incoming/d1/users-1.dat", T0 + DAY + 310, [
        "UserID::Gender::Age::Occupation::Zip",
        "1::F::25::3::11111",
        "2::M::35",
        "2::F::35::4::22222",
    ]),
]
LATER_DELIVERIES = [
    ("incoming/d2/ratings-1.dat", T0 + 2 * DAY + 300, [
        "5::10::2::%d" % (T0 + DAY + 100),
        "1::20::4::%d" % (T0 + DAY + 200),
        "6::10::5",
        "7::30::1::%d" % (T0 + 100),
    ]),
    # A re-delivery of the first file, arriving late for its lines' day.
    ("incoming/d1/ratings-1.dat", T0 + 9 * DAY, [
        "\ufeff1::10::5::%d" % (T0 + 100),
        "2::10::4::%d" % (T0 + 200),
        "3::20:: 3 ::%d\r" % (T0 + 300),
        "",
        "# comment",
        "4::10::x::%d" % (T0 + 400),
    ]),
    ("incoming/d9/ratings-1.dat", T0 + 9 * DAY + 5, [
        "8::10::3::%d" % (T0 + 200),
    ]),
    ("incoming/d2/users-1.dat", T0 + 2 * DAY + 310, [
        "1::M::25::3::11111",
        "9::F",
        "3::F::18",
    ]),
]


def _rows(deliveries):
    out = []
    for src, arrived, lines in deliveries:
        for i, line in enumerate(lines, 1):
            feed = "users" if "users" in src else "ratings"
            out.append((src, i, feed, line, _ts(arrived)))
    return out


def _land(spark, folder, deliveries, start):
    for n, (src, arrived, lines) in enumerate(deliveries):
        df = spark.createDataFrame(_rows([(src, arrived, lines)]), FEED_SCHEMA)
        path = os.path.join(folder, f"{start + n:04d}")
        df.coalesce(1).write.parquet(path)
        for root, _, files in os.walk(path):
            for f in files:
                os.utime(os.path.join(root, f), (arrived, arrived))


@pytest.fixture()
def feed_dirs(scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    return landing, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "checkpoint")


def _run_twice(spark, landing, start_job):
    _land(spark, landing, FIRST_DELIVERIES, 0)
    start_job(feed_stream(spark, f"{landing}/*", 1))
    _land(spark, landing, LATER_DELIVERIES, 10)
    start_job(feed_stream(spark, f"{landing}/*", 1))


def _all_rows(spark):
    return spark.createDataFrame(_rows(FIRST_DELIVERIES + LATER_DELIVERIES), FEED_SCHEMA)


def test_ingest_stream_resumes_without_loss_or_repeats(spark, feed_dirs):
    landing, out, ckpt = feed_dirs
    _run_twice(spark, landing, lambda s: jobs.ingest_ratings_stream(s, out, ckpt))
    got = sorted(tuple(r) for r in jobs.ingested_ratings(spark, out).collect())
    expected = sorted(tuple(r) for r in accepted_ratings(_all_rows(spark)).collect())
    assert got == expected
    assert len(got) == len({(r[0], r[1]) for r in got})
    rejected = {(r.src_file, r.line_no, r.reason) for r in jobs.quarantined_ratings(spark, out).collect()}
    assert ("incoming/d1/ratings-1.dat", 4, "blank") in rejected
    assert ("incoming/d1/ratings-1.dat", 6, "bad_rating") in rejected
    assert ("incoming/d2/ratings-1.dat", 3, None) not in rejected


def test_movie_averages_stream(spark, feed_dirs):
    landing, out, ckpt = feed_dirs
    _run_twice(spark, landing, lambda s: jobs.movie_averages_stream(s, out, ckpt))
    got = {r.movie_id: (r.n_ratings, r.avg_rating) for r in jobs.movie_averages(spark, out).collect()}
    acc = accepted_ratings(_all_rows(spark)).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("a")
    )
    assert got == {r.movie_id: (r.n, r.a) for r in acc.collect()}


def test_daily_counts_stream_counts_late_lines(spark, feed_dirs):
    landing, out, ckpt = feed_dirs
    _run_twice(spark, landing, lambda s: jobs.daily_counts_stream(s, out, ckpt))
    got = {str(r.event_day): (r.n_ratings, r.n_raters, r.n_late) for r in jobs.daily_counts(spark, out).collect()}
    # Day 1: users 1, 2, 3 (first delivery on day 2) and 7 (day 3) in time;
    # user 8's line first arrives on day 10, late.  The re-delivery on day 10
    # does not make day 1's lines late.  Day 2: users 5 and 1 in time.  The
    # line without ts never counts.
    assert got == {"2025-01-01": (4, 4, 1), "2025-01-02": (2, 2, 0)}
    closed = {str(r.event_day) for r in jobs.daily_counts(spark, out, as_of="2025-01-05 12:00:00").collect()}
    assert closed == {"2025-01-01"}


def test_upsert_users_stream_matches_batch_merge(spark, feed_dirs):
    landing, out, ckpt = feed_dirs
    users = spark.createDataFrame(
        [("1", "F", "25", "3", "1", None, "history/users-0.dat", 1), ("4", "M", "56", "1", "4", None, "history/users-0.dat", 2)],
        "user_id STRING, gender STRING, age STRING, occupation STRING, zip STRING, updated_at TIMESTAMP, src_file STRING, line_no BIGINT",
    )
    _run_twice(spark, landing, lambda s: jobs.upsert_users_stream(users, s, out, ckpt))
    got = sorted(tuple(r) for r in jobs.upserted_users(spark, out).collect())
    updates, _ = profile_updates(_all_rows(spark))
    expected = sorted(tuple(r) for r in upsert_profiles(current_profiles(users), updates).select(*PROFILE_COLUMNS).collect())
    assert got == expected
    assert ("1", "M", "25", "3", "11111") in got and ("3", "F", "18", None, None) in got


def test_redelivered_lines_count_once_however_late(spark, feed_dirs):
    landing, out, ckpt = feed_dirs
    _run_twice(spark, landing, lambda s: jobs.ingest_ratings_stream(s, out, ckpt))
    got = sorted(tuple(r) for r in jobs.ingested_ratings(spark, out).collect())
    expected = sorted(tuple(r) for r in accepted_ratings(_all_rows(spark)).collect())
    assert got == expected


def test_daily_counts_publish_closed_days(spark, feed_dirs):
    landing, out, ckpt = feed_dirs
    _run_twice(spark, landing, lambda s: jobs.daily_counts_stream(s, out, ckpt))
    # The latest arrival is on day 10, so both event days are past their allowance.
    published = {str(r.event_day): (r.n_ratings, r.n_raters, r.n_late) for r in jobs.published_daily_counts(spark, out).collect()}
    assert published == {"2025-01-01": (4, 4, 1), "2025-01-02": (2, 2, 0)}


def test_results_do_not_depend_on_batching(spark, feed_dirs):
    landing, out, ckpt = feed_dirs
    _land(spark, landing, FIRST_DELIVERIES + LATER_DELIVERIES, 0)
    # Every delivery, re-delivery included, in one micro-batch.
    jobs.daily_counts_stream(feed_stream(spark, f"{landing}/*"), out, ckpt)
    got = {str(r.event_day): (r.n_ratings, r.n_raters, r.n_late) for r in jobs.daily_counts(spark, out).collect()}
    assert got == {"2025-01-01": (4, 4, 1), "2025-01-02": (2, 2, 0)}
    out2, ckpt2 = out + "-ingest", ckpt + "-ingest"
    jobs.ingest_ratings_stream(feed_stream(spark, f"{landing}/*"), out2, ckpt2)
    got_rows = sorted(tuple(r) for r in jobs.ingested_ratings(spark, out2).collect())
    assert got_rows == sorted(tuple(r) for r in accepted_ratings(_all_rows(spark)).collect())


def test_an_empty_version_replaces_the_one_before(spark, scratch_dir):
    schema = "movie_id STRING"
    jobs.write_batch(spark.createDataFrame([("1",)], schema), f"{scratch_dir}/t", 0)
    jobs.write_batch(spark.createDataFrame([], schema), f"{scratch_dir}/t", 1)
    assert jobs.read_version(spark, f"{scratch_dir}/t", schema).collect() == []


def test_users_stay_when_nothing_is_delivered(spark, feed_dirs):
    landing, out, ckpt = feed_dirs
    _land(spark, landing, [r for r in FIRST_DELIVERIES if r[2] == "ratings"], 0)
    users = spark.createDataFrame(
        [("1", "F", "25", "3", "1", None, "history/users-0.dat", 1)],
        "user_id STRING, gender STRING, age STRING, occupation STRING, zip STRING, updated_at TIMESTAMP, src_file STRING, line_no BIGINT",
    )
    jobs.upsert_users_stream(users, feed_stream(spark, f"{landing}/*"), out, ckpt)
    assert [r.user_id for r in jobs.upserted_users(spark, out).collect()] == ["1"]


def test_lines_without_a_day_are_quarantined_once(spark, feed_dirs):
    landing, out, ckpt = feed_dirs
    odd = ["1::10::5::%d" % T0, "2::10::5", "3::10::5::99999999999999999", "4::10::x"]
    deliveries = [("incoming/d9/ratings-1.dat", T0 + DAY + n, odd) for n in range(2)]
    _land(spark, landing, deliveries[:1], 0)
    jobs.daily_counts_stream(feed_stream(spark, f"{landing}/*"), out, ckpt)
    _land(spark, landing, deliveries[1:], 1)
    jobs.daily_counts_stream(feed_stream(spark, f"{landing}/*"), out, ckpt)
    kept = jobs.read_batches(spark, f"{out}/quarantine", "src_file STRING, line_no BIGINT, user_id STRING, reason STRING")
    assert sorted((r.line_no, r.user_id, r.reason) for r in kept.collect()) == [(2, "2", "no event day"), (3, "3", "no event day")]
