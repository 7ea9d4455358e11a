"""Delivered files against announced line counts, worked out by hand."""

from __future__ import annotations

from datetime import datetime

from reelstats.plans.deliveries import run_reconcile_deliveries

DAY = [datetime(2024, 1, d) for d in range(1, 5)]


def test_each_status_and_what_is_saved(spark, scratch_dir):
    manifests = spark.createDataFrame(
        [("whole", 9, DAY[0]), ("whole", 2, DAY[1]), ("cut", 3, DAY[0]), ("lost", 5, DAY[0]), ("none due", 0, DAY[0]),
         ("unknown", None, DAY[1]), ("unknown", 1, DAY[0]), ("long", 1, DAY[0])],
        "src_file string, expected_lines long, sent_at timestamp",
    )
    lines = [("whole", 1, 2), ("whole", 2, 1), ("whole", 2, 3), ("cut", 1, 0), ("cut", 1, 1), ("unknown", 1, 0),
             ("long", 1, 0), ("long", 2, 0), ("unannounced", 1, 0)]
    feed = spark.createDataFrame(
        [(f, n, "ratings", "", DAY[d]) for f, n, d in lines],
        "src_file string, line_no long, feed string, line string, arrived_at timestamp",
    )
    held, requests = f"{scratch_dir}/held", f"{scratch_dir}/requests"
    report = {r.src_file: tuple(r)[1:] for r in run_reconcile_deliveries(manifests, feed, held, requests).collect()}
    assert report == {
        "whole": (2, 2, DAY[1], "complete"),
        "cut": (3, 1, DAY[0], "truncated"),
        "lost": (5, 0, None, "missing"),
        "none due": (0, 0, None, "complete"),
        "unknown": (None, 1, DAY[0], "uncounted"),
        "long": (1, 2, DAY[0], "overlong"),
        "unannounced": (None, 1, DAY[0], "uncounted"),
    }
    assert [r.src_file for r in spark.read.parquet(held).collect()] == ["cut", "cut"]
    assert {r.src_file for r in spark.read.parquet(requests).collect()} == {"cut", "lost"}
