"""Invariants of the operators and the byte layout of saved results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelstats.operators.filters import cohort_ids
from reelstats.operators.joins import join_semi_cohort
from reelstats.operators.lines import distinct_lines
from reelstats.sources import tables


def test_semi_join_never_adds_rows(spark, sf001):
    lines = distinct_lines(
        tables.load_ratings(spark, sf001).select("user_id", "movie_id", "rating", "src_file", "line_no")
    )
    users = tables.load_users(spark, sf001)
    doubled_users = users.unionByName(users)
    kept = join_semi_cohort(lines, cohort_ids(doubled_users, "F"))
    assert kept.count() <= lines.count()
    assert kept.count() == join_semi_cohort(lines, cohort_ids(users, "F")).count()
