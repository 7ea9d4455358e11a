"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io

from reelstats.plans import analytics, building_blocks


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _no_python_or_cartesian(plan: str) -> None:
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_distinct_counts_avoid_expand(spark, sf001):
    for df in (analytics.movie_rating_stats_job(spark, sf001), analytics.user_rating_summary_job(spark, sf001)):
        plan = _plan(df)
        _no_python_or_cartesian(plan)
        assert "Expand" not in plan


def test_building_blocks_stay_on_the_jvm(spark, sf001):
    for job in (
        building_blocks.agg_avg_rating_job,
        building_blocks.top_k_job,
        building_blocks.join_broadcast_users_job,
        analytics.approx_distinct_raters_job,
        analytics.approx_popular_movies_job,
        analytics.sample_ratings_job,
    ):
        _no_python_or_cartesian(_plan(job(spark, sf001)))
