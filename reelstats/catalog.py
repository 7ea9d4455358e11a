"""All batch jobs by name, each a function of (spark, data_dir) returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelstats.plans import (
    ages,
    analytics,
    building_blocks,
    deliveries,
    duplicates,
    erasure,
    feeds,
    movie_fans,
    profile_history,
    quality,
    recommendations,
    release,
    staged,
    taste_groups,
    top_movies,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "project_columns": building_blocks.project_columns_job,
    "filter_gender": building_blocks.filter_gender_job,
    "filter_movie": building_blocks.filter_movie_job,
    "filter_min_rating": building_blocks.filter_min_rating_job,
    "join_semi_cohort": building_blocks.join_semi_cohort_job,
    "join_titles": building_blocks.join_titles_job,
    "join_broadcast_users": building_blocks.join_broadcast_users_job,
    "agg_avg_rating": building_blocks.agg_avg_rating_job,
    "dedup_rating_per_user": building_blocks.dedup_rating_per_user_job,
    "dedup_dimension": building_blocks.dedup_dimension_job,
    "top_k": building_blocks.top_k_job,
    "top_k_distinct_scores": building_blocks.top_k_distinct_scores_job,
    "sort_by_text_key": building_blocks.sort_by_text_key_job,
    "top_movies": top_movies.top_movies_job,
    "top_movies_as_written": top_movies.top_movies_as_written_job,
    "top_movies_by_gender": top_movies.top_movies_by_gender_job,
    "top_movies_by_age": top_movies.top_movies_by_age_job,
    "top_movies_smoothed": top_movies.top_movies_smoothed_job,
    "top_movies_staged": staged.top_movies_staged_job,
    "movie_fans": movie_fans.movie_fans_job,
    "movie_fans_as_written": movie_fans.movie_fans_as_written_job,
    "movie_fans_all": movie_fans.movie_fans_all_job,
    "movie_fans_staged": staged.movie_fans_staged_job,
    "scan_tsv": staged.scan_tsv_job,
    "sink_tsv": staged.sink_tsv_job,
    "movie_rating_stats": analytics.movie_rating_stats_job,
    "fan_counts": analytics.fan_counts_job,
    "gender_rating_gap": analytics.gender_rating_gap_job,
    "user_rating_summary": analytics.user_rating_summary_job,
    "orphan_ratings": analytics.orphan_ratings_job,
    "rating_histogram": analytics.rating_histogram_job,
    "genre_top_movies": analytics.genre_top_movies_job,
    "movie_ratings_timeline": analytics.movie_ratings_timeline_job,
    "user_cohort_retention": analytics.user_cohort_retention_job,
    "movie_rating_drift": analytics.movie_rating_drift_job,
    "approx_distinct_raters": analytics.approx_distinct_raters_job,
    "approx_median_rating": analytics.approx_median_rating_job,
    "approx_popular_movies": analytics.approx_popular_movies_job,
    "sample_ratings": analytics.sample_ratings_job,
    "rating_quality_report": quality.rating_quality_report_job,
    "profile_quality_report": quality.profile_quality_report_job,
    "catalogue_quality_report": quality.catalogue_quality_report_job,
    "validate_feed_lines": quality.validate_feed_lines_job,
    "feed_quality_report": quality.feed_quality_report_job,
    "ingest_rating_feed": feeds.ingest_rating_feed_job,
    "upsert_users": feeds.upsert_users_job,
    "upsert_movies": feeds.upsert_movies_job,
    "merge_ratings_latest": feeds.merge_ratings_latest_job,
    "reconcile_deliveries": deliveries.reconcile_deliveries_job,
    "recommend_movies": recommendations.recommend_movies_job,
    "predict_ratings": recommendations.predict_ratings_job,
    "also_liked_movies": recommendations.also_liked_movies_job,
    "genre_ratings_by_age": ages.genre_ratings_by_age_job,
    "erase_users": erasure.erase_users_job,
    "duplicate_movies": duplicates.duplicate_movies_job,
    "user_profile_history": profile_history.user_profile_history_job,
    "release_ratings": release.release_ratings_job,
    "taste_groups": taste_groups.taste_groups_job,
}
