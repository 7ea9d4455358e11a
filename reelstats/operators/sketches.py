"""Approximate per-movie statistics from compact, mergeable summaries.

* distinct raters: HyperLogLog++ (``approx_count_distinct``).  Copies of a
  line add nothing to a HyperLogLog, so no de-duplication shuffle is needed.
* median rating: Greenwald-Khanna quantile summary (``percentile_approx``).
* popular movies: a frequent-items summary, which keeps a fixed number of
  candidates however many movies there are.

All three are ordinary aggregate functions: Spark keeps one small buffer per
movie and task and merges buffers after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 2^14 registers,
# so a 5% error is five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
# Candidates tracked for each movie that can pass the cut; the error shrinks with their number.
TRACKED_PER_WINNER = 100


def approx_distinct_raters(valid_rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct user ids per movie."""
    return valid_rows.groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("n_raters_est")
    )


def approx_median_rating(valid: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median rating per movie, with the exact number of lines."""
    return valid.groupBy("movie_id").agg(
        F.percentile_approx("rating", 0.5, accuracy).cast("int").alias("median_rating"),
        F.count("rating").alias("n_ratings"),
    )


def popular_movies(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Movies holding at least ``min_share`` of all lines, with estimated line counts.

    Estimates are off by at most a twentieth of the cut, and so is the cut: every movie with
    ``min_share`` of the lines is there, none with less than nine tenths of it.  Each task
    keeps ``TRACKED_PER_WINNER`` candidates for every movie that can pass, then the
    summaries merge.
    """
    most = int(1.1 / min_share) + 1
    summary = F.call_function("approx_top_k", F.col("movie_id"), F.lit(most), F.lit(most * TRACKED_PER_WINNER))
    found = lines.where(F.col("movie_id").isNotNull()).agg(summary.alias("top"), F.count(F.lit(1)).alias("n"))
    return (
        found.select(F.explode("top").alias("top"), "n")
        .where(F.col("top.count") >= F.col("n") * F.lit(0.95 * min_share))
        .select(F.col("top.item").alias("movie_id"), F.col("top.count").alias("est_rows"))
    )
