"""Approximate jobs against brute-force exact answers on the test tables."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from reelstats.functions import parse_rating
from reelstats.operators.sampling import sample_lines
from reelstats.operators.sketches import popular_movies
from reelstats.plans import analytics
from reelstats.sources import tables


def _exact_valid_lines(spark, data_dir):
    r = tables.load_ratings(spark, data_dir)
    return (
        r.withColumn("value", parse_rating("rating"))
        .where(F.col("value").isNotNull() & F.col("movie_id").isNotNull())
        .dropDuplicates(["src_file", "line_no"])
    )


def test_distinct_raters_within_bound(spark, sf001):
    est = {r.movie_id: r.n_raters_est for r in analytics.approx_distinct_raters_job(spark, sf001).collect()}
    exact = {
        r.movie_id: r.n
        for r in _exact_valid_lines(spark, sf001).groupBy("movie_id").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for movie, n in exact.items():
        assert abs(est[movie] - n) <= max(0.05 * n, 1), (movie, est[movie], n)


def test_median_rating_is_a_central_value(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {r.movie_id: (r.median_rating, r.n_ratings) for r in analytics.approx_median_rating_job(spark, data_dir).collect()}
    values: dict[str, list[int]] = {}
    for r in _exact_valid_lines(spark, data_dir).select("movie_id", "value").collect():
        values.setdefault(r.movie_id, []).append(r.value)
    assert got.keys() == values.keys()
    for movie, vals in values.items():
        median, n = got[movie]
        assert n == len(vals)
        assert median in vals
        assert sum(v <= median for v in vals) >= 0.49 * n
        assert sum(v >= median for v in vals) >= 0.49 * n


def test_popular_movies_bounds(spark, sf001):
    lines = tables.load_ratings(spark, sf001).where(F.col("movie_id").isNotNull()).dropDuplicates(["src_file", "line_no"])
    counts = {r.movie_id: r["count"] for r in lines.groupBy("movie_id").count().collect()}
    total = sum(counts.values())
    got = {r.movie_id: r.est_rows for r in analytics.approx_popular_movies_job(spark, sf001).collect()}
    assert "10" in got
    for movie, n in counts.items():
        if n >= 0.01 * total:
            assert movie in got
        if n < 0.009 * total:
            assert movie not in got
    for movie, est in got.items():
        assert abs(est - counts[movie]) <= 0.001 * total


def test_popular_movies_among_very_many(spark):
    # Far more movies than the summary tracks; 'a' and 'b' hold 2% and 1% of the lines, 'c' 0.8%.
    n, held = 400_000, {"a": 8000, "b": 4000, "c": 3200}
    rare = spark.range(n - sum(held.values())).select(F.concat(F.lit("m"), F.col("id") % 150_000).alias("movie_id"))
    frequent = spark.createDataFrame(list(held.items()), "movie_id string, n int").select("movie_id", F.explode(F.sequence(F.lit(1), "n"))).select("movie_id")
    got = {r.movie_id: r.est_rows for r in popular_movies(rare.unionAll(frequent).repartition(7)).collect()}
    assert got.keys() == {"a", "b"} and all(abs(got[m] - held[m]) <= 0.0005 * n for m in got)
    assert popular_movies(rare.limit(0)).count() == 0


def test_sample_is_reproducible_uniform_and_whole_lines(spark, sf001):
    ratings = tables.load_ratings(spark, sf001)
    first = analytics.sample_ratings_job(spark, sf001, 0.01, seed=7)
    rows = sorted(tuple(r) for r in first.collect())
    again = sorted(tuple(r) for r in analytics.sample_ratings_job(spark, sf001, 0.01, seed=7).collect())
    assert rows == again
    reshuffled = sorted(tuple(r) for r in sample_lines(ratings.repartition(13), 0.01, 7).collect())
    assert reshuffled == rows
    keys = [(r[4], r[5]) for r in rows]
    assert len(keys) == len(set(keys))
    n = ratings.dropDuplicates(["src_file", "line_no"]).count()
    assert abs(len(rows) - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99)
    other = sorted(tuple(r) for r in analytics.sample_ratings_job(spark, sf001, 0.01, seed=8).collect())
    assert other != rows
    source = {tuple(r) for r in ratings.select("user_id", "movie_id", "rating", "ts", "src_file", "line_no").collect()}
    assert set(rows) <= source
