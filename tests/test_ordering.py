"""Global positions over many partitions equal the rank in binary text order."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstats.operators.ordering import with_global_position


def test_positions_match_sorted_order(spark):
    # Made-up keys: numbers as text, some padded or with leading zeros, so
    # text order differs from numeric order.
    keys = spark.range(5000).select(
        F.when(F.col("id") % 7 == 0, F.concat(F.lit(" "), F.col("id").cast("string")))
        .when(F.col("id") % 11 == 0, F.concat(F.lit("0"), F.col("id").cast("string")))
        .otherwise(F.col("id").cast("string"))
        .alias("movie_id"),
        (F.col("id") * 3).alias("n_rows"),
    ).repartition(17)
    ranked = with_global_position(keys, ["movie_id"]).collect()
    ids = [r.movie_id for r in ranked]
    assert [r.pos for r in ranked] == list(range(1, 5001))
    assert ids == sorted(ids, key=lambda s: s.encode("utf-8"))
    assert ids[0].startswith(" ")
