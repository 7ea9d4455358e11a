"""Dimension joins stay exact and spread when a key holds a third of the rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelstats.operators.skew import BROADCAST_ROW_LIMIT_CONF, hot_keys, join_dimension
from reelstats.plans import reference_sql


@pytest.fixture()
def tiny_broadcast_limit(spark):
    spark.conf.set(BROADCAST_ROW_LIMIT_CONF, "10")
    # Spark itself would broadcast tables as small as these, or join them in one task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset(BROADCAST_ROW_LIMIT_CONF)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _skewed(spark, n=60000):
    # Made-up rows: user '7' holds a third of the facts, user '8' a sixth.
    facts = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("7"))
        .when(F.col("id") % 6 == 1, F.lit("8"))
        .otherwise((F.col("id") % 997).cast("string"))
        .alias("user_id"),
        F.col("id").alias("line_no"),
    )
    dims = spark.range(0, 997, 2).select(F.col("id").cast("string").alias("user_id"), F.lit("x").alias("attr"))
    dims = dims.unionByName(spark.createDataFrame([("7", "hot"), ("8", "warm")], "user_id STRING, attr STRING"))
    return facts, dims


def test_hot_keys_are_bounded_and_found(spark):
    facts, _ = _skewed(spark)
    keys = sorted(r.user_id for r in hot_keys(facts, "user_id", share=0.05).collect())
    assert keys == ["7", "8"]
    assert hot_keys(facts, "user_id", share=0.001).count() <= 1000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, tiny_broadcast_limit, how):
    facts, dims = _skewed(spark)
    got = join_dimension(facts, dims, "user_id", how)
    expected = facts.join(dims, "user_id", how)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    tasks = got.select(F.spark_partition_id().alias("task"), "user_id").where("user_id = '7'").distinct()
    assert tasks.count() > 1


def test_distinct_join_counts_copies_once_and_shuffles_them_once(spark, tiny_broadcast_limit, capsys):
    facts, dims = _skewed(spark)
    got = join_dimension(facts.unionAll(facts), dims, "user_id", distinct=True)
    got.explain()
    # One for the facts and one for the dimension; none for the copies.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    expected = facts.join(dims, "user_id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
