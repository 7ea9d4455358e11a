"""Cluster settings scale partition counts with the input volume."""

from __future__ import annotations

from reelstats.session import PARTITION_BYTES, cluster_settings, local_settings


def test_shuffle_partitions_follow_input_size():
    small = cluster_settings(10 * PARTITION_BYTES)
    big = cluster_settings(100 * (1 << 40))
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // PARTITION_BYTES
    assert big["spark.sql.adaptive.enabled"] == "true"
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert "RocksDB" in big["spark.sql.streaming.stateStore.providerClass"]


def test_local_settings_match_cores():
    assert local_settings(8)["spark.sql.shuffle.partitions"] == "16"
    assert local_settings(8)["spark.ui.enabled"] == "false"
