"""Spark settings for running the jobs, locally and on a large cluster.

``cluster_settings`` sizes shuffles and scans for a given input volume: the
initial shuffle partition count targets about 256 MB per partition, which
adaptive execution then coalesces or splits from runtime statistics.  Scan
splits are 256 MB so that a task's input fits executor memory with room for
aggregation buffers, and streaming state lives in RocksDB on local disk with
checkpointed snapshots.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1 << 20
# Target bytes per shuffle partition and per scan split.
PARTITION_BYTES = 256 * MB


def cluster_settings(input_bytes: int, min_partitions: int = 200) -> dict[str, str]:
    """Settings for jobs reading about ``input_bytes`` of landed data."""
    partitions = max(min_partitions, input_bytes // PARTITION_BYTES)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def local_settings(cores: int) -> dict[str, str]:
    """Settings for a single machine with ``cores`` task slots."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(1, cores * 2)),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }


def build_session(app: str, settings: dict[str, str], master: str | None = None) -> SparkSession:
    """A session with the given settings (master from the environment if None)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
