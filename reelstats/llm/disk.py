"""Disk use of jobs that save their steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def finished_shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove a step's shuffle files as soon as the step ends.

    For steps that end in checkpoint() or a written table: nothing reads their shuffles
    again, yet Spark would keep them until the driver's next garbage collection.
    """
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made in this run and no longer reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
