"""Global ordering with 1-based positions, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted, saved once so their
partitioning is fixed, and each row's position is its partition's offset plus
its index inside the partition.  Only one count per partition travels to a
single task, a table bounded by the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.workspace import ensure_checkpoint_dir

# monotonically_increasing_id() puts the partition id above bit 33.
_PARTITION_SHIFT = 33


def sort_by_text_key(df: DataFrame, key: str = "movie_id") -> DataFrame:
    """Rows in ascending binary order of the UTF-8 bytes of ``key``."""
    return df.orderBy(F.col(key).asc())


def with_global_position(df: DataFrame, order: Sequence[str], pos: str = "pos") -> DataFrame:
    """Add ``pos``, the 1-based rank of each row in ascending ``order``.

    ``order`` must identify rows uniquely, so positions are well defined.  The
    sorted rows are checkpointed to the session's reliable checkpoint folder,
    which cuts the lineage and pins the partitioning the offsets refer to.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = [F.col(c).asc() for c in order]
    sorted_rows = df.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*cols)
    tagged = sorted_rows.select(
        "*",
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__mid"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "__part", F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset")
    )
    index_in_part = F.col("__mid") - F.shiftleft(F.col("__part").cast("bigint"), _PARTITION_SHIFT)
    return (
        tagged.join(F.broadcast(offsets), on="__part")
        .withColumn(pos, (F.col("__offset") + index_in_part + F.lit(1)).cast("bigint"))
        .drop("__part", "__mid", "__offset")
        .orderBy(pos)
    )
