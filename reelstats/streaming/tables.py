"""Streaming sources and exactly-once sinks built on plain Parquet folders.

Source: delivered feed rows land as Parquet files in a folder; the file
stream source picks them up oldest first and records what it has read in the
query's checkpoint, so a restarted query resumes after the last committed
micro-batch.

Sinks: every micro-batch is written by ``foreachBatch`` into its own
``batch_id=<n>`` sub-folder with overwrite, so a batch replayed after a
failure replaces its own output instead of adding to it.  Readers see the
folder as one table partitioned by batch_id; "upsert" tables are read as the
row of the latest batch per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from reelstats.operators.latest import latest_by_key
from reelstats.workspace import glob_paths, path_exists

FEED_SCHEMA = StructType(
    [
        StructField("src_file", StringType()),
        StructField("line_no", LongType()),
        StructField("feed", StringType()),
        StructField("line", StringType()),
        StructField("arrived_at", TimestampType()),
    ]
)


def feed_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Delivered feed rows as a stream, files taken oldest first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the batch overwrites them."""
    df.write.mode("overwrite").parquet(f"{table_dir}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All rows written so far, with their batch_id; empty when none were."""
    full = StructType.fromDDL(schema).add("batch_id", LongType())
    if path_exists(spark, table_dir):
        return spark.read.schema(full).parquet(table_dir)
    return spark.createDataFrame([], full)


def read_upserted(spark: SparkSession, table_dir: str, schema: str, key: Sequence[str]) -> DataFrame:
    """The current table of an upsert sink: each key's row from its latest batch."""
    rows = read_batches(spark, table_dir, schema)
    payload = [f.name for f in StructType.fromDDL(schema).fields if f.name not in key]
    return latest_by_key(rows, list(key), ["batch_id"], payload).select(
        *[f.name for f in StructType.fromDDL(schema).fields]
    )


def run_to_end(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now through ``handler``, then stop.

    The same call on the same checkpoint resumes where the last run stopped;
    with a processing-time trigger instead the query would keep running.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(handler)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def distinct_deliveries(feed: DataFrame, layout: str) -> DataFrame:
    """Rows of one layout with each (src_file, line_no) kept once across the stream.

    Copies of a delivered line hold the same text, so whichever copy the
    state store keeps gives the same parsed row.  The state keeps every line
    key, which is exact for any delay of a first or repeated delivery.
    """
    rows = feed.where(F.col("feed") == F.lit(layout))
    return rows.dropDuplicates(["src_file", "line_no"])


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Batches that a versioned table was completely written for, oldest first.

    Read from folder names, so a version without rows counts.
    """
    done = glob_paths(spark, f"{table_dir}/batch_id=*/_SUCCESS")
    return sorted(int(path.rsplit("/", 2)[1].removeprefix("batch_id=")) for path in done)
