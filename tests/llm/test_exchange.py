"""Saved blocks stay apart, so tasks never hold many of them."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reelstats.llm.exchange import saved


def test_large_rows_are_saved_in_small_row_groups(spark, scratch_dir):
    # Made-up blocks: 30 rows of 2 MB that hardly compress, written by one task.
    rows = spark.range(0, 30, 1, 1).select(F.col("id").alias("block"), F.randstr(2 << 20, 1).alias("tokens"))
    assert saved(rows, f"{scratch_dir}/blocks").select("block").distinct().count() == 30
    (file,) = glob.glob(f"{scratch_dir}/blocks/*.parquet")
    groups = pq.ParquetFile(file).metadata
    assert max(groups.row_group(i).num_rows for i in range(groups.num_row_groups)) <= 15
