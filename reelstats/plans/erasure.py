"""Erase what is stored about users who ask for it.

The three tables are written anew side by side in one version folder.  The report is saved
last, and only with it does the version count: a run stopped midway changes nothing for
readers, who go on using the version before.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources import tables
from reelstats.workspace import glob_paths, new_run_dir

ERASED_FROM = (tables.RATINGS, tables.USERS, tables.FEED_LINES)


def _about(table: str, user_ids: Sequence[str]) -> Column:
    """True for rows about one of the users; never null."""
    user = F.col("user_id") if table != tables.FEED_LINES else F.substring_index(F.regexp_replace("line", "^\ufeff", ""), ":", 1)
    listed = F.coalesce(user.isin(list(user_ids)), F.lit(False))
    return listed & F.col("feed").isin(tables.RATINGS, tables.USERS) if table == tables.FEED_LINES else listed


def published_version(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the newest complete version of the tables, or None."""
    done = glob_paths(spark, f"{out_dir.rstrip('/')}/version-*/report/_SUCCESS")
    return done[-1].rsplit("/", 2)[0] if done else None


def erase_users(stored: dict[str, DataFrame], user_ids: Sequence[str], out_dir: str) -> DataFrame:
    """Write ``ratings``, ``users`` and ``feed_lines`` without the users; report what was erased.

    Ids are compared as exact text.  A delivered line belongs to the id before its first
    ``:``.  All other rows stay as they are, repeated ones included.  The report has one row
    for each table and file that lost rows.
    """
    spark = stored[tables.RATINGS].sparkSession
    number = len(glob_paths(spark, f"{out_dir.rstrip('/')}/version-*"))
    version = f"{out_dir.rstrip('/')}/version-{number:08d}-{uuid.uuid4().hex}"
    reports = []
    for name in ERASED_FROM:
        erased = _about(name, user_ids)
        stored[name].where(~erased).write.parquet(tables.table_path(version, name))
        per_file = stored[name].groupBy("src_file").agg(F.count(F.when(erased, 1)).alias("n_erased"), F.count(F.when(~erased, 1)).alias("n_kept"))
        reports.append(per_file.where("n_erased > 0").select(F.lit(name).alias("table_name"), "src_file", "n_erased", "n_kept"))
    reduce(DataFrame.unionAll, reports).write.parquet(f"{version}/report")
    return spark.read.parquet(f"{version}/report")


def erase_users_job(spark: SparkSession, data_dir: str, user_ids: Sequence[str] = ("7",)) -> DataFrame:
    """The tables without user 7 (or those given), in a new folder."""
    stored = {name: tables.load_table(spark, data_dir, name) for name in ERASED_FROM}
    return erase_users(stored, user_ids, new_run_dir(spark, "erase_users"))
