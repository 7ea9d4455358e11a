"""Where jobs put the folders they create: saved stages, results, state.

Jobs that write take an explicit output path.  The ready-made query functions
need a place of their own, and use a fresh folder under the shared folder the
cluster names in ``spark.checkpoint.dir``; every executor and a restarted
driver can reach it.  Only a local session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local sessions if unset."""
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_CONF, None
    )
    if configured:
        return configured.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at storage every executor shares"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelstats-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure DataFrame.checkpoint() has a reliable place to write."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, on any file system Spark can reach."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, sorted; empty when none match."""
    hpath, fs = _hadoop_path(spark, pattern)
    found = fs.globStatus(hpath)
    return sorted(str(s.getPath().toString()) for s in found) if found else []


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name, unique to this run, under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex}"
