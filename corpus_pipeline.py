"""From raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir), works on what the stage before kept and, but
for the last, returns documents with the same columns.  Stages are saved as they finish,
so a lost executor costs no more than its part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.decontaminate import without_leaks
from reelstats.llm.jaccard_join import without_near_duplicates
from reelstats.llm.packing import pack_documents
from reelstats.llm.repeated_lines import without_repeated_lines
from reelstats.llm.toxicity import fit_severity, labelled_texts, without_toxic
from reelstats.workspace import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones finds harmless."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return without_toxic(docs, fit_severity(labelled_texts(docs, labels)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of passages; those of nothing else go."""
    lines = without_repeated_lines(docs)
    changed = F.col("lines_removed") > 0
    return (
        lines.filter(~changed | (F.trim("text") != ""))
        .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
        .select(docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training sequence of every piece of every document."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each saved and read again before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        saved = f"{folder}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(saved)
        docs = spark.read.parquet(saved)
    return docs
