"""Ready-made corpus jobs, each a function of (spark, data_dir) over the tables there."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.collocations import collocations
from reelstats.llm.decontaminate import benchmark_leaks
from reelstats.llm.jaccard_join import similar_text_groups
from reelstats.llm.language_id import fit_languages, predict_language
from reelstats.llm.packing import pack_documents
from reelstats.llm.pitman_yor import score_texts
from reelstats.llm.repeated_lines import without_repeated_lines
from reelstats.llm.token_lengths import length_histogram, token_counts
from reelstats.llm.toxicity import fit_severity, labelled_texts, score_severity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence of every piece of every document, near copies in different ones."""
    docs = _table(spark, data_dir, "documents")
    groups = similar_text_groups(docs.select("doc_id", F.lower("text").alias("text"))).dropDuplicates(["doc_id"])
    # Texts without words are in no group; equal ones are still copies.
    cluster = F.when(F.col("n_shingles") > 0, F.col("component_id").cast("string")).otherwise(F.col("text"))
    return pack_documents(docs.join(groups.hint("merge"), "doc_id", "left"), cluster=cluster)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    languages = fit_languages(docs.filter(~held_out))
    return predict_language(docs, languages).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without later copies of repeated passages."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs)


def token_length_histogram(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """What every context limit means for the documents; the vocabulary defaults to one in TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return length_histogram(token_counts(_table(spark, data_dir, "documents"), vocabulary))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items stand in which documents."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    return score_severity(docs, fit_severity(labelled_texts(docs, _table(spark, data_dir, "labels"))))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates every document belongs to."""
    return similar_text_groups(_table(spark, data_dir, "documents"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document's text is, learned from six sevenths of the documents."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("learned"))
    scores = score_texts(docs)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), *scores.columns[2:])


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    return collocations(_table(spark, data_dir, "documents"))
