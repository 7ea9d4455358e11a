"""Exact distribution of encoded document lengths, for choosing a context limit."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How the vocabulary's text is split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Lengths are summed in ranges of this width first, so no single task sorts all of them.
RANGE = 1024


def _counter(ranks: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            lengths = [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"]
            )

    return count


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens) of every document under a byte-level BPE vocabulary.

    ``vocabulary`` is a file of ranks as tiktoken reads it; the caller's machine reads it
    and sends it to the tasks.  Strings of special tokens are ordinary text.  A null text
    has no tokens.
    """
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_counter(ranks), "doc_id long, n_tokens long")


def length_histogram(counts: DataFrame) -> DataFrame:
    """One row per length that occurs, with what a context limit of that length means.

    - ``n_tokens``, ``n_docs``: the length and how many documents have it
    - ``docs_longer``, ``tokens_longer``: documents beyond the limit and all their tokens
    - ``tokens_kept``: tokens left if every document is cut at the limit
    - ``share_whole``: share of documents that fit uncut, which makes the length the
      quantile of that share

    All figures are exact.  ``kept_at`` answers limits between two lengths.  Documents are
    counted before anything is ordered, so the sums run over lengths, not documents.
    """
    lengths = counts.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs")).withColumn(
        "range", F.floor(F.col("n_tokens") / RANGE)
    )
    ranges = lengths.groupBy("range").agg(
        F.sum("n_docs").alias("range_docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("range_tokens")
    )
    above = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "range",
        *(F.coalesce(F.sum(f"range_{c}").over(above), F.lit(0)).alias(f"{c}_above") for c in ("docs", "tokens")),
        F.sum("range_docs").over(Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("all_docs"),
        F.sum("range_tokens").over(Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("all_tokens"),
    )
    longer = Window.partitionBy("range").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    within = {"docs": F.col("n_docs"), "tokens": F.col("n_docs") * F.col("n_tokens")}
    return (
        lengths.join(ranges, "range")
        .withColumns({
            f"{c}_longer": F.col(f"{c}_above") + F.coalesce(F.sum(v).over(longer), F.lit(0)) for c, v in within.items()
        })
        .select(
            "n_tokens",
            "n_docs",
            "docs_longer",
            "tokens_longer",
            (F.col("all_tokens") - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens")).alias("tokens_kept"),
            (1 - F.col("docs_longer") / F.col("all_docs")).alias("share_whole"),
        )
    )


def kept_at(histogram: DataFrame, limit: int) -> DataFrame:
    """One row for any context limit: documents cut, tokens kept and tokens lost."""
    cut = F.col("n_tokens") > limit
    return histogram.agg(
        F.coalesce(F.sum(F.when(cut, F.col("n_docs"))), F.lit(0)).alias("docs_cut"),
        F.coalesce(F.sum(F.col("n_docs") * F.least("n_tokens", F.lit(limit))), F.lit(0)).alias("tokens_kept"),
        F.coalesce(F.sum(F.when(cut, F.col("n_docs") * (F.col("n_tokens") - limit))), F.lit(0)).alias("tokens_lost"),
    )
