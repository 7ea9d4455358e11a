"""Removal of passages that repeat, found with a suffix array over lines.

Every line is a symbol.  Prefix doubling ranks the suffixes of all documents by their
first 1, 2, 4, ... lines: a round sorts the pairs of ranks that stand 2**k lines apart and
numbers them.  Ranks of the suffixes at a run's start and 2**k lines before its end name
the run, and suffixes with one name form an interval of the suffix array whose longest
common prefix covers the run.

A run counts from ``min_words`` words, so no rank needs to see more than that many lines,
and a stretch of repeated lines with fewer words never enters the sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelstats.operators.ordering import with_global_position
from reelstats.workspace import ensure_checkpoint_dir

MIN_WORDS = 50
# Stretches of lines that a task holds as Python objects at once.
SLICE_ROWS = 500
_SPACES = " \t\x0b\f\r"


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that hold words: (doc_id, place, line, words), places counted without blank lines."""
    lines = F.transform(
        F.split("text", "\n"),
        lambda line: F.struct(F.xxhash64(line).alias("line"), F.regexp_count(line, F.lit(r"[^ \t\x0B\f\r]+")).alias("words")),
    )
    return docs.select("doc_id", F.posexplode(F.filter(lines, lambda x: x["words"] > 0)).alias("place", "x")).select(
        "doc_id", "place", "x.*"
    )


def _least_runs(min_words: int):
    """For every start, the lengths of the shortest runs with enough words.

    Runs are shortest seen from their start or from their end; together they cover exactly
    the lines of all longer runs.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, len(b), SLICE_ROWS)):
            out = []
            for doc_id, stretch in zip(batch.column("doc_id").to_pylist(), batch.column("stretch").to_pylist()):
                after = np.cumsum([line["words"] for line in stretch])
                before = after - [line["words"] for line in stretch]
                n = len(stretch)
                ends = np.searchsorted(after, before + min_words)
                starts = np.searchsorted(before, after - min_words, side="right") - 1
                found = {(i, int(e) - i + 1) for i, e in enumerate(ends) if e < n}
                found |= {(int(s), j - int(s) + 1) for j, s in enumerate(starts) if s >= 0}
                lengths: list[list[int]] = [[] for _ in stretch]
                for start, length in sorted(found):
                    lengths[start].append(length)
                out += [
                    (doc_id, stretch[0]["place"], line["place"], line["line"], own) for line, own in zip(stretch, lengths)
                ]
            columns = list(zip(*out)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "stretch", "place", "line", "lengths"]
            )

    return runs


def _ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Number the keys that occur more than once in ascending order; others rank 0."""
    several = rows.filter(" and ".join(f"{k} <> 0" for k in keys)).groupBy(*keys).count().filter("count > 1").drop("count")
    numbers = with_global_position(several, keys, "rank")
    return rows.join(numbers, keys, "left").withColumn("rank", F.coalesce("rank", F.lit(0))).drop(*keys)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of repeated runs of lines: (doc_id, first, last), lines counted from 0.

    Blank lines aren't counted.  The copy in the lowest doc_id, and there the first one,
    stays.  Runs may overlap.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = _lines(docs)
    repeated = lines.groupBy("line").count().filter("count > 1").select("line").checkpoint()
    in_order = Window.partitionBy("doc_id").orderBy("place")
    stretches = (
        lines.join(repeated, "line", "left_semi")
        .dropDuplicates(["doc_id", "place"])
        .withColumn("gap", F.col("place") - F.row_number().over(in_order))
        .groupBy("doc_id", "gap")
        .agg(F.sort_array(F.collect_list(F.struct("place", "line", "words"))).alias("stretch"), F.sum("words").alias("words"))
        .filter(F.col("words") >= min_words)
        .select("doc_id", "stretch")
    )
    rows = stretches.mapInArrow(
        _least_runs(min_words), "doc_id long, stretch int, place int, line long, lengths array<int>"
    ).checkpoint()
    longest = rows.agg(F.max(F.array_max("lengths"))).first()[0] or 0

    ranks = _ranked(rows, ["line"])
    later, width = [], 1
    while width <= longest:
        ahead = Window.partitionBy("doc_id", "stretch").orderBy("place").rowsBetween(0, width)
        ranks = ranks.withColumn("ranks", F.collect_list("rank").over(ahead)).checkpoint()
        runs = (
            ranks.filter("rank > 0")
            .withColumn("length", F.explode("lengths"))
            .filter((F.col("length") >= width) & (F.col("length") < 2 * width))
            .select("doc_id", "place", "length", "rank", F.get("ranks", F.col("length") - width).alias("end_rank"))
            .filter("end_rank > 0")
        )
        name = ["length", "rank", "end_rank"]
        firsts = (
            runs.groupBy(*name)
            .agg(F.min(F.struct("doc_id", "place")).alias("kept"), F.count(F.lit(1)).alias("copies"))
            .filter("copies > 1")
            .drop("copies")
            .checkpoint()
        )
        # A run that overlaps the kept copy loses only the lines after it.
        overlap = F.when(F.col("doc_id") == F.col("kept.doc_id"), F.col("kept.place") + F.col("length")).otherwise(0)
        later.append(
            runs.join(firsts, name)
            .filter(F.struct("doc_id", "place") > F.col("kept"))
            .select("doc_id", F.greatest("place", overlap).alias("first"), (F.col("place") + F.col("length") - 1).alias("last"))
            .filter("first <= last")
        )
        width *= 2
        if width <= longest:
            pairs = ranks.withColumn("next_rank", F.coalesce(F.get("ranks", F.lit(width // 2)), F.lit(0)))
            ranks = _ranked(pairs.withColumnRenamed("rank", "own_rank").drop("ranks"), ["own_rank", "next_rank"])
    if not later:
        return rows.selectExpr("doc_id", "place AS first", "place AS last").limit(0)
    result = later[0]
    for more in later[1:]:
        result = result.union(more)
    return result


@F.pandas_udf(StringType())
def _without(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """Texts without the lines of the given runs."""

    def cut(text: str | None, own) -> str | None:
        if text is None:
            return None
        gone = {place for run in own for place in range(run["first"], run["last"] + 1)}
        kept, place = [], -1
        for line in text.split("\n"):
            place += bool(line.strip(_SPACES))
            if place not in gone or not line.strip(_SPACES) and place + 1 not in gone:
                kept.append(line)
        return "\n".join(kept)

    return pd.Series([cut(t, r) for t, r in zip(texts, runs)], dtype=object)


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with later copies of repeated passages removed from ``text``.

    All columns stay; ``lines_removed`` is added, 0 where a text is as it was.  A text of
    repeated passages only becomes empty.  Null and empty texts stay as they are.  Rows that
    repeat a doc_id count as one document and lose the same lines.
    """
    runs = repeated_runs(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), min_words)
    places = F.size(F.array_distinct(F.flatten(F.transform("__runs", lambda r: F.sequence(r["first"], r["last"])))))
    runs = (
        runs.groupBy(F.col("doc_id").alias("__id"))
        .agg(F.collect_set(F.struct("first", "last")).alias("__runs"))
        .withColumn("__removed", places)
    )
    joined = docs.join(runs.hint("shuffle_hash"), F.col("doc_id") == F.col("__id"), "left")
    changed = F.col("__id").isNotNull()
    cut = _without(F.when(changed, F.col("text")), F.col("__runs"))
    return (
        joined.withColumn("text", F.when(changed, cut).otherwise(F.col("text")))
        .withColumn("lines_removed", F.coalesce("__removed", F.lit(0)))
        .drop("__id", "__runs", "__removed")
    )
