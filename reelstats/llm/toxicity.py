"""Severity of toxic language by cumulative-link ordinal regression.

P(grade <= j) = sigmoid(threshold_j - w . x): all ordered thresholds share the weights w,
and x marks which words a text holds.  The model is fitted on all graded texts: Spark counts
their words, and a logistic regression holds every text against every threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.words import PUNCTUATION, text_blocks, word_hashes
from reelstats.operators.skew import fits_broadcast

# Words of fewer graded texts say nothing certain.
LEAST_TEXTS = 3
# Weight of the penalty that leaves only words whose grades differ beyond chance.
SPARSITY = 2.0
RIDGE = 0.05
# Kept documents are copied out in parts of this many rows, which bounds a task's memory.
FILTER_ROWS = 500

_MARK_BITS = np.uint64((1 << 22) - 1)


@dataclass(frozen=True)
class OrdinalModel:
    """Word hashes in ascending order with their weights, and the thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_most(self, scores: np.ndarray) -> np.ndarray:
        """P(grade <= j) for every grade but the highest, one column each."""
        return 1 / (1 + np.exp(np.clip(scores[:, None] - self.thresholds, -500, 500)))


def _matches(known: np.ndarray, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts: first row, number of texts, and pairs of a text and the place of a known word it holds."""
    marks = np.zeros(int(_MARK_BITS) + 1, dtype=bool)
    marks[known & _MARK_BITS] = True
    for first, data, offsets in text_blocks(texts, lower=True):
        doc, words = word_hashes(data, offsets, PUNCTUATION)
        near = np.flatnonzero(marks[words & _MARK_BITS])
        place = np.minimum(np.searchsorted(known, words[near]), max(len(known) - 1, 0))
        found = known[place] == words[near] if len(near) else np.zeros(0, dtype=bool)
        # A word counts once for a text, however often it stands there.
        pairs = np.unique(np.stack([doc[near][found], place[found]]), axis=1)
        yield first, len(offsets) - 1, pairs[0], pairs[1]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a block of texts, how many texts hold it and the sum of their grades."""
    for batch in batches:
        grades = batch.column("grade").to_numpy()
        for first, data, offsets in text_blocks(batch.column("text"), lower=True):
            doc, words = word_hashes(data, offsets, PUNCTUATION)
            order = np.lexsort((doc, words))
            doc, words = doc[order], words[order]
            new = np.ones(len(doc), dtype=bool)
            new[1:] = (doc[1:] != doc[:-1]) | (words[1:] != words[:-1])
            words, place = np.unique(words[new], return_inverse=True)
            total = np.bincount(place, weights=grades[first + doc[new]], minlength=len(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(np.bincount(place, minlength=len(words))), pa.array(total.astype(np.int64))],
                ["word", "texts", "total"],
            )


def _telling_words(known: DataFrame, mean: float, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and text counts of the words whose texts have other grades than the average text, beyond the sparsity penalty."""
    counts = known.mapInArrow(_count_words, "word long, texts long, total long").groupBy("word").agg(
        F.sum("texts").alias("texts"), F.sum("total").alias("total")
    )
    beyond = F.abs(F.col("total") - F.col("texts") * F.lit(mean)) > SPARSITY * F.sqrt(F.col("texts") * F.lit(top))
    found = counts.filter((F.col("texts") >= LEAST_TEXTS) & beyond).select("word", "texts").toPandas()
    words = found["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], found["texts"].to_numpy(dtype=float)[order]


def _held_words(known_words: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text as its grade and the places of the known words it holds."""

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, doc, place in _matches(known_words, batch.column("text")):
                ends = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=n))]).astype(np.int32)
                held = pa.ListArray.from_arrays(pa.array(ends), pa.array(place.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("grade").slice(first, n), held], ["grade", "held"])

    return hold


def _regress(
    rows: DataFrame, places: np.ndarray, scale: np.ndarray, top: int, **penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the words at ``places`` and the thresholds, from rows (held, above, texts).

    The penalty applies to each weight divided by its ``scale``.
    """
    names = [*map(str, places), *(f">{j}" for j in range(top))]
    scale = np.concatenate([scale, np.ones(top)])
    vectors = CountVectorizerModel.from_vocabulary(names, inputCol="held", outputCol="marks").transform(rows)
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(scale), inputCol="marks", outputCol="features").transform(vectors)
    model = LogisticRegression(labelCol="above", weightCol="texts", standardization=False, **penalty).fit(scaled)
    found = model.coefficients.toArray() * scale
    return found[: len(places)], -(model.intercept + found[len(places) :])


def fit_severity(graded: DataFrame) -> OrdinalModel:
    """A model from all texts with an integer ``grade``, 0 for harmless and higher for worse.

    Rows without text or grade are left out.  Without any graded text, or with one grade
    only, the model calls everything harmless.
    """
    known = graded.filter("text is not null and grade >= 0").select(F.col("grade").cast("int").alias("grade"), "text")
    n, mean, least, top = known.agg(F.count("grade"), F.avg("grade"), F.min("grade"), F.max("grade")).first()
    if least == top:
        return OrdinalModel(np.empty(0, dtype=np.uint64), np.empty(0), np.empty(0))
    words, counts = _telling_words(known, mean, top)
    # Texts with the same telling words and grade are one row with a weight.
    texts = known.mapInArrow(_held_words(words), "grade int, held array<int>").groupBy("grade", "held").count()
    rows = texts.select(
        "grade", "held", F.col("count").cast("double").alias("texts"), F.explode(F.sequence(F.lit(0), F.lit(top - 1))).alias("cut")
    ).select(
        (F.col("grade") > F.col("cut")).cast("double").alias("above"),
        "texts",
        # The lowest threshold is the intercept; the others are told from it.
        F.concat(F.col("held").cast("array<string>"), F.array_remove(F.array(F.concat(F.lit(">"), "cut")), ">0")).alias("held"),
    ).persist()
    # Choose the words that matter, then fit their weights without the sparsity penalty.
    places = np.arange(len(words))
    weights, _ = _regress(rows, places, 1 / np.sqrt(counts * top), top, elasticNetParam=1.0, regParam=SPARSITY / (n * top))
    places = places[weights != 0]
    weights, cuts = _regress(rows, places, np.ones(len(places)), top, regParam=RIDGE / (n * top))
    rows.unpersist()
    return OrdinalModel(words[places], weights, np.maximum.accumulate(cuts))


def _exceeding(model: OrdinalModel, texts: pa.Array) -> np.ndarray:
    """P(grade > j) of every text (row) for every grade j but the highest (column)."""
    scores = [np.empty(0)]
    for _, n, doc, place in _matches(model.words, texts):
        scores.append(np.bincount(doc, weights=model.weights[place], minlength=n))
    return 1 - model.at_most(np.concatenate(scores))


def _scorer(model: OrdinalModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            beyond = _exceeding(model, batch.column("text"))
            toxic = beyond[:, 0] if beyond.shape[1] else np.zeros(len(beyond))
            grades = (beyond >= 0.5).sum(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(beyond.sum(axis=1)), pa.array(toxic), pa.array(grades)],
                ["doc_id", "expected_severity", "p_toxic", "grade"],
            )

    return score


def score_severity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Per document: expected severity, P(grade above 0) and the median grade.

    A null or empty text has no words and gets the score of a text without known ones.
    Columns other than doc_id and text are ignored; a repeated row is scored each time.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(
        _scorer(model), "doc_id long, expected_severity double, p_toxic double, grade int"
    )


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, grade) of all labelled documents, ``toxic`` as their grade."""
    grades = labels.filter("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("grade"))
    # Texts are shuffled only for more labels than a task can hold.
    return docs.join(F.broadcast(grades) if fits_broadcast(grades) else grades, "doc_id").select("text", "grade")


def without_toxic(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """The documents whose median grade is 0, with all their columns."""

    def harmless(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = pa.array((_exceeding(model, batch.column("text")) < 0.5).all(axis=1))
            for first in range(0, len(batch), FILTER_ROWS):
                yield batch.slice(first, FILTER_ROWS).filter(keep.slice(first, FILTER_ROWS))

    return docs.mapInArrow(harmless, docs.schema)
