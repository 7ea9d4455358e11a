"""Benchmark items that stand inside documents, however long the documents are.

Containment of a short item in a long text can't be read from one MinHash of the text.
Items are therefore put into size bands, and for each band a text is cut into overlapping
windows of a size that suits it, so that an item's passage always lies within one window.
An item and a window that agree in any of 64 MinHash values are candidates, and the
item's share of shingles found in the whole text decides.  Items with fewer words than a
shingle are looked up among all runs of as many words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.words import PUNCTUATION, SHINGLE_WORDS, mix, shingle_sets, shingles, text_blocks, word_hashes

THRESHOLD = 0.75
HASHES = 64
# Documents are searched for this many items at a time, which bounds the index a task holds.
ITEMS_AT_ONCE = 20_000
BYTES_AT_ONCE = 32_000_000
# Shorter items, such as single-word answers, stand in too many texts by chance.
PHRASE_WORDS = 3

_SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64))


def _min_hashes(values: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    return mix(values[None, :] ^ _SEEDS[:, None]).min(axis=1) ^ _SEEDS


class ItemIndex:
    """MinHash values of benchmark items by size band, with the items' shingles."""

    def __init__(self, item_ids: list[int], texts: pa.Array):
        self.items: list[tuple[int, np.ndarray]] = []
        # Hash and id of every item with fewer words than a shingle, by number of words.
        self.phrases: dict[int, list[tuple[int, int]]] = {}
        for first, data, offsets in text_blocks(texts, lower=True):
            n = len(offsets) - 1
            words = word_hashes(data, offsets, PUNCTUATION)
            counts = np.bincount(words[0], minlength=n)
            doc, values = shingle_sets(*shingles(*words, n), n)
            parts = np.split(values, np.cumsum(np.bincount(doc, minlength=n))[:-1])
            self.items += [(item_ids[first + i], v) for i, v in enumerate(parts) if counts[i] >= SHINGLE_WORDS]
            for size in set(counts[(counts > 0) & (counts < SHINGLE_WORDS)].tolist()):
                runs = zip(*(column.tolist() for column in shingles(*words, n, size)))
                self.phrases.setdefault(size, []).extend((v, item_ids[first + i]) for i, v in runs if counts[i] == size)
        self.shingles = np.unique(np.concatenate([v for _, v in self.items])) if self.items else np.empty(0, np.uint64)
        # A quick test on some bits of a shingle spares most of the exact searches.
        self.marks = np.zeros(1 << 24, dtype=bool)
        self.marks[self.shingles & np.uint64((1 << 24) - 1)] = True
        self.bands: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        bands = np.array([len(v).bit_length() - 1 for _, v in self.items], dtype=np.int64)
        for band in np.unique(bands):
            members = np.flatnonzero(bands == band)
            keys = np.concatenate([_min_hashes(self.items[i][1]) for i in members])
            order = np.argsort(keys, kind="stable")
            self.bands[int(band)] = keys[order], np.repeat(members, HASHES)[order]

    def found(self, values: np.ndarray) -> np.ndarray:
        """Which shingles belong to any item."""
        hits = np.flatnonzero(self.marks[values & np.uint64((1 << 24) - 1)])
        return hits[np.isin(values[hits], self.shingles)]

    def short_items(self, doc: np.ndarray, words: np.ndarray, n_docs: int) -> Iterator[tuple[int, int]]:
        """(text, item id) of the items with fewer words than a shingle, given all words."""
        counts = np.bincount(doc, minlength=n_docs)
        for size, phrases in self.phrases.items():
            owner, runs = shingles(doc, words, n_docs, size)
            if size < PHRASE_WORDS:
                alone = counts[owner] == size
                owner, runs = owner[alone], runs[alone]
            hits = np.isin(runs, np.array([value for value, _ in phrases], dtype=np.uint64))
            texts: dict[int, set[int]] = {}
            for text, run in zip(owner[hits].tolist(), runs[hits].tolist()):
                texts.setdefault(run, set()).add(text)
            yield from ((text, item_id) for value, item_id in phrases for text in texts.get(value, ()))

    def search(self, values: np.ndarray, hits: np.ndarray) -> Iterator[tuple[int, float]]:
        """(item id, containment) of the items inside a text, given its shingles in order."""
        candidates: set[int] = set()
        for band, (keys, members) in self.bands.items():
            # An item of this band has under ``step`` shingles; windows are two steps long.
            step = 2 << band
            windows = np.unique(np.concatenate([hits // step, np.maximum(hits // step - 1, 0)]))
            for window in windows:
                least = _min_hashes(values[window * step : (window + 2) * step])
                low, high = np.searchsorted(keys, least), np.searchsorted(keys, least, side="right")
                for i in np.flatnonzero(low < high):
                    candidates.update(members[low[i] : high[i]].tolist())
        own = np.unique(values[hits])
        for i in sorted(candidates):
            item_id, wanted = self.items[i]
            share = len(np.intersect1d(wanted, own, assume_unique=True)) / len(wanted)
            if share >= THRESHOLD:
                yield item_id, share


def _leaks(index: ItemIndex, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
    """(row, item id, containment) of the items inside a batch of texts."""
    for first, data, offsets in text_blocks(texts, lower=True):
        words = word_hashes(data, offsets, PUNCTUATION)
        for d, item_id in index.short_items(*words, len(offsets) - 1):
            yield first + d, item_id, 1.0
        doc, values = shingles(*words, len(offsets) - 1)
        values = values >> np.uint64(16)
        hits = index.found(values)
        for d in np.unique(doc[hits]):
            start, end = np.searchsorted(doc, [d, d + 1])
            own = hits[(hits >= start) & (hits < end)] - start
            for item_id, share in index.search(values[start:end], own):
                yield first + int(d), item_id, share


def _indexes(benchmark: DataFrame, items_at_once: int) -> Iterator[ItemIndex]:
    """Indexes that together hold all items, each of a bounded number and size."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    count, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // items_at_once), -(-size // BYTES_AT_ONCE))
    for block in range(blocks):
        some = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        yield ItemIndex(some.column("item_id").to_pylist(), some.column("text"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """(doc_id, item_id, containment) of every benchmark item found in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    Containment is the share of the item's distinct word 5-grams that stand in the document,
    0.75 at least; case and punctuation don't count.  An item of three or four words is found
    wherever they stand in a row, a shorter one only in texts of just these words.  Null and
    empty texts match nothing, repeated items are found each, and an empty table on either
    side gives an empty result.
    """

    def searcher(index: ItemIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, item_ids, shares = zip(*found) if (found := list(_leaks(index, batch.column("text")))) else ((),) * 3
                doc_ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(item_ids, pa.int64()), pa.array(shares, pa.float64())],
                    ["doc_id", "item_id", "containment"],
                )

        return search

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = [
        texts.mapInArrow(searcher(index), "doc_id long, item_id long, containment double")
        for index in _indexes(benchmark, items_at_once)
    ]
    return reduce(DataFrame.union, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""

    def cleaner(index: ItemIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), dtype=bool)
                keep[[row for row, _, _ in _leaks(index, batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        return clean

    for index in _indexes(benchmark, items_at_once):
        docs = docs.mapInArrow(cleaner(index), docs.schema)
    return docs
