"""Word and shingle hashes of whole Arrow text batches, computed with numpy.

Texts stay in Arrow's UTF-8 buffer; words are found and hashed for a whole block
of texts at once, so no Python code runs per word.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
# Texts are hashed in blocks of about this many bytes (a longer text is a block by itself).
BLOCK_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes between words: the space and the ASCII control characters tab to carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[32, *range(9, 14)]] = True
#: Bytes between words when punctuation doesn't count: all ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up = np.full(n + 1, _BASE, dtype=np.uint64)
    down = np.full(n + 1, pow(_BASE, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def text_blocks(
    texts: pa.Array | pa.ChunkedArray, lower: bool = False
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into blocks: (first row, UTF-8 bytes, offsets of the texts).

    ``lower`` turns the letters of all alphabets to lower case first.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        # Only the block at hand is copied, never the whole column.
        block = pc.fill_null(texts.slice(first, last - first).cast(pa.large_string()), "")
        if lower:
            block = pc.utf8_lower(block)
        _, offsets, data = block.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[block.offset : block.offset + len(block) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
        yield first, data[offsets[0] : offsets[-1]], offsets - offsets[0]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where every word starts and where it ends, in order; no word reaches into the next text."""
    if not len(data):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    inside = ~between[data]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    after = np.empty_like(inside)
    after[0], after[1:] = False, inside[:-1]
    after[edges] = False
    starts = np.flatnonzero(inside & ~after)
    before = np.empty_like(inside)
    before[-1], before[:-1] = False, inside[1:]
    before[edges[edges > 0] - 1] = False
    return starts, np.flatnonzero(inside & ~before) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes in every span; A-Z count as a-z."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    # Rounded up, so that blocks of about the same size share the tables of powers.
    up, down = _powers(-(-len(data) // BLOCK_BYTES) * BLOCK_BYTES)
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[LOWER][data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 64-bit hash of every word, in order; A-Z count as a-z."""
    starts, ends = word_spans(data, offsets, between)
    return np.searchsorted(offsets, starts, side="right") - 1, span_hashes(data, starts, ends)


def shingles(
    doc: np.ndarray, words: np.ndarray, n_docs: int, size: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of ``size`` words, in order.

    A text with fewer words gives one shingle of all its words; one without words, none.
    """
    counts = np.bincount(doc, minlength=n_docs)
    firsts = np.cumsum(counts) - counts
    n = max(len(words) - size + 1, 0)
    values = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        values = values * np.uint64(_STEP) + words[j : j + n]
    whole = doc[:n] == doc[size - 1 : size - 1 + n]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if not len(short):
        return doc[:n][whole], mix(values[whole])
    sequences = counts[short].astype(np.uint64)
    for j in range(size - 1):
        more = counts[short] > j
        sequences[more] = sequences[more] * np.uint64(_STEP) + words[firsts[short][more] + j]
    docs = np.concatenate([doc[:n][whole], short])
    order = np.argsort(docs, kind="stable")
    return docs[order], mix(np.concatenate([values[whole], sequences]))[order]


def shingle_sets(
    doc: np.ndarray, values: np.ndarray, n_docs: int, bits: int = 48
) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ascending within it, cut to their first ``bits`` bits."""
    values = values >> np.uint64(64 - bits)
    if n_docs <= 1 << (64 - bits):
        keys = np.sort((doc.astype(np.uint64) << np.uint64(bits)) | values)
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
        return (keys >> np.uint64(bits)).astype(np.int64), keys & np.uint64((1 << bits) - 1)
    order = np.lexsort((values, doc))
    doc, values = doc[order], values[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (values[1:] != values[:-1])
    return doc[new], values[new]
