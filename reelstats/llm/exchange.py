"""Sums over a whole corpus for work that is done in blocks of texts.

A block asks for figures by key, such as how often a word occurs: its own figures for every
key are summed with those of all other blocks and the totals sent back to the blocks that
asked.  A key that is everywhere costs one entry a block, so none is too hot, and no task
ever holds all keys.  Arrays of numbers travel as bytes, their first bytes together, then
the second ones and so on: the upper ones are mostly zero and compress.

Blocks and parts of the key range are as many as the input is large, so a part is never
larger than a block.  Where executors have memory to spare, larger blocks mean fewer rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelstats.llm.disk import finished_shuffles_removed

REQUEST = "part int, block long, keys binary, figures binary"
REPLY = "part int, block long, figures binary"
# Parquet otherwise gathers at least 100 rows before it looks at their size, and readers take a
# row group at once.  A row can be a block of many megabytes.
ROW_GROUPS = {
    "parquet.block.size": str(16 << 20),
    "parquet.block.size.row.check.min": "1",
    "parquet.page.size.row.check.min": "1",
}


def packed(array: np.ndarray) -> bytes:
    """Numbers of 0 and more in as few bytes each as the largest needs, which the first byte tells."""
    largest = int(array.max(initial=0))
    size = next(s for s in (1, 2, 4, 8) if largest < 256**s)
    return bytes([size]) + array.astype(f"u{size}").reshape(-1).view(np.uint8).reshape(-1, size).T.tobytes()


def numbers(value: pa.Scalar, dtype: type = np.int64) -> np.ndarray:
    data = np.frombuffer(value.as_buffer(), dtype=np.uint8)
    return data[1:].reshape(data[0], -1).T.copy().view(f"u{data[0]}").reshape(-1).astype(dtype, copy=False)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, a place where each occurs, and the number of the key at every place."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    number = np.empty(len(keys), dtype=np.int32)
    number[order] = np.cumsum(new) - 1
    return keys[new], order[new], number


def rows_table(schema: str, rows: list[list]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary(),
             "string": pa.string(), "array<string>": pa.list_(pa.string()), "array<long>": pa.list_(pa.int64()),
             "array<boolean>": pa.list_(pa.bool_())}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table({
        n: pa.array([packed(v) if isinstance(v, np.ndarray) else v for v in c], kinds[t])
        for n, t, c in zip(names, types, columns)
    })


def requests(block: int, keys: np.ndarray, figures: np.ndarray, parts: int) -> list[list]:
    """A row for every part of the key range, with the steps from key to key.

    ``keys`` are sorted, ``figures`` has a column for each.
    """
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    ends = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    return [
        [i, block, np.diff(keys[a:b], prepend=np.uint64(0)), np.ascontiguousarray(figures[:, a:b], dtype=np.int64)]
        for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if a < b
    ]


def _summed(asked: pa.Table, speaker: bool) -> pa.Table:
    """Each key's figures over all blocks, and a 1 for the one block that is to speak for the key."""
    asked = asked.sort_by("block")
    keys = [np.cumsum(numbers(k, np.uint64)) for k in asked["keys"]]
    figures = np.concatenate([numbers(f).reshape(-1, len(k)) for f, k in zip(asked["figures"], keys)], axis=1)
    _, somewhere, place = distinct(np.concatenate(keys))
    # Counts stay below 2**53, so sums of floats are exact.
    sums = [np.bincount(place, weights=f).astype(np.int64)[place] for f in figures]
    speaks = np.zeros(len(place), dtype=np.int64)
    speaks[somewhere] = 1
    ends = np.cumsum([0, *map(len, keys)])
    replies = np.stack([*sums, speaks] if speaker else sums)
    rows = [[p, b, np.ascontiguousarray(replies[:, x:y])] for p, b, x, y in zip(asked["part"].to_pylist(), asked["block"].to_pylist(), ends[:-1], ends[1:])]
    return rows_table(REPLY, rows)


def reply(replies: pa.Table, figures: int, speaker: bool = True) -> np.ndarray:
    """What a block was told, a column for each of its keys in their order."""
    return np.concatenate([numbers(f).reshape(figures + speaker, -1) for f in replies.sort_by("part")["figures"]], axis=1)


def only_row(table: pa.Table) -> dict[str, pa.Scalar]:
    return {name: table[name][0] for name in table.column_names}


def totals(asked: DataFrame, speaker: bool = True) -> DataFrame:
    """The replies to all requests; ``speaker`` also names one block for every key."""
    return asked.groupBy("part").applyInArrow(lambda table: _summed(table, speaker), REPLY)


def with_replies(blocks: DataFrame, replies: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work`` on every block (a table of one row) together with what it was told."""
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(work, schema)


def saved(rows: DataFrame, path: str) -> DataFrame:
    """Write rows and read them again, leaving no shuffle files; tasks hold only a few large rows at once."""
    with finished_shuffles_removed(rows.sparkSession):
        rows.write.options(compression="zstd", **ROW_GROUPS).parquet(path)
    return rows.sparkSession.read.parquet(path)
