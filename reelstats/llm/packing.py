"""Packing documents into training sequences by best fit under conflicts.

A sequence (bin) never holds two pieces of one source or of one cluster of copies, so
that no training sequence is dominated by either.  Bins are ordered by the room they have
left, and each carries a bitmap of its sources and clusters.  A piece goes into the bin
with the least sufficient room that has neither: the search walks on from the tightest
bin, skipping ranges in which all bins share a conflict, until one is compatible.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITY = 8192
# Bins are filled within groups of about this many documents, dealt by a hash of their ids.
GROUP_DOCS = 2048


class Bins:
    """Open bins by remaining room, with a tree of the conflicts that whole ranges share.

    A node of the tree holds the bits set in all bins below it; -1, all bits, where there
    are none.  A range is worth a visit only if it shares no bit with the piece.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.shared = [-1] * (2 * self.size)
        self.by_room: dict[int, dict[int, list[str]]] = {}

    def _refresh(self, room: int) -> None:
        shared = -1
        for bits in self.by_room.get(room, ()):
            shared &= bits
        node = room + self.size
        while node and self.shared[node] != shared:
            self.shared[node] = shared
            node >>= 1
            shared = self.shared[2 * node] & self.shared[2 * node + 1] if node else 0

    def add(self, room: int, bits: int, name: str) -> None:
        self.by_room.setdefault(room, {}).setdefault(bits, []).append(name)
        self._refresh(room)

    def take(self, length: int, bits: int) -> tuple[int, int, str] | None:
        """Remove and return (room, bits, name) of the tightest compatible bin."""
        stack = [(1, 0, self.size)]
        while stack:
            node, low, width = stack.pop()
            if low + width <= length or self.shared[node] & bits:
                continue
            if width > 1:
                half = width // 2
                stack.append((2 * node + 1, low + half, half))
                stack.append((2 * node, low, half))
                continue
            for held, names in self.by_room.get(low, {}).items():
                if not held & bits:
                    name = names.pop()
                    if not names:
                        del self.by_room[low][held]
                    self._refresh(low)
                    return low, held, name
        return None


def _packer(capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        # Frequent sources and clusters get the low bits, which keeps the bitmaps short.
        keys = pd.concat([rows["source_key"], rows["cluster_key"]])
        bit = {key: 1 << i for i, key in enumerate(keys.value_counts(sort=True).index)}
        pieces = []
        for doc_id, length, source, cluster in zip(
            rows["doc_id"], rows["length"], rows["source_key"], rows["cluster_key"]
        ):
            pieces += [
                (min(capacity, length - start), doc_id, start, bit[source] | bit[cluster])
                for start in range(0, length, capacity)
            ]
        pieces.sort(key=lambda p: (-p[0], p[1], p[2]))
        bins, slots, packed = Bins(capacity), {}, []
        for length, doc_id, start, bits in pieces:
            room, held, name = bins.take(length, bits) or (capacity, 0, f"{doc_id}-{start}")
            slots[name] = slots.get(name, -1) + 1
            packed.append((doc_id, start, length, name, slots[name]))
            if room > length:
                bins.add(room - length, held | bits, name)
        return pd.DataFrame(packed, columns=["doc_id", "start", "length", "bin_id", "slot"])

    return pack


def pack_documents(
    docs: DataFrame, capacity: int = CAPACITY, length: Column | None = None, cluster: Column | None = None
) -> DataFrame:
    """Where each piece of each document goes: (doc_id, start, length, bin_id, slot).

    ``length`` is a document's encoded length; by default its UTF-8 bytes, the tokens of a
    byte-level model.  Longer documents are cut every ``capacity`` tokens.  ``cluster``
    names groups of copies; by default texts that agree but for case are one.  A document
    without text gives one row without a bin.  A null source is a source of its own.

    Bins are filled within groups of documents, so that memory is bounded and the work
    spreads; a group is large enough that few bins stay open.  ``bin_id`` is made of the
    first piece, so a repeated run gives the same bins.  Other columns are ignored.
    """
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.octet_length("text") if length is None else length, F.lit(0)).cast("long").alias("length"),
        F.xxhash64(F.lit("source"), "source").alias("source_key"),
        (F.xxhash64(F.lit("cluster"), F.lower("text")) if cluster is None else F.xxhash64(F.lit("cluster"), cluster)).alias("cluster_key"),
    )
    groups = -(-docs.count() // GROUP_DOCS) or 1
    packed = (
        sized.filter("length > 0")
        .groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("part"))
        .applyInPandas(_packer(capacity), "doc_id long, start long, length long, bin_id string, slot int")
    )
    nothing = sized.filter("length = 0").selectExpr("doc_id", "0L AS start", "length", "string(null) AS bin_id", "int(null) AS slot")
    return packed.union(nothing)
