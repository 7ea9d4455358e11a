"""Groups of texts whose sets of word 5-grams have a Jaccard similarity of 0.75 or more.

Equal sets count as one, named by its smallest text id.  First all shingles meet those of the
same part of the hash domain, which tells in how many sets each one is.  A set in which more
than a quarter of the shingles are in no other set is similar to none; only the others go on,
with the shingles that they share.

All shingles have one order, rare ones first.  Similar sets have their first common shingle
early in this order: at most a quarter of either set, and a seventh of both together, can come
before it.  So only these first shingles of a set are its signatures, and two sets that share
one too late in their orders are not compared for it.  Passages that many texts share come last
and seldom count.

A quick turn compares each set with a single partner, which joins most copies of one text.
Then all sets that share a signature and are not yet in one component are held against each
other, so no link is missed whatever the quick turn found.  This happens inside tasks, by a
short sketch of every set: one bit for each part of the hash domain, set where the number of
shared shingles is odd.  Sketches never differ in more bits than sets do in shingles, so a pair
whose sketches differ in too many bits has no link.  Only the few other pairs leave the task,
and their common shingles are counted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.components import connected_components
from reelstats.llm.disk import finished_shuffles_removed
from reelstats.llm.exchange import numbers, packed, rows_table
from reelstats.llm.words import mix, shingle_sets, shingles, text_blocks, word_hashes
from reelstats.workspace import ensure_checkpoint_dir

# Links need 100 * common >= PERCENT * united shingles.  _may_link and _signatures follow from it.
PERCENT = 75
BITS = 48
# Shingles that meet in one part of the hash domain, and those a task deals to all parts at once.
PART_SHINGLES = 3_000_000
DEALT_SHINGLES = 1_000_000
# Runs of shingles: the sets they are from (as steps from the smallest id), how many each has, and
# in how many sets each shingle is.  Short ids keep this small however finely shingles are dealt.
RUNS = "part int, lowest long, sets binary, lengths binary, shingles binary, counts binary"
# Sets are dealt by their ids times a constant, modulo a prime.
PRIME, FACTOR = 2**31 - 1, 1_640_531_527
# Bits in the sketch of a set; large sets need many to be told apart without counting.
SKETCH_BITS = 1024
# Members of a signature are compared in blocks of about this many.
BLOCK = 500
# Members whose sketches a task holds at once.
HELD_MEMBERS = 20_000
# Shingles to compare in one group of pairs.
CELL_SHINGLES = 1_000_000
# The ids of sets to compare, and of copies to leave out, are broadcast up to this size and shuffled beyond it.
BROADCAST_BYTES = 8 << 20


def _sets(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per block of texts: first row, number of texts, and each text's distinct shingles."""
    for first, data, offsets in text_blocks(texts):
        n = len(offsets) - 1
        doc, values = shingle_sets(*shingles(*word_hashes(data, offsets), n), n, BITS)
        yield first, n, doc, values


def _set_ids(n: int, doc: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size and 64-bit id of each set; equal sets have equal ids."""
    sizes = np.bincount(doc, minlength=n)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(mix(values), out=sums[1:])
    ends = np.cumsum(sizes)
    return sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _sketches(n: int, doc: np.ndarray, values: np.ndarray) -> pa.Array:
    """For each set, which parts of the hash domain hold an odd number of its shingles."""
    # Shingles are ascending within a text, so those of one part stand together.
    parts = doc * SKETCH_BITS + (values >> np.uint64(BITS - SKETCH_BITS.bit_length() + 1)).astype(np.int64)
    edges = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
    odd = np.zeros(n * SKETCH_BITS, dtype=bool)
    odd[parts[edges[:-1][np.diff(edges) % 2 == 1]]] = True
    width = pa.binary(SKETCH_BITS // 8)
    return pa.Array.from_buffers(width, n, [None, pa.py_buffer(np.packbits(odd))]).cast(pa.binary())


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text: its set's size and id."""
    for batch in batches:
        for first, n, doc, values in _sets(batch.column("text")):
            sizes, ids = _set_ids(n, doc, values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, n), pa.array(sizes.astype(np.int64)), pa.array(ids)],
                ["doc_id", "n_shingles", "set_id"],
            )


def _runs(part: np.ndarray, ids: np.ndarray, values: np.ndarray, counts: np.ndarray, parts: int) -> pa.Table:
    """A row for every part; shingles of one set stand together and stay so."""
    part = part.astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    found, lengths = np.unique(part, return_counts=True)
    rows = []
    # Only one part's shingles are copied at a time.
    for number, own in zip(found, np.split(order, np.cumsum(lengths)[:-1])):
        mine = ids[own]
        starts = np.concatenate([[0], np.flatnonzero(mine[1:] != mine[:-1]) + 1])
        sets = mine[starts]
        steps = sets.view(np.uint64) - sets.min().view(np.uint64)
        row = [int(number), int(sets.min()), steps, np.diff(starts, append=len(own)), values[own], counts[own]]
        rows.append([packed(v) if isinstance(v, np.ndarray) else v for v in row])
    return rows_table(RUNS, rows)


def _column(runs: pa.Table, name: str, dtype: type = np.int64) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype=dtype), *(numbers(v, dtype) for v in runs[name])])


def _ids(runs: pa.Table) -> np.ndarray:
    """The set of every shingle."""
    lowest = runs["lowest"].to_pylist()
    ids = np.concatenate([np.empty(0, dtype=np.int64), *(numbers(v) + low for v, low in zip(runs["sets"], lowest))])
    return np.repeat(ids, _column(runs, "lengths"))


def _dealt(parts: int, key: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The shingles of all sets by parts of the hash domain; sets are named by ``key``, doc_id or set_id."""

    def rows(held: list[tuple[np.ndarray, np.ndarray]]) -> list[pa.RecordBatch]:
        ids, values = (np.concatenate(column) for column in zip(*held))
        part = ((values >> np.uint64(BITS - 32)) * np.uint64(parts)) >> np.uint64(32)
        return _runs(part, ids, values, np.zeros(len(ids), dtype=np.uint8), parts).to_batches()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for batch in batches:
            for first, n, doc, values in _sets(batch.column("text")):
                ids = _set_ids(n, doc, values)[1] if key == "set_id" else batch.column("doc_id").slice(first, n).to_numpy()
                held.append((ids[doc], values))
                waiting += len(values)
                if waiting >= DEALT_SHINGLES:
                    yield from rows(held)
                    held, waiting = [], 0
        if held:
            yield from rows(held)

    return deal


def _in_several(parts: int, key: str) -> Callable[[pa.Table], pa.Table]:
    """Of one part of the hash domain, the shingles of two or more sets, dealt by sets."""

    def find(dealt: pa.Table) -> pa.Table:
        ids, values = _ids(dealt), _column(dealt, "shingles", np.uint64)
        if key == "set_id":
            # Several texts may have dealt the same set.
            order = np.lexsort((values, ids))
            ids, values = ids[order], values[order]
            new = np.ones(len(ids), dtype=bool)
            new[1:] = (ids[1:] != ids[:-1]) | (values[1:] != values[:-1])
            ids, values = ids[new], values[new]
        order = np.argsort(values)
        ordered = values[order]
        lengths = np.diff(np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])))
        del ordered
        several = order[np.repeat(lengths > 1, lengths)]
        counts = np.repeat(lengths[lengths > 1], lengths[lengths > 1])
        del order, lengths
        # Back in the order of the sets.
        back = np.argsort(several)
        several, counts = several[back], counts[back]
        ids, values = ids[several], values[several]
        return _runs((ids % PRIME * FACTOR % PRIME * parts) >> 31, ids, values, counts, parts)

    return find


def _candidates(sets: pa.Table, shared: pa.Table) -> pa.Table:
    """Sets that share enough shingles to be similar to another, with these shingles, rare ones first."""
    sets = sets.sort_by("key")
    sizes = sets["n_shingles"].to_numpy()
    place = np.searchsorted(sets["key"].to_numpy(), _ids(shared))
    common = np.bincount(place, minlength=len(sizes))
    enough = 100 * common >= PERCENT * sizes
    kept = enough[place]
    number = (np.cumsum(enough) - 1)[place[kept]]
    values, counts = _column(shared, "shingles", np.uint64)[kept], _column(shared, "counts")[kept]
    order = np.lexsort((values, number))
    number, values, counts = number[order], values[order], counts[order]
    sketches = _sketches(int(enough.sum()), number, values)
    values = values[np.lexsort((counts, number))]
    found = sets.filter(pa.array(enough)).select(["doc_id", "n_shingles"])
    ends = np.concatenate([[0], np.cumsum(common[enough])]) * (BITS // 8)
    data = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, : BITS // 8])
    shingles = pa.Array.from_buffers(pa.large_binary(), len(found), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    alone = pa.array((sizes - common)[enough])
    return found.append_column("alone", alone).append_column("sketch", sketches).append_column("shingles", shingles.cast(pa.binary()))


def _shingles_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """How many shingles each set shares, and these shingles."""
    data = np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, BITS // 8)
    values = np.zeros((len(data), 8), dtype=np.uint8)
    values[:, : BITS // 8] = data
    return pc.binary_length(column).to_numpy().astype(np.int64) // (BITS // 8), values.view(np.uint64).reshape(-1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shared shingles in the first quarter of each set, in which those of no other set come first."""
    for batch in batches:
        lengths, values = _shingles_of(pa.chunked_array([batch.column("shingles")]))
        row = np.repeat(np.arange(len(lengths)), lengths)
        size, alone = (batch.column(c).to_numpy() for c in ("n_shingles", "alone"))
        place = np.arange(len(row)) - (np.cumsum(lengths) - lengths - alone)[row]
        first = 100 * place <= (100 - PERCENT) * size[row]
        row = row[first]
        yield pa.RecordBatch.from_arrays(
            [pa.array(values[first].view(np.int64)), pa.array(place[first].astype(np.int32)), batch.column("doc_id").take(pa.array(row)), pa.array(size[row])],
            ["signature", "place", "doc_id", "n_shingles"],
        )


def distinct_sets(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc_id, n_shingles, set_id) of every text, and of the first text of each set that isn't empty."""
    summaries = texts.mapInArrow(_summaries, "doc_id long, n_shingles long, set_id long").checkpoint()
    first = summaries.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    return summaries, first.checkpoint()


def _without(texts: DataFrame, left_out: DataFrame) -> DataFrame:
    """The rows whose doc_id isn't among the ``__copy`` ids; texts are only shuffled if these are many."""
    left_out = left_out.checkpoint()
    few = left_out.count() * 16 <= BROADCAST_BYTES
    left_out = F.broadcast(left_out) if few else left_out.hint("shuffle_hash")
    return texts.join(left_out, F.col("doc_id") == F.col("__copy"), "left_anti")


def _without_copies(texts: DataFrame, summaries: DataFrame, sets: DataFrame) -> DataFrame:
    """Only the first text of each set."""
    copies = summaries.join(sets.select("doc_id").hint("merge"), "doc_id", "left_anti")
    return _without(texts, copies.select(F.col("doc_id").alias("__copy")))


def shared_shingles(texts: DataFrame, summaries: DataFrame, sets: DataFrame, part_shingles: int = PART_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, alone, sketch, shingles) of the sets that can be similar to another.

    ``alone`` counts a set's shingles that are in no other set, ``shingles`` holds the rest.
    About ``part_shingles`` of them meet in one group.
    """
    parts = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0] // part_shingles + 1
    # Ids of texts take less room than those of sets, but only name a set if none comes twice.
    repeated = summaries.groupBy("doc_id").count().filter("count > 1 or doc_id is null")
    key = "doc_id" if repeated.isEmpty() else "set_id"
    dealt = _without_copies(texts, summaries, sets).mapInArrow(_dealt(parts, key), RUNS)
    # As many partitions as parts, so that no task gets more of a larger input.
    shared = dealt.repartition(parts, "part").groupBy("part").applyInArrow(_in_several(parts, key), RUNS)
    part = F.shiftright(F.pmod(F.pmod(key, F.lit(PRIME)) * FACTOR, F.lit(PRIME)) * parts, 31).cast("int")
    return (
        sets.withColumns({"part": part, "key": F.col(key)}).repartition(parts, "part").groupBy("part")
        .cogroup(shared.repartition(parts, "part").groupBy("part"))
        .applyInArrow(_candidates, "doc_id long, n_shingles long, alone long, sketch binary, shingles binary")
    )


def _may_link(a: str, b: str) -> Column:
    """Whether two members of a signature can be similar if it is their first common shingle."""
    a_size, b_size = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    unlike = F.col(f"{a}.place") + F.col(f"{b}.place")
    return (
        (F.col(f"{a}.doc_id") != F.col(f"{b}.doc_id"))
        & (100 * F.least(a_size, b_size) >= PERCENT * F.greatest(a_size, b_size))
        & ((100 + PERCENT) * unlike <= (100 - PERCENT) * (a_size + b_size))
    )


def _quick_pairs(shared: DataFrame) -> DataFrame:
    """For each set, the one it meets most often as first or previous member of a signature."""
    group = Window.partitionBy("signature").orderBy("doc_id")
    member = F.struct("doc_id", "n_shingles", "place")
    return (
        shared.select(member.alias("me"), F.array(F.first(member).over(group), F.lag(member).over(group)).alias("others"))
        .select("me", F.explode("others").alias("other"))
        .filter(_may_link("me", "other"))
        .groupBy(F.col("me.doc_id").alias("a"), F.col("other.doc_id").alias("b"))
        .agg(F.count(F.lit(1)).alias("met"), F.first(F.col("me.n_shingles") + F.col("other.n_shingles")).alias("size"))
        .groupBy("a")
        .agg(F.max(F.struct("met", "b", "size")).alias("best"))
        .select("a", "best.b", "best.size")
    )


def _close_pairs(members: pa.Table) -> pa.Table:
    """Pairs of members of one cell that can be similar by place, size and sketch."""
    members = members.sort_by([("signature", "ascending"), ("row", "ascending"), ("column", "ascending")]).combine_chunks()
    signature, row, column, block, doc, label, size, place = (
        members.column(c).to_numpy()
        for c in ("signature", "row", "column", "block", "doc_id", "label", "n_shingles", "place")
    )
    sketch = np.frombuffer(b"".join(members.column("sketch").to_pylist()), dtype=np.uint64).reshape(len(doc), -1)
    alone = members.column("alone").to_numpy()
    new = (np.diff(signature) != 0) | (np.diff(row) != 0) | (np.diff(column) != 0)
    cell = np.concatenate([[0], np.cumsum(new)])
    ends = np.searchsorted(cell, cell, side="right")
    found = [np.empty((3, 0), dtype=np.int64)]
    a, step = np.arange(len(doc)), 1
    # Each member meets the one that stands ``step`` places after it in its cell.
    while len(a := a[a + step < ends[a]]):
        b = a + step
        both = size[a] + size[b]
        may = (label[a] != label[b]) & ((block[a] != block[b]) | (row[a] == column[a]))
        may &= 100 * np.minimum(size[a], size[b]) >= PERCENT * np.maximum(size[a], size[b])
        may &= (100 + PERCENT) * (place[a] + place[b]) <= (100 - PERCENT) * both
        x, y, both = a[may], b[may], both[may]
        unlike = alone[x] + alone[y] + np.bitwise_count(sketch[x] ^ sketch[y]).sum(axis=1, dtype=np.int64)
        near = (100 + PERCENT) * unlike <= (100 - PERCENT) * both
        x, y = doc[x[near]], doc[y[near]]
        found.append(np.stack([np.minimum(x, y), np.maximum(x, y), both[near]]))
        step += 1
    return pa.table(list(np.unique(np.concatenate(found, axis=1), axis=1)), ["a", "b", "size"])


def _all_pairs(shared: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs of sets that share a signature, can be similar and are in different components."""
    group = Window.partitionBy("signature")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    cells = (
        shared.join(labels, "doc_id", "left")
        .withColumn("label", F.coalesce("label", "doc_id"))
        .withColumns({"members": F.count(F.lit(1)).over(group), "low": F.min("label").over(group), "high": F.max("label").over(group)})
        .filter("low <> high")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
        # Each two blocks of a signature meet in a cell of their own.
        .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("signature", F.least("block", "with").alias("row"), F.greatest("block", "with").alias("column"),
                "block", "doc_id", "label", "n_shingles", "place")
        .checkpoint()
    )
    parts = cells.count() // HELD_MEMBERS + 1
    return (
        cells.join(sets.select("doc_id", "alone", "sketch").hint("merge"), "doc_id")
        .groupBy(F.pmod(F.xxhash64("signature", "row", "column"), F.lit(parts)))
        .applyInArrow(_close_pairs, "a long, b long, size long")
        .distinct()
    )


def _linked(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """Keep pairs of sets with enough common shingles, counted exactly."""
    lengths, values = _shingles_of(sets.column("shingles"))
    sizes = sets.column("n_shingles").to_numpy()
    starts = np.cumsum(lengths) - lengths
    distinct, codes = np.unique(values, return_inverse=True)
    ids = sets.column("doc_id").to_numpy()
    by_id = np.argsort(ids)
    pairs = pairs.sort_by("a")
    a, b = (by_id[np.searchsorted(ids, pairs.column(c).to_numpy(), sorter=by_id)] for c in ("a", "b"))
    common = np.empty(len(a), dtype=np.int64)
    inside = np.zeros(len(distinct), dtype=bool)
    edges = np.flatnonzero(np.diff(a, prepend=-1, append=-1))
    for low, high in zip(edges[:-1], edges[1:]):
        own = codes[starts[a[low]] : starts[a[low]] + lengths[a[low]]]
        inside[own] = True
        for i in range(low, high):
            other = starts[b[i]]
            common[i] = np.count_nonzero(inside[codes[other : other + lengths[b[i]]]])
        inside[own] = False
    keep = 100 * common >= PERCENT * (sizes[a] + sizes[b] - common)
    return pairs.select(["a", "b"]).filter(pa.array(keep))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough.

    Pairs are dealt to the cells of a square by hashes of both ids, so a set with many
    partners is sent to a row and a column of cells and not once for each partner.
    """
    pairs = pairs.checkpoint()
    work = pairs.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    side = F.lit(math.isqrt(work // CELL_SHINGLES) + 1)
    cell = F.pmod(F.xxhash64("a"), side) * side + F.pmod(F.xxhash64("b"), side)
    pairs = pairs.select(cell.alias("cell"), "a", "b")
    needed = pairs.select("cell", F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    if needed.count() * 16 <= BROADCAST_BYTES:
        needed = F.broadcast(needed)
    held = sets.join(needed, "doc_id").select("cell", "doc_id", "n_shingles", "shingles")
    return pairs.groupBy("cell").cogroup(held.groupBy("cell")).applyInArrow(_linked, "a long, b long").checkpoint()


def _components(sets: DataFrame) -> DataFrame:
    """(doc_id, label): the smallest id in the component of each set that is similar to another."""
    group = Window.partitionBy("signature")
    shared = (
        sets.mapInArrow(_signatures, "signature long, place int, doc_id long, n_shingles long")
        .withColumn("members", F.count(F.lit(1)).over(group))
        .filter("members > 1")
        .drop("members")
        .checkpoint()
    )
    links = _links(_quick_pairs(shared), sets)
    labels = connected_components(links).toDF("doc_id", "label")
    more = _links(_all_pairs(shared, labels, sets), sets)
    return connected_components(labels.toDF("a", "b").union(more)).toDF("doc_id", "label")


def similar_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the text's own included.
    Words are runs without white space, A-Z as a-z.  A text with fewer than five words
    is one shingle; a null text or one without words has none and links with nothing.
    Equal texts always link.  Ids must identify texts.  Other columns are ignored; an
    empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    with finished_shuffles_removed(docs.sparkSession):
        summaries, sets = distinct_sets(texts)
        labels = _components(shared_shingles(texts, summaries, sets).checkpoint())
        heads = (
            sets.join(labels.hint("merge"), "doc_id", "left")
            .select("set_id", F.coalesce("label", "doc_id").alias("head"))
            .checkpoint()
        )
    return summaries.join(heads.hint("merge"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("head", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of similar texts, the one with the lowest doc_id, with all its columns.

    Texts without words are in no group and stay.
    """
    dropped = similar_text_groups(docs).filter("doc_id <> component_id").select(F.col("doc_id").alias("__copy")).distinct()
    return _without(docs, dropped)
