"""A hierarchical Pitman-Yor language model of words, learned and applied in blocks.

Every word is a restaurant in which the words that follow it are seated; a new table there
sends one customer to the restaurant that all of them share.  Gibbs sweeps draw how many
tables each following word takes, and a text's probability averages over several sweeps.

A block holds the texts of part of a task, as word numbers.  What it needs to know about
the whole corpus comes from ``exchange``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.disk import remove_folder
from reelstats.llm.exchange import (
    REPLY,
    REQUEST,
    distinct,
    numbers,
    only_row,
    reply,
    requests,
    rows_table,
    saved,
    totals,
    with_replies,
)
from reelstats.llm.words import mix, text_blocks, word_hashes
from reelstats.workspace import new_run_dir

#: Words in a block, about; a longer text is a block by itself.
BLOCK_WORDS = 1_000_000
BURN_IN, SAMPLES = 1, 3
STRENGTH = 1.0
# Customers who are seated one by one; after them, those who join old tables are passed over together.
ONE_BY_ONE = 16
# Pairs of more customers than this are seated by one block, which tells the others.
BUSY = 64

# Keys that are no words: totals of the corpus, the context of a text's first word, and its end.
PAIRS_SEEN, WORDS_SEEN, TOTALS, START, END = range(5)
RESERVED = np.arange(5, dtype=np.uint64)
_PAIR = np.uint64(0xD6E8FEB86659FD93)

# Words and busy pairs are saved as the steps from one sorted key to the next.
BLOCK = "block long, doc_id array<long>, learned array<boolean>, length binary, words binary, tokens binary"
COUNTED = BLOCK + ", word_counts binary, pair_counts binary, contexts binary, followers binary, customers binary, once binary, busy binary"


def _steps(keys: np.ndarray) -> np.ndarray:
    return np.diff(keys, prepend=np.uint64(0))


def _keys(steps: pa.Scalar) -> np.ndarray:
    return np.cumsum(numbers(steps, np.uint64), dtype=np.uint64)


def _block(number: int, parts: list[tuple]) -> pa.RecordBatch:
    """Texts as numbers of the block's distinct words."""
    ids, learned, lengths, hashes = zip(*parts)
    words, _, tokens = distinct(np.concatenate([RESERVED, *hashes]))
    ids, learned = (pa.concat_arrays(x).to_pylist() for x in (ids, learned))
    row = [number, ids, learned, np.concatenate(lengths), _steps(words), tokens[len(RESERVED):]]
    return rows_table(BLOCK, [row]).combine_chunks().to_batches()[0]


def _in_blocks(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        parts, held = [], 0
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                n = len(offsets) - 1
                doc, hashes = word_hashes(data, offsets)
                tokens = np.full(len(doc) + n, END, dtype=np.uint64)
                tokens[np.arange(len(doc)) + doc] = np.maximum(hashes, np.uint64(len(RESERVED)))
                ids, learned = (batch.column(c).slice(first, n) for c in ("doc_id", "learned"))
                parts.append((ids, learned, np.bincount(doc, minlength=n) + 1, tokens))
                held += len(tokens)
                if held >= size:
                    yield _block(number, parts)
                    parts, held, number = [], 0, number + 1
        if parts:
            yield _block(number, parts)

    return blocks


def _pairs(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The block's words, each token's context, and its distinct pairs as ``distinct`` gives them."""
    words, tokens, lengths = _keys(row["words"]), numbers(row["tokens"], np.int32), numbers(row["length"])
    context = np.empty_like(tokens)
    context[1:] = tokens[:-1]
    context[np.cumsum(lengths) - lengths] = START
    return words, context, *distinct(mix(words[context] * _PAIR + words[tokens]))


def _learned(row: dict) -> np.ndarray:
    learned = np.array(row["learned"].as_py(), dtype=bool)
    return np.repeat(learned, numbers(row["length"]))


def _ask_counts(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = only_row(pa.table(batch.slice(i, 1)))
                words, _, pairs, _, place = _pairs(row)
                learned = _learned(row)
                counts = np.bincount(numbers(row["tokens"], np.int32)[learned], minlength=len(words))
                counts[START], counts[TOTALS] = sum(row["learned"].as_py()), learned.sum()
                keys = np.concatenate([words, pairs])
                order = np.argsort(keys, kind="stable")
                counts = np.concatenate([counts, np.bincount(place[learned], minlength=len(pairs))])
                for request in requests(row["block"].as_py(), keys[order], counts[order][None], parts):
                    yield from rows_table(REQUEST, [request]).to_batches()

    return ask


def _counted(blocks: pa.Table, replies: pa.Table) -> pa.Table:
    """Blocks with the corpus counts of their words and pairs, and the pairs they speak for."""
    row = only_row(blocks)
    words, context, pairs, somewhere, _ = _pairs(row)
    counts = np.empty((2, len(words) + len(pairs)), dtype=np.int64)
    counts[:, np.argsort(np.concatenate([words, pairs]), kind="stable")] = reply(replies, 1)
    (word_counts, pair_counts), (speaks_word, speaks_pair) = (np.split(c, [len(words)]) for c in counts)
    u, w = context[somewhere], numbers(row["tokens"], np.int32)[somewhere]
    mine = (speaks_pair == 1) & (pair_counts > 0)
    many, one = mine & (pair_counts > 1), mine & (pair_counts == 1)
    # Pairs seen once always take one table.
    once = np.stack([np.bincount(x[one], minlength=len(words)) for x in (u, w)])
    real = (speaks_word == 1) & (np.arange(len(words)) >= END)
    once[:, PAIRS_SEEN] = one.sum(), (mine & (pair_counts == 2)).sum()
    once[:, WORDS_SEEN] = (real & (word_counts > 0)).sum(), one.sum()
    busy = pairs[pair_counts > BUSY]
    more = [word_counts, pair_counts.astype(np.int32), u[many], w[many], pair_counts[many], once, _steps(busy)]
    return rows_table(COUNTED, [[*(v.as_py() for v in row.values()), *more]])


def _uniform(keys: np.ndarray, sweep: int, draw: int) -> np.ndarray:
    """Random numbers above 0 and below 1 that every block draws alike for a pair."""
    seed = ((sweep << 40) + draw + 1) * 0x9E3779B97F4A7C15 % 2**64
    return ((mix(keys ^ np.uint64(seed)) >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52


def seat(keys: np.ndarray, customers: np.ndarray, opening: np.ndarray, discount: float, sweep: int) -> np.ndarray:
    """Tables that each pair's customers take if they are seated anew, one after another.

    A customer opens a table with the weight ``opening`` against the number of earlier
    customers of the pair, less the discount for each of its tables.
    """
    tables = np.ones(len(keys), dtype=np.int64)
    more = np.arange(len(keys))
    for seated in range(1, ONE_BY_ONE):
        more = more[customers[more] > seated]
        weight = opening[more]
        tables[more] += _uniform(keys[more], sweep, seated) * (weight + seated - discount * tables[more]) < weight
    more = more[customers[more] > ONE_BY_ONE]
    seated = np.full(len(more), float(ONE_BY_ONE))
    draw = ONE_BY_ONE
    while len(more):
        weight = opening[more]
        wait = np.minimum(-np.log(_uniform(keys[more], sweep, draw)) / weight, 50)
        seated += np.ceil((seated - discount * tables[more] - 0.5 + weight) * np.expm1(wait))
        opened = seated <= customers[more]
        more, seated = more[opened], seated[opened]
        tables[more] += 1
        draw += 1
    return tables


class _State:
    """What a sweep left: by word the tables in its restaurant and its chance in the shared one,
    and the tables of the block's busy pairs."""

    def __init__(self, replies: pa.Table, words: np.ndarray, busy: np.ndarray):
        told = np.empty((2, len(words) + len(busy)), dtype=np.int64)
        told[:, np.argsort(np.concatenate([words, busy]), kind="stable")] = reply(replies, 2, speaker=False)
        told, self.busy_tables = told[:, : len(words)], told[0, len(words) :]
        once, twice = told[:, PAIRS_SEEN]
        self.discount = min(max(once / max(once + 2 * twice, 1), 0.05), 0.95)
        self.words, sent = told[0, WORDS_SEEN], told[1]
        # All words never learned are one.
        fresh = STRENGTH + self.discount * self.words
        self.shared = np.where(sent > 0, sent - self.discount, fresh) / (STRENGTH + sent[TOTALS])
        self.new_table = STRENGTH + self.discount * told[0]

    def opening(self, u: np.ndarray, w: np.ndarray) -> np.ndarray:
        """The weight with which a customer for ``w`` opens a table in restaurant ``u``."""
        return self.new_table[u] * self.shared[w]


def _sweep(sweep: int, parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def draw(blocks: pa.Table, replies: pa.Table) -> pa.Table:
        row = only_row(blocks)
        words, busy = _keys(row["words"]), _keys(row["busy"])
        u, w, customers = numbers(row["contexts"], np.int32), numbers(row["followers"], np.int32), numbers(row["customers"])
        pairs, tables = mix(words[u] * _PAIR + words[w]), np.ones(len(u), dtype=np.int64)
        if sweep:
            state = _State(replies, words, busy)
            tables = seat(pairs, customers, state.opening(u, w), state.discount, sweep)
        figures = numbers(row["once"]).reshape(2, -1).copy()
        all_once, figures[1, WORDS_SEEN] = figures[1, WORDS_SEEN], 0
        for figure, words_of in zip(figures, (u, w)):
            figure += np.bincount(words_of, weights=tables, minlength=len(words)).astype(np.int64)
        figures[1, TOTALS] = all_once + tables.sum()
        # Other blocks learn the tables of busy pairs from the one that drew them.
        drawn, many = np.zeros((2, len(busy)), dtype=np.int64), customers > BUSY
        drawn[0, np.searchsorted(busy, pairs[many])] = tables[many]
        keys, figures = np.concatenate([words, busy]), np.concatenate([figures, drawn], axis=1)
        order = np.argsort(keys, kind="stable")
        return rows_table(REQUEST, requests(row["block"].as_py(), keys[order], figures[:, order], parts))

    return draw


def _scored(blocks: pa.Table, replies: pa.Table) -> pa.Table:
    """Every text's log10 probability, averaged over the sweeps kept."""
    row = only_row(blocks)
    words, context, pairs, somewhere, place = _pairs(row)
    tokens, lengths = numbers(row["tokens"], np.int32), numbers(row["length"])
    counts, customers = numbers(row["word_counts"]), numbers(row["pair_counts"], np.int32)
    u, w = context[somewhere], tokens[somewhere]
    sweeps = replies["sweep"].to_numpy()
    few, busy = np.flatnonzero((customers > 1) & (customers <= BUSY)), np.flatnonzero(customers > BUSY)
    of = lambda s: _State(replies.filter(pa.array(sweeps == s)), words, pairs[busy])
    states = [of(s) for s in range(BURN_IN, BURN_IN + SAMPLES + 1)]
    chance = np.zeros(len(pairs))
    for sweep, (before, state) in enumerate(zip(states, states[1:]), BURN_IN + 1):
        kept = customers - state.discount * (customers > 0)
        tables = seat(pairs[few], customers[few], before.opening(u[few], w[few]), before.discount, sweep)
        kept[few] = customers[few] - state.discount * tables
        kept[busy] = customers[busy] - state.discount * state.busy_tables
        known = (kept + state.opening(u, w)) / (STRENGTH + counts[u])
        chance += np.where(counts[u] > 0, known, state.shared[w]) / SAMPLES
    text = np.repeat(np.arange(len(lengths)), lengths)
    by_text = lambda values: np.bincount(text, weights=values, minlength=len(lengths))
    total, vocabulary = int(counts[TOTALS]), int(states[0].words)
    base = np.log10((counts[tokens] + 1) / (total + vocabulary + 1))
    return pa.table({
        "doc_id": pa.array(row["doc_id"].as_py(), pa.int64()),
        "learned": pa.array(row["learned"].as_py(), pa.bool_()),
        "n_tokens": lengths,
        "n_known": by_text(counts[tokens] > 0).astype(np.int64),
        "train_tokens": np.full(len(lengths), total, dtype=np.int64),
        "base_score": by_text(base),
        "score": by_text(np.log10(chance)[place]),
    })


def score_texts(docs: DataFrame, learned: str = "learned", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The log10 probability of every text under a model of those marked in column ``learned``.

    A text is its words, A-Z as a-z, and an end.  Columns of the result: doc_id, learned,
    n_tokens, n_known (tokens among those learned from), train_tokens (how many those are),
    base_score (each token by its own frequency, plus one) and ``score``.  Words never
    learned count as one word.  A null text is an end alone; a null mark means not learned
    from; repeated rows count and are scored each; an empty table gives no row.  Other
    columns are ignored.

    All pairs of a sweep are seated from the tables of the sweep before, the usual way to
    spread Gibbs sampling over machines.  Discounts come from the counts of pairs seen once
    and twice.  Draws depend on the pair alone, so ``block_words`` changes no score.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "pitman-yor")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(learned), F.lit(False)).alias("learned"),
        F.col("text").cast("string").alias("text"),
    )
    blocks = saved(texts.mapInArrow(_in_blocks(block_words), BLOCK), f"{folder}/blocks")
    parts = max(blocks.count(), 1)
    counts = saved(totals(blocks.mapInArrow(_ask_counts(parts), REQUEST)), f"{folder}/counts")
    counted = saved(with_replies(blocks, counts, _counted, COUNTED), f"{folder}/counted")
    for name in ("blocks", "counts"):
        remove_folder(spark, f"{folder}/{name}")
    # What only the sweeps need is kept apart, so that it can go after them.
    seating = ["contexts", "followers", "customers", "once", "busy"]
    seats = saved(counted.select("block", "words", *seating), f"{folder}/seats")
    scored = saved(counted.drop(*seating), f"{folder}/texts")
    remove_folder(spark, f"{folder}/counted")
    state, kept = spark.createDataFrame([], REPLY), None
    for sweep in range(BURN_IN + SAMPLES + 1):
        state = saved(totals(with_replies(seats, state, _sweep(sweep, parts), REQUEST), speaker=False), f"{folder}/sweep-{sweep}")
        if sweep >= BURN_IN:
            named = state.withColumn("sweep", F.lit(sweep))
            kept = named if kept is None else kept.union(named)
    schema = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    for name in ("seats", *(f"sweep-{sweep}" for sweep in range(BURN_IN))):
        remove_folder(spark, f"{folder}/{name}")
    return with_replies(scored, kept, _scored, schema)
