"""Phrases whose words belong together, mined with weighted automata.

Each block of texts is a transducer: a state stands for a phrase, its transitions for the
words that may come next, its weight for how often the phrase occurs.  It is built a word
deeper at a time, from sorted transitions.  At every depth the transducers of all blocks are
united: states are dealt by ranges of their (hashed) words, equal ones merge and their
weights add up.  Only states heavy enough grow further, because no phrase occurs more often
than its parts.  Composing a block's texts with the united weights then gives the counts of
a phrase and of all its parts at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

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
from reelstats.llm.words import LOWER, mix, span_hashes, text_blocks, word_spans
from reelstats.workspace import new_run_dir

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
#: Share, in percent, of a phrase's occurrences inside one longer phrase that makes it redundant.
ABSORBED = 80
#: Words in a block, about; a longer text is a block by itself.
BLOCK_WORDS = 1_000_000
# The best phrases of a language are first sought in so many parts.
SPREAD = 64

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes that end a piece of text, and bytes between words.
BREAKS = np.zeros(256, dtype=bool)
BREAKS[[*b".,;:!?", *range(10, 14)]] = True
BETWEEN = BREAKS.copy()
BETWEEN[[9, 32]] = True

BLOCK = "block long, langs array<string>, n_words array<long>, lang binary, piece binary, tokens binary, words binary, spelled binary, ends binary"
FOUND = "lang string, phrase string, state long, a long, left array<long>, right array<long>, absorbed array<long>"


def _block(number: int, langs: dict[str, int], parts: list[tuple]) -> pa.RecordBatch:
    """Texts as numbers of the block's distinct words, with how those are spelled."""
    lang, piece, hashes, data, starts, ends = zip(*parts)
    shifts = np.cumsum([0, *map(len, data[:-1])])
    starts, ends = (np.concatenate([x + s for x, s in zip(xs, shifts)]) for xs in (starts, ends))
    data, lang = np.concatenate(data), np.concatenate(lang)
    words, somewhere, tokens = distinct(np.concatenate(hashes))
    starts, sizes = starts[somewhere], (ends - starts)[somewhere]
    after = np.cumsum(sizes)
    spelled = data[np.arange(sizes.sum()) + np.repeat(starts - after + sizes, sizes)]
    counts = np.bincount(lang, minlength=len(langs)).tolist()
    row = [number, list(langs), counts, lang, np.concatenate(piece), tokens, words, LOWER[spelled], after]
    return rows_table(BLOCK, [row]).combine_chunks().to_batches()[0]


def _in_blocks(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        parts, held, pieces, langs = [], 0, 0, {}
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                starts, ends = word_spans(data, offsets, BETWEEN)
                text = np.searchsorted(offsets, starts, side="right") - 1
                named = batch.column("lang").slice(first, len(offsets) - 1).to_pylist()
                lang = np.array([langs.setdefault(n, len(langs)) for n in named], dtype=np.int32)[text]
                # A new piece begins with every text and after every break.
                piece = (pieces + text + np.cumsum(BREAKS[data])[starts]).astype(np.int64)
                pieces += len(offsets) + int(BREAKS[data].sum())
                parts.append((lang, piece, span_hashes(data, starts, ends), data.copy(), starts, ends))
                held += len(starts)
                if held >= size:
                    yield _block(number, langs, parts)
                    parts, held, pieces, langs, number = [], 0, 0, {}, number + 1
        if parts:
            yield _block(number, langs, parts)

    return blocks


@dataclass
class _Depth:
    """The states of a block's transducer that are so many words deep."""

    states: np.ndarray
    somewhere: np.ndarray  # a place in the texts where each state's phrase starts
    counts: np.ndarray  # its occurrences in the block
    keys: np.ndarray  # by place: the state reached from there
    weights: np.ndarray | None = None  # by place: that state's united weight, 0 if it is too light
    speaks: np.ndarray | None = None  # whether the block is to report the state


def _distinct_words(keys: np.ndarray, numbered: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``distinct`` gives for keys that are numbered already, sorting each key only once."""
    place = np.full(numbered.max(initial=-1) + 1, -1)
    place[numbered] = np.arange(len(keys))
    present = np.flatnonzero(place >= 0)
    places = place[present]
    states, somewhere, place[present] = distinct(keys[places])
    return states, places[somewhere], place[numbered]


def _transducer(row: dict, replies: pa.Table, min_count: int) -> list[_Depth]:
    """The block's transducer as deep as weights are known, and one word deeper."""
    words, tokens = numbers(row["words"], np.uint64), numbers(row["tokens"], np.int32)
    piece, hashes, lang = numbers(row["piece"]), words[tokens], numbers(row["lang"], np.int32)
    roots = [int.from_bytes(hashlib.sha256(name.encode()).digest()[:8], "big") for name in row["langs"].as_py()]
    keys = np.array(roots, dtype=np.uint64)[lang]
    at, depths = np.arange(len(tokens)), []
    while True:
        reached = np.zeros(len(tokens), dtype=np.uint64)
        reached[at] = mix(keys[at] * _STEP + hashes[at + len(depths)])
        states, somewhere, number = distinct(reached[at]) if depths else _distinct_words(reached, lang * np.int64(len(words)) + tokens)
        depth = _Depth(states, at[somewhere], np.bincount(number, minlength=len(states)), reached)
        depths.append(depth)
        known = replies.filter(pa.array(replies["depth"].to_numpy() == len(depths)))
        if not known.num_rows:
            return depths
        weights, speaks = reply(known, 1)
        depth.speaks = speaks == 1
        depth.weights = np.zeros(len(tokens), dtype=np.int64)
        depth.weights[at] = np.where(weights >= min_count, weights, 0)[number]
        # A longer phrase can only be frequent if it is so without its last and without its first word.
        heavy = depth.weights > 0
        at = np.flatnonzero(heavy[:-1] & heavy[1:])
        at = at[at + len(depths) < len(tokens)]
        at = at[piece[at] == piece[at + len(depths)]]
        keys = reached


def _grow(depth: int, parts: int, min_count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def grow(blocks: pa.Table, replies: pa.Table) -> pa.Table:
        row = only_row(blocks)
        depths = _transducer(row, replies, min_count)
        # A block without heavy states at some depth has nothing to ask beyond.
        asked = requests(row["block"].as_py(), depths[-1].states, depths[-1].counts[None], parts) if len(depths) == depth else []
        return rows_table(REQUEST, asked)

    return grow


def _compose(longest: int, min_count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The frequent phrases that the block is to report, with the counts of their parts."""

    def compose(blocks: pa.Table, replies: pa.Table) -> pa.Table:
        row = only_row(blocks)
        depths = _transducer(row, replies, min_count)
        tokens, lang, langs = numbers(row["tokens"], np.int32), numbers(row["lang"], np.int32), row["langs"].as_py()
        spelled, ends = numbers(row["spelled"], np.uint8).tobytes(), numbers(row["ends"])
        word = lambda place: spelled[(ends[tokens[place] - 1] if tokens[place] else 0) : ends[tokens[place]]]
        found = []
        for size in range(2, min(longest, len(depths)) + 1):
            depth = depths[size - 1]
            if depth.weights is None:
                break
            shorter = depths[size - 2]
            for place in depth.somewhere[depth.speaks & (depth.weights[depth.somewhere] > 0)].tolist():
                a = int(depth.weights[place])
                inner = [p for p in (place, place + 1) if size > 2 and 100 * a >= ABSORBED * int(shorter.weights[p])]
                found.append([
                    langs[lang[place]],
                    b" ".join(word(p) for p in range(place, place + size)).decode("utf-8", "replace"),
                    int(depth.keys[place].view(np.int64)),
                    a,
                    [int(depths[cut - 1].weights[place]) for cut in range(1, size)],
                    [int(depths[size - cut - 1].weights[place + cut]) for cut in range(1, size)],
                    [int(shorter.keys[p].view(np.int64)) for p in inner],
                ])
        return rows_table(FOUND, found)

    return compose


def _weakest_cut() -> Column:
    """The cut of a phrase with the lowest score; of equal ones, the one after fewer words."""
    cuts = F.arrays_zip("left", "right")
    score = lambda c: F.call_function("div", F.col("a").cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)"), (c["left"] + c["right"]).cast("decimal(20,0)"))
    return F.array_min(F.transform(cuts, lambda c, k: F.struct(score(c).alias("score"), k.alias("k"), c["left"].alias("l"), c["right"].alias("r"))))


def collocations(
    docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, top: int = TOP, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how closely they cohere.

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of its two parts where it
    is weakest), n (words in the language) and score: a millionth of it is the share of its
    parts' occurrences that it makes up.  Phrases end at punctuation and line breaks; A-Z
    count as a-z.  All are counted exactly; those of fewer than ``min_count`` occurrences are
    left out, and so are those found mostly inside one longer phrase.  Ties go to the more
    frequent phrase, then to the first in byte order.

    Texts without a language make up the language ``und``; null and empty texts have no
    phrases; repeated rows count each.  An empty table gives no row.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "collocations")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    blocks = saved(texts.mapInArrow(_in_blocks(block_words), BLOCK), f"{folder}/blocks")
    parts = max(blocks.count(), 1)
    narrow = blocks.select("block", "langs", "lang", "piece", "tokens", "words")
    replies = spark.createDataFrame([], REPLY + ", depth int")
    for depth in range(1, longest + 1):
        asked = with_replies(narrow, replies, _grow(depth, parts, min_count), REQUEST)
        told = saved(totals(asked), f"{folder}/depth-{depth}")
        replies = replies.union(told.withColumn("depth", F.lit(depth)))
    found = saved(with_replies(blocks, replies, _compose(longest, min_count), FOUND), f"{folder}/phrases")
    redundant = found.select(F.explode("absorbed").alias("state")).distinct()
    scored = (
        found.join(redundant, "state", "left_anti")
        .withColumn("cut", _weakest_cut())
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod("state", F.lit(SPREAD)).alias("spread"))
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "spread").orderBy(*order)))
    best = best.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    words = blocks.select(F.explode(F.arrays_zip("langs", "n_words")).alias("x")).groupBy(F.col("x.langs").alias("lang")).agg(F.sum("x.n_words").alias("n"))
    return best.where(F.col("rank") <= top).join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
