"""Language identification by cross-parsing entropy.

For every language a suffix automaton of labelled text knows all substrings of it.  A text
is parsed greedily into the longest phrases that occur there; the fewer phrases, weighted
by what pointing at one costs, the better the language explains the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.words import text_blocks

UNKNOWN = "und"
# The labelled sample: so many excerpts of so many characters for each language at most.
EXCERPTS = 128
EXCERPT_CHARS = 256

# Symbols: 0 for everything between letters, 1 to 46 for the usual letters, then 16 digits that
# spell the code points of all other letters, so that no two letters look alike.
_WIDTH = 64
_DIGITS, _PAD = 47, 63
_SPELLED = 255
_SHIFTS = np.array([16, 12, 8, 4, 0], dtype=np.uint32)
# Texts are parsed side by side in pieces of this length; a phrase ends with its piece.
_PIECE = 256


class _Alphabet:
    """Symbols of all code points; upper and lower case share one."""

    def __init__(self, texts: list[str]):
        letters, counts = np.unique([c for t in texts for c in t.lower() if c.isalpha()] or ["a"], return_counts=True)
        usual = letters[np.lexsort((letters, -counts))][: _DIGITS - 1]
        self.table = np.where(_lower_letters() > 0, np.uint8(_SPELLED), np.uint8(0))
        for symbol, letter in enumerate(usual.tolist(), 1):
            for form in (letter, letter.upper()):
                if len(form) == 1:
                    self.table[ord(form)] = symbol

    def encode(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of a text, and where those of each character begin, with the end."""
        points = np.frombuffer(data.decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        symbols = self.table[points]
        spelled = symbols == _SPELLED
        if not spelled.any():
            return symbols, np.arange(len(symbols) + 1)
        sizes = np.where(spelled, len(_SHIFTS), 1)
        digits = _DIGITS + (_lower_letters()[points[spelled]][:, None] >> _SHIFTS & 15)
        symbols = np.repeat(symbols, sizes)
        symbols[symbols == _SPELLED] = digits.ravel()
        return symbols, np.concatenate([[0], np.cumsum(sizes)])


@lru_cache(maxsize=1)
def _lower_letters() -> np.ndarray:
    """The code point of every letter's lower case; 0 for all that isn't a letter."""
    lower = ((c, c.lower()) for c in map(chr, range(0x110000)))
    return np.array([ord(low if len(low) == 1 else c) if c.isalpha() else 0 for c, low in lower], dtype=np.uint32)


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 starts."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new, state = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
        last = new
    return moves


def _parser(symbols: np.ndarray) -> np.ndarray:
    """Next state of each state and symbol, doubled, plus 1 where a new phrase begins."""
    moves = suffix_automaton(symbols.tolist())
    table = np.full((len(moves), _WIDTH), -1, dtype=np.int32)
    for state, targets in enumerate(moves):
        table[state, list(targets)] = list(targets.values())
    restart = np.maximum(table[0], 0)
    table = np.where(table >= 0, table * _WIDTH * 2, restart * _WIDTH * 2 + 1)
    table[:, _PAD] = np.arange(len(moves)) * _WIDTH * 2
    return table.ravel().astype(np.int32)


@lru_cache(maxsize=2)
def _parsers(samples: tuple[str, ...]) -> tuple[_Alphabet, list[np.ndarray], np.ndarray]:
    """Built once in each Python worker; costs are the bits of a pointer into a sample."""
    alphabet = _Alphabet(list(samples))
    coded = [_squeeze(alphabet.encode(s.encode())[0])[0] for s in samples]
    return alphabet, [_parser(c) for c in coded], np.log2([len(c) + 2 for c in coded])


def _squeeze(symbols: np.ndarray, starts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Keep one symbol of each run between letters; also which ones were kept."""
    keep = np.ones(len(symbols), dtype=bool)
    keep[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0)
    if starts is not None:
        keep[starts[starts < len(symbols)]] = True
    return symbols[keep], keep


def phrase_counts(samples: tuple[str, ...], data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits each language (column) needs for each text (row), and the texts' letters."""
    alphabet, parsers, costs = _parsers(samples)
    n = len(offsets) - 1
    symbols, places = alphabet.encode(data.tobytes())
    chars = places[np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]]
    symbols, keep = _squeeze(symbols, chars[:-1])
    chars = np.concatenate([[0], np.cumsum(keep)])[chars]
    sizes = np.diff(chars)
    letters = np.concatenate([[0], np.cumsum(symbols > 0)])[chars]
    pieces = -(-sizes // _PIECE)
    owner = np.repeat(np.arange(n), pieces)
    begin = chars[:-1][owner] + (np.arange(len(owner)) - (np.cumsum(pieces) - pieces)[owner]) * _PIECE
    length = np.minimum(chars[1:][owner] - begin, _PIECE)
    place = begin[None, :] + np.arange(_PIECE)[:, None]
    inside = np.arange(_PIECE)[:, None] < length[None, :]
    table = np.where(inside, symbols[np.minimum(place, max(len(symbols) - 1, 0))], _PAD) if len(symbols) else np.empty((0, 0), np.uint8)
    bits = np.zeros((n, len(parsers)))
    for language, (parser, cost) in enumerate(zip(parsers, costs)):
        state = np.zeros(len(owner), dtype=np.int32)
        phrases = np.ones(len(owner), dtype=np.int32)
        for row in table:
            step = parser[state + row]
            phrases += step & 1
            state = step >> 1
        bits[:, language] = np.bincount(owner, weights=phrases, minlength=n) * cost
    return bits, np.diff(letters)


def fit_languages(labelled: DataFrame) -> dict[str, str]:
    """A bounded sample of text for every value of ``lang``, from columns text and lang.

    Texts are dealt to ``EXCERPTS`` places by a hash, and the one with the least hash gives
    an excerpt there, so copies of a text count once.  The excerpt is from anywhere in the
    text, as its hash says, so headers that texts share don't stand for a language.  Rows
    without text or lang are left out.
    """
    hash_, chars = F.xxhash64("text"), F.char_length("text")
    begin = F.pmod(F.shiftrightunsigned(hash_, 8), F.greatest(chars - EXCERPT_CHARS, F.lit(0)) + 1) + 1
    hashed = labelled.filter("text is not null and lang is not null").select(
        "lang", hash_.alias("hash"), F.substr("text", begin.cast("int"), F.lit(EXCERPT_CHARS)).alias("excerpt")
    )
    sample = hashed.groupBy("lang", F.pmod("hash", F.lit(EXCERPTS)).alias("place")).agg(
        F.min(F.struct("hash", "excerpt")).alias("least")
    )
    rows = sample.groupBy("lang").agg(F.sort_array(F.collect_list("least.excerpt")).alias("excerpts")).collect()
    return {r.lang: "\n".join(r.excerpts) for r in sorted(rows)}


def _predictor(languages: dict[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names, samples = np.array([*languages, UNKNOWN], dtype=object), tuple(languages.values())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                n = len(offsets) - 1
                best, score = np.full(n, len(samples)), np.zeros(n)
                if samples:
                    bits, letters = phrase_counts(samples, data, offsets)
                    known = letters > 0
                    best[known] = bits[known].argmin(axis=1)
                    behind = bits - bits.min(axis=1, keepdims=True)
                    score[known] = (1 / np.exp2(-np.minimum(behind, 1000)).sum(axis=1))[known]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, n), pa.array(names[best], pa.string()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"],
                )

    return predict


def predict_language(docs: DataFrame, languages: dict[str, str]) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text; no other column is looked at.

    ``score`` is the share of the winner if each language weighs 2 to the power of minus the
    bits it needs.  Ties go to the first name.  A null text, a text without letters and, if
    nothing was learned, every text is ``und`` with score 0.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_predictor(languages), "doc_id long, lang_pred string, score double")
