"""Document fingerprints by winnowing, in Spark's own functions only.

Every run of ``SIZE`` words is hashed, and of each window of ``WINDOW`` successive hashes
the least is kept, the rightmost one on ties.  Two texts that share ``SIZE + WINDOW - 1``
successive words therefore always share a fingerprint, and positions tell where.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE = 5
WINDOW = 16

# A hash and its place share one number: 40 bits of hash above 23 bits that fall with the place,
# so the least number is the least hash and, among equal ones, the last.
_PLACE_BITS = 23
_LAST_PLACE = (1 << _PLACE_BITS) - 1


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _run_hashes(words: Column, size: int) -> Column:
    """The numbers of all runs of ``size`` words; of all words together if there are fewer."""

    def number(value: Column, place: Column) -> Column:
        low = F.lit(_LAST_PLACE) - F.pmod(place, F.lit(_LAST_PLACE + 1))
        return F.shiftleft(F.shiftrightunsigned(value, 64 - 40), _PLACE_BITS).bitwiseOR(low.cast("long"))

    def runs(hashes: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(hashes) - size)
        return F.transform(places, lambda i: number(F.xxhash64(*(F.get(hashes, i + j) for j in range(size))), i))

    short = F.array(number(F.xxhash64(words), F.lit(0)))
    many = _bound(F.transform(words, lambda w: F.xxhash64(w)), runs)
    return F.when(F.size(words) >= size, many).when(F.size(words) > 0, short).otherwise(F.array().cast("array<long>"))


def _least_ahead(numbers: Column, step: int) -> Column:
    """Each number or the one ``step`` places on, whichever is less."""

    def both(n: Column) -> Column:
        ahead = F.slice(n, step + 1, F.greatest(F.size(n) - step, F.lit(0)))
        return F.zip_with(n, ahead, lambda a, b: F.least(a, b))

    return _bound(numbers, both)


def _window_minima(numbers: Column, window: int) -> Column:
    """The least number of each window; windows double in width up to ``window``."""
    width, minima = 1, numbers
    while width < window:
        step = min(width, window - width)
        minima = _least_ahead(minima, step)
        width += step
    # Windows that reach beyond the end saw only a part, unless the text is shorter than one.
    return _bound(minima, lambda m: F.slice(m, 1, F.greatest(F.size(m) - window + 1, F.least(F.size(m), F.lit(1)))))


def fingerprint(text: Column, size: int = SIZE, window: int = WINDOW) -> Column:
    """The winnowed hashes of a text in order: array of (hash, place), places in words from 0.

    Words are runs without white space.  A null text or one without words has an empty
    fingerprint; a text with fewer than ``size`` words has one hash, of all its words.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    chosen = _bound(words, lambda w: F.array_distinct(_window_minima(_run_hashes(w, size), window)))
    return F.transform(
        chosen,
        lambda n: F.struct(
            F.shiftright(n, _PLACE_BITS).alias("hash"),
            (F.lit(_LAST_PLACE) - n.bitwiseAND(F.lit(_LAST_PLACE))).cast("int").alias("place"),
        ),
    )


def fingerprint_text(prints: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, in order, separated by spaces."""
    return F.array_join(F.transform(prints, lambda p: F.lower(F.hex(p["hash"]))), " ")


def likeness(left: Column, right: Column) -> Column:
    """Shared hashes of two fingerprints over all their hashes; 1 if both are empty."""
    a, b = left["hash"], right["hash"]
    united = F.size(F.array_union(a, b))
    return F.when(united == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / united)
