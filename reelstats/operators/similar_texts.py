"""Pairs of short texts that differ by few edits, found without comparing all pairs.

If a text is cut into one more part than there may be edits, at least one part stands
unchanged in the other text, moved by no more places than there are edits on either side of
it.  Texts that share such a part are candidates, and their edit distance decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts may differ by one edit for this many characters of the longer one.
CHARS_PER_EDIT = 10


def _with_parts(texts: DataFrame) -> DataFrame:
    """One row for each part of a text of ``longer`` characters: its number, start and size."""
    edits = texts.withColumn("edits", F.floor(F.col("longer") / CHARS_PER_EDIT).cast("int"))
    parts = edits.withColumn("part", F.explode(F.sequence(F.lit(0), "edits")))
    start = lambda part: F.floor(part * F.col("longer") / (F.col("edits") + 1)).cast("int")
    return parts.withColumn("start", start(F.col("part"))).withColumn("size", start(F.col("part") + 1) - F.col("start"))


def similar_texts(texts: DataFrame, same: str) -> DataFrame:
    """(text, other_text, n_edits) of the pairs of different texts that are nearly alike.

    ``texts`` has a column text without nulls or repeats, and ``same``, which must be equal in
    both.  An edit inserts, deletes or replaces one character; a pair has at most one for each
    ten characters of its longer text.  Every pair comes once, in no particular order.
    """
    chars = F.char_length("text")
    parts = _with_parts(texts.select(same, "text", chars.alias("longer"))).select(
        same, "longer", "part", F.col("text").alias("other_text"), F.expr("substring(text, start + 1, size)").alias("piece")
    )
    # The shorter text of a pair is looked up under every length the longer one may have.
    lengths = F.sequence(chars, F.floor(chars * CHARS_PER_EDIT / (CHARS_PER_EDIT - 1)).cast("int"))
    sought = _with_parts(texts.select(same, "text", chars.alias("shorter"), F.explode(lengths).alias("longer")))
    missing = F.col("longer") - F.col("shorter")
    before, after = F.col("part"), F.col("edits") - F.col("part")
    first = F.greatest(F.lit(0), F.col("start") - before, F.col("start") - missing - after)
    last = F.least(F.col("shorter") - F.col("size"), F.col("start") + before, F.col("start") - missing + after)
    sought = (
        sought.where(missing <= F.col("edits")).withColumns({"first": first, "last": last}).where("first <= last")
        .withColumn("place", F.explode(F.sequence("first", "last")))
        .select(same, "longer", "part", "shorter", "text", F.expr("substring(text, place + 1, size)").alias("piece"))
    )
    once = (F.col("shorter") < F.col("longer")) | (F.col("text") < F.col("other_text"))
    candidates = sought.join(parts, [same, "longer", "part", "piece"]).where(once).select("text", "other_text", "longer").distinct()
    return (
        candidates.withColumn("n_edits", F.levenshtein("text", "other_text"))
        .where(F.col("n_edits") * CHARS_PER_EDIT <= F.col("longer"))
        .select("text", "other_text", "n_edits")
    )
