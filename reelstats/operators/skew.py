"""Joins of a large fact side with a dimension (at most a few rows per key).

A hot key, such as a user or movie holding a third of all rating lines,
would put all of its rows into one task of a shuffled join; Spark's adaptive
skew splitting does not apply when the dimension side comes out of an
aggregation, as de-duplicated profiles and catalogues do.

``join_dimension`` therefore checks the dimension's size first:

* up to ``broadcast_row_limit`` rows, the dimension is broadcast and the fact
  side is never shuffled for the join;
* beyond it, both sides are shuffled once.  Keys holding at least ``hot_share`` of
  the fact rows are found first, with a frequent-items summary that shuffles no
  rows, and saved (at most 1 / hot_share such keys, so their list is safe to
  broadcast).  Rows of a hot key are dealt to ``SALTS`` sub-keys, and only its few
  dimension rows are repeated for each of them.  Rows with a null key match
  nothing and are dealt out too.

Fact rows are read twice for this, so they should be cheap to read.  Copies of lines are
therefore best removed by the join itself (``distinct``): they already meet in one
task, and the rows are shuffled once and not for the copies and again for the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.workspace import ensure_checkpoint_dir

# A key with at least this share of the fact rows is hot; there are at most 1000.
HOT_SHARE = 0.001
# Candidates that a task tracks for each key that can be hot.
TRACKED_PER_HOT_KEY = 10
# Sub-keys a hot key's rows are dealt to.
SALTS = 32
# Largest dimension, in rows, that is broadcast whole.
BROADCAST_ROW_LIMIT = 2_000_000
# Session setting that overrides the broadcast row limit.
BROADCAST_ROW_LIMIT_CONF = "spark.reelstats.broadcastRowLimit"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def hot_keys(
    df: DataFrame,
    key: str | Sequence[str],
    share: float = HOT_SHARE,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Keys holding at least ``share`` of the rows of ``df``; at most 1 / share keys.

    Single keys are found with a frequent-items summary, so a few with slightly less
    can be among them.  ``key_counts`` (the keys and ``n``, their number of rows in
    ``df``) saves the counting pass when an aggregation already produced it.  Null
    keys never match in a join, so they are not reported.
    """
    keys = _keys(key)
    if key_counts is None and len(keys) == 1:
        most = int(1 / share)
        summary = F.call_function("approx_top_k", F.col(keys[0]), F.lit(most), F.lit(most * TRACKED_PER_HOT_KEY))
        found = df.where(F.col(keys[0]).isNotNull()).agg(summary.alias("top"), F.count(F.lit(1)).alias("n"))
        return (
            found.select(F.explode("top").alias("top"), "n")
            .where(F.col("top.count") >= F.col("n") * F.lit(float(share)))
            .select(F.col("top.item").alias(keys[0]))
        )
    if key_counts is None:
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    else:
        counts = key_counts.select(*keys, F.col("n").alias("__n"))
    total = counts.agg(F.sum("__n")).scalar()
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return counts.where(not_null & (F.col("__n") >= total * F.lit(float(share)))).select(*keys)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    share: float = HOT_SHARE,
    key_counts: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """One shuffled join in which rows of hot and null keys spread over several tasks.

    ``how`` is 'inner' or 'left' (``big`` on the left).  With ``distinct``, equal rows
    of the result count once; they share a task, so this shuffles nothing.
    """
    keys = _keys(key)
    ensure_checkpoint_dir(big.sparkSession)
    hot = F.broadcast(hot_keys(big, keys, share, key_counts).withColumn("__hot", F.lit(True)).checkpoint())
    no_key = F.lit(False)
    for k in keys:
        no_key = no_key | F.col(k).isNull()
    salt = F.pmod(F.xxhash64(*(F.col(c) for c in big.columns)), F.lit(SALTS)).cast("int")
    spread = F.when(F.coalesce(F.col("__hot"), no_key), salt).otherwise(0)
    dealt = big.join(hot, on=keys, how="left").withColumn("__salt", spread).drop("__hot")
    copies = F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    repeated = small.join(hot, on=keys, how="left").withColumn("__salt", F.explode(copies)).drop("__hot")
    joined = dealt.join(repeated, on=[*keys, "__salt"], how=how)
    return (joined.distinct() if distinct else joined).drop("__salt")


def broadcast_row_limit(df: DataFrame) -> int:
    """The session's broadcast row limit for dimension joins."""
    value = df.sparkSession.conf.get(BROADCAST_ROW_LIMIT_CONF, None)
    return int(value) if value else BROADCAST_ROW_LIMIT


def fits_broadcast(rows_at_most: DataFrame) -> bool:
    """True when a table bounding a join side's rows is within the broadcast limit."""
    return rows_at_most.count() <= broadcast_row_limit(rows_at_most)


def join_dimension(
    big: DataFrame,
    small: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    share: float = HOT_SHARE,
    grows_with_facts: bool = False,
    key_counts: DataFrame | None = None,
    rows_at_most: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Join a fact side with a dimension: broadcast when checked small, else spread hot keys.

    The size check counts the dimension's rows (one Spark job); the plan that
    follows is chosen from that count.  ``rows_at_most`` names a table with
    at least as many rows as the dimension (the raw table it was reduced
    from), whose count is cheaper: a plain Parquet scan is counted from file
    metadata.  A side known to grow with the facts (one row per line or per
    user and movie) skips the check and is shuffled; ``key_counts`` (keys and
    ``n``, fact rows per key) saves counting again what an earlier
    aggregation counted.  ``distinct`` removes copies of fact rows on the way:
    equal rows of the result count once.
    """
    keys = _keys(key)
    bound_source = small if rows_at_most is None else rows_at_most
    if not grows_with_facts and bound_source.count() <= broadcast_row_limit(small):
        joined = big.join(F.broadcast(small), on=keys, how=how)
        return joined.distinct() if distinct else joined
    return salted_join(big, small, keys, how, share, key_counts, distinct)
