"""Movies with many fans in common.

A task counts the common fans of some movies, its row, with some others, its column, from the
lists of liked movies of the users who like one of each.  Only a movie's best partners leave
the task.  So pairs of movies are never shuffled, however many the most active users like.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.ordering import with_global_position
from reelstats.operators.skew import join_dimension

#: Liked movies in the lists of one column.
LIST = 12_000_000
# Fewer rows would leave machines idle.
MIN_ROWS = 24
# Pairs that a task counts at once, unless a single movie has more.
COUNTED = 2_000_000


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The movies of all lists, and how many each list has."""
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def _counted(movies: np.ndarray, users: np.ndarray, others: np.ndarray, lengths: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Movie, other movie and number of common fans, from ascending ``movies`` with their ``users``.

    User i has the next ``lengths[i]`` of ``others``, numbers below ``width``.
    """
    starts = np.cumsum(lengths) - lengths
    pairs = np.concatenate([[0], np.cumsum(lengths[users])])
    edges = np.flatnonzero(np.diff(movies, prepend=-1, append=-1))
    first = 0
    while first < len(edges) - 1:
        last = max(int(np.searchsorted(pairs[edges], pairs[edges[first]] + COUNTED, side="right")) - 1, first + 1)
        a, b = edges[first], edges[last]
        own, sizes = movies[a:b] - movies[a], lengths[users[a:b]]
        places = np.repeat(starts[users[a:b]] - (pairs[a:b] - pairs[a]), sizes) + np.arange(pairs[b] - pairs[a])
        pair = np.repeat(own * width, sizes) + others[places]
        if (own[-1] + 1) * width <= 4 * COUNTED:
            counts = np.bincount(pair)
            pair = np.flatnonzero(counts)
            counts = counts[pair]
        else:
            pair, counts = np.unique(pair, return_counts=True)
        yield np.stack([pair // width + movies[a], pair % width, counts])
        first = last


def _best_of(k: int, min_common: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best(lists: pa.Table, fans: pa.Table) -> pa.Table:
        fans = fans.sort_by("movie")
        inside = fans["in_row"].to_numpy()
        number, size = fans["movie"].to_numpy(), fans["fans"].to_numpy()
        row, row_fans, column, column_fans = number[inside], size[inside], number[~inside], size[~inside]
        mine, held = _flat(lists["mine"])
        others, lengths = _flat(lists["others"])
        order = np.argsort(mine, kind="stable")
        movies, users = np.searchsorted(row, mine[order]), np.repeat(np.arange(len(held)), held)[order]
        found = [(np.empty(0, dtype=np.int64),) * 3 + (np.empty(0),)]
        for x, y, common in _counted(movies, users, np.searchsorted(column, others), lengths, len(column)):
            kept = (common >= min_common) & (row[x] != column[y])
            x, y, common = x[kept], y[kept], common[kept]
            alike = common / (row_fans[x] + column_fans[y] - common)
            ranked = np.lexsort((y, -common, -alike, x))
            ranked = ranked[np.arange(len(x)) - np.searchsorted(x[ranked], x[ranked]) < k]
            found.append((row[x[ranked]], column[y[ranked]], common[ranked], alike[ranked]))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["movie", "other", "n_common", "similarity"])

    return best


def _dealt(parts: int, seed: int) -> Column:
    return F.pmod(F.xxhash64("movie", F.lit(seed)), F.lit(parts)).cast("int")


def _each(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def also_liked(fans: DataFrame, k: int = 10, min_common: int = 5) -> DataFrame:
    """Per movie, the ``k`` others most alike by fans, from distinct (user_id, movie_id).

    Likeness is the share of users who like both among those who like either.  Pairs with
    fewer than ``min_common`` common fans are left out; movies with fewer fans can't be in
    one, so they are dropped before pairing.  Ties go to more common fans, then to the
    smaller id.
    """
    counts = fans.groupBy("movie_id").agg(F.count(F.lit(1)).alias("fans")).where(F.col("fans") >= min_common)
    numbered = with_global_position(counts, ["movie_id"], "movie").withColumn("movie", F.col("movie").cast("int")).checkpoint()
    columns = (numbered.agg(F.sum("fans")).first()[0] or 0) // LIST + 1
    rows = max(columns, MIN_ROWS)
    # One shuffle brings a user's movies together for both kinds of lists.
    liked = join_dimension(fans, numbered.select("movie_id", "movie"), "movie_id").select("user_id", "movie").repartition("user_id")
    mine = liked.groupBy("user_id", _dealt(rows, 0).alias("row")).agg(F.collect_list("movie").alias("mine"))
    others = liked.groupBy("user_id", _dealt(columns, 1).alias("column")).agg(F.collect_list("movie").alias("others"))
    lists = mine.join(others.hint("merge"), "user_id").select("row", "column", "mine", "others")
    sizes = numbered.select(_dealt(rows, 0).alias("row"), _each(columns).alias("column"), F.lit(True).alias("in_row"), "movie", "fans").unionAll(
        numbered.select(_each(rows).alias("row"), _dealt(columns, 1).alias("column"), F.lit(False).alias("in_row"), "movie", "fans")
    )
    found = lists.groupBy("row", "column").cogroup(sizes.groupBy("row", "column")).applyInArrow(
        _best_of(k, min_common), "movie long, other long, n_common long, similarity double"
    )
    best = Window.partitionBy("movie").orderBy(F.desc("similarity"), F.desc("n_common"), F.asc("other"))
    top = found.withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= k)
    others = numbered.select(F.col("movie").alias("other"), F.col("movie_id").alias("other_movie_id"))
    return join_dimension(join_dimension(top, numbered.select("movie", "movie_id"), "movie"), others, "other").select(
        "movie_id", "pos", "other_movie_id", "n_common", "similarity"
    )
