"""Keep the last row per key, in file order or any other order.

"Last" is the row whose ordering columns are greatest.  It is computed as an
aggregation (max of a struct that leads with the ordering columns), not a
window, so Spark combines map-side and a hot key never lands whole in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE_ORDER = ("src_file", "line_no")


def latest_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str | Column] = FILE_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ordering values.

    ``order`` compares left to right (src_file as text first, then line_no by
    default).  Rows equal in every ordering column are treated as copies.
    ``columns`` lists the payload to keep (default: every column); the result
    has the key columns followed by the payload, in the input's column order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in (columns or df.columns) if c not in keys]
    order_exprs = []
    for i, o in enumerate(order):
        if isinstance(o, str):
            order_exprs.append(F.col(o).alias(o))
        else:
            order_exprs.append(o.alias(f"__o{i}"))
    ordered_names = {o for o in order if isinstance(o, str)}
    rest = [F.col(c) for c in payload if c not in ordered_names]
    packed = F.struct(*order_exprs, *rest)
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("__last"))
        .select(*keys, *[F.col(f"__last.{c}").alias(c) for c in payload])
    )


def dedup_dimension(users: DataFrame, key: str = "user_id") -> DataFrame:
    """The last row of each key in file order (greatest src_file, then line_no).

    Later joins against the result cannot fan out.  Columns are kept unchanged.
    """
    cols = [c for c in users.columns]
    return latest_by_key(users, key, FILE_ORDER).select(*cols)


def dedup_rating_per_user(valid: DataFrame) -> DataFrame:
    """Each user's last valid rating line in file order.

    The input is ratings with a parsed integer rating and a movie id (see
    ``valid_ratings``); the output has one row per user_id.
    """
    return latest_by_key(
        valid, "user_id", FILE_ORDER, ["movie_id", "rating", "src_file", "line_no"]
    )


def latest_titles(movies: DataFrame, columns: tuple[str, ...] = ("title",)) -> DataFrame:
    """Per movie_id, the title (or other ``columns``) of its last catalogue line."""
    return latest_by_key(movies, "movie_id", FILE_ORDER, list(columns))
