"""The three joins of the classic jobs.

All match a single text key and drop rows without a partner.  Broadcasting is
decided from sizes: the k-row side of a top-k is bounded by k and is hinted;
a profile table grows with the data, so it is broadcast only after its row
count is checked, and beyond the limit the join splits hot users off (see
``reelstats.operators.skew``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.latest import dedup_dimension, latest_titles
from reelstats.operators.lines import valid_rating_rows
from reelstats.operators.skew import join_dimension


def join_semi_cohort(ratings: DataFrame, cohort: DataFrame) -> DataFrame:
    """Ratings whose user_id is in the cohort; no user columns, no fan-out."""
    return ratings.join(cohort.select("user_id"), on="user_id", how="left_semi")


def cohort_lines(ratings: DataFrame, users: DataFrame, cohort: DataFrame) -> DataFrame:
    """Valid rating lines, counted once, of the cohort's members.

    Only members' lines are left when copies are removed.  Copies of a line
    share its user, so this order is exact, and they meet in the task in which
    the user meets the cohort.  ``users`` bounds the cohort's size.
    """
    return lines_of_cohort(valid_rating_rows(ratings), users, cohort)


def lines_of_cohort(ratings: DataFrame, users: DataFrame, cohort: DataFrame) -> DataFrame:
    """Rating lines of the cohort's members, counted once, whatever their rating text."""
    members = cohort.select("user_id").distinct()
    joined = join_dimension(ratings, members, "user_id", rows_at_most=users, distinct=True)
    return joined.select(*ratings.columns)


def join_titles(scores: DataFrame, movies: DataFrame, bounded_rows: int | None = None) -> DataFrame:
    """Attach the title of each movie's last catalogue line; drop the rest.

    Movies without a catalogue line, or whose last line has a null title, are
    dropped.  When the caller knows ``scores`` holds at most ``bounded_rows``
    rows (a top-k), that side is broadcast, which its bound makes safe.
    """
    if bounded_rows is not None:
        # Only the catalogue lines of the k winners reach the latest-line
        # aggregation; both joins broadcast the k-row side.
        winners = F.broadcast(scores.select("movie_id"))
        movies = movies.join(winners, on="movie_id", how="left_semi")
        scores = F.broadcast(scores)
    titles = latest_titles(movies).where(F.col("title").isNotNull()).select("movie_id", "title")
    return titles.join(scores, on="movie_id", how="inner")


def join_broadcast_users(ratings: DataFrame, users: DataFrame, distinct: bool = False) -> DataFrame:
    """Attach gender and age from each rater's last profile row.

    Raters without a profile are dropped; several profile rows of one user
    never multiply a rating because the profiles are reduced to one per user
    first.  The profile side is broadcast when its checked row count allows,
    otherwise hot users are split off and the rest is shuffled.  ``distinct``
    counts copies of a rating line once.
    """
    profiles = dedup_dimension(users.select("user_id", "gender", "age", "src_file", "line_no"))
    return join_dimension(
        ratings, profiles.select("user_id", "gender", "age"), "user_id", "inner", rows_at_most=users, distinct=distinct
    )
