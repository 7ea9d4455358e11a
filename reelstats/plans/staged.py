"""The classic jobs run in their legacy stages, with saved, resumable results.

Each stage writes tab-separated text into an attempt folder of its own under
the job's work folder; Spark's ``_SUCCESS`` marker, written when the save
commits, shows the attempt is complete.  A restarted run reuses a completed
attempt and redoes only stages without one.  A stopped attempt is left where
it is and a new one is started beside it, so no folder is ever deleted.

    first job:  stage 1  female users' valid ratings      (movie_id, rating)
                stage 2  mean rating per movie            (movie_id, avg_rating)
                stage 3  top five with titles             (title, avg_rating)
    second job: stage 1  fan lines of one movie           (user_id, rating)
                stage 2  fans with gender and age         (user_id, gender, age)
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.aggregates import agg_avg_rating
from reelstats.operators.filters import cohort_ids
from reelstats.operators.joins import cohort_lines, join_broadcast_users, join_titles
from reelstats.operators.lines import valid_ratings
from reelstats.operators.topk import top_k
from reelstats.plans.movie_fans import fan_lines
from reelstats.sources import tables
from reelstats.sources.tsv import NULL_MARKER, read_tsv, write_tsv
from reelstats.workspace import glob_paths, new_run_dir

RATING_COLUMNS = ["user_id", "movie_id", "rating", "src_file", "line_no"]
COHORT_RATINGS_SCHEMA = "movie_id STRING, rating INT"
TITLES_SCHEMA = "title STRING, avg_rating DOUBLE, movie_id STRING"
AVERAGES_SCHEMA = "movie_id STRING, avg_rating DOUBLE"
FAN_RATINGS_SCHEMA = "user_id STRING, rating INT"
FANS_SCHEMA = "user_id STRING, gender STRING, age STRING"


def _named(*parameters: object) -> str:
    """A short name for a stage's parameters, so that other ones get attempts of their own."""
    return hashlib.sha256(repr(parameters).encode()).hexdigest()[:16]


def completed_attempt(spark: SparkSession, stage_dir: str, parameters: tuple = ()) -> str | None:
    """A committed attempt folder of a stage run with these parameters, or None."""
    markers = glob_paths(spark, f"{stage_dir}/attempt-{_named(*parameters)}-*/_SUCCESS")
    return markers[0].rsplit("/", 1)[0] if markers else None


def run_stage(
    spark: SparkSession, stage_dir: str, build, null_as: str | None = None, parameters: tuple = ()
) -> tuple[str, bool]:
    """Save ``build()`` into a new attempt unless one is complete; (folder, ran)."""
    done = completed_attempt(spark, stage_dir, parameters)
    if done is not None:
        return done, False
    attempt = f"{stage_dir}/attempt-{_named(*parameters)}-{uuid.uuid4().hex}"
    write_tsv(build(), attempt, null_as=null_as)
    return attempt, True


class StopAfterStage(Exception):
    """Raised when a run is asked to stop after a given stage."""


def top_movies_staged(
    spark: SparkSession,
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    work_dir: str,
    k: int = 5,
    stop_after: int | None = None,
) -> DataFrame:
    """The first job in three saved stages; returns the final rows.

    ``stop_after`` ends the run after that stage (as an operator would stop
    it); calling again with the same ``work_dir`` resumes.
    """
    def stage1() -> DataFrame:
        members = cohort_lines(ratings.select(*RATING_COLUMNS), users, cohort_ids(users, "F"))
        return members.select("movie_id", "rating")

    s1, _ = run_stage(spark, f"{work_dir}/stage1_cohort_ratings", stage1)
    if stop_after == 1:
        raise StopAfterStage(1)

    def stage2() -> DataFrame:
        cohort_ratings = read_tsv(spark, s1, COHORT_RATINGS_SCHEMA)
        return agg_avg_rating(cohort_ratings).select("movie_id", "avg_rating")

    s2, _ = run_stage(spark, f"{work_dir}/stage2_averages", stage2)
    if stop_after == 2:
        raise StopAfterStage(2)

    def stage3() -> DataFrame:
        best = top_k(read_tsv(spark, s2, AVERAGES_SCHEMA), k)
        return join_titles(best, movies, bounded_rows=k).select("title", "avg_rating", "movie_id")

    s3, _ = run_stage(spark, f"{work_dir}/stage3_result", stage3, parameters=(k,))
    best_first = F.col("avg_rating").desc(), F.col("movie_id").asc()
    return read_tsv(spark, s3, TITLES_SCHEMA).orderBy(*best_first).select("title", "avg_rating")


def movie_fans_staged(
    spark: SparkSession,
    ratings: DataFrame,
    users: DataFrame,
    work_dir: str,
    movie_id: str = "10",
    min_rating: int = 4,
    stop_after: int | None = None,
) -> DataFrame:
    """The second job in two saved stages; returns the final rows by user id."""
    s1, _ = run_stage(
        spark,
        f"{work_dir}/stage1_fan_ratings",
        lambda: fan_lines(ratings, movie_id, min_rating).select("user_id", "rating"),
        parameters=(movie_id, min_rating),
    )
    if stop_after == 1:
        raise StopAfterStage(1)

    def stage2() -> DataFrame:
        fans = join_broadcast_users(read_tsv(spark, s1, FAN_RATINGS_SCHEMA), users)
        return fans.select("user_id", "gender", "age").orderBy(F.col("user_id").asc())

    s2, _ = run_stage(spark, f"{work_dir}/stage2_result", stage2, NULL_MARKER, (movie_id, min_rating))
    return read_tsv(spark, s2, FANS_SCHEMA, null_as=NULL_MARKER).orderBy(F.col("user_id").asc())


def cohort_ratings_round_trip(
    spark: SparkSession, ratings: DataFrame, users: DataFrame, folder: str
) -> DataFrame:
    """Save female users' valid ratings as (movie_id, rating) text and read them back."""
    members = cohort_lines(ratings.select(*RATING_COLUMNS), users, cohort_ids(users, "F"))
    saved = members.select("movie_id", "rating")
    write_tsv(saved, folder)
    return read_tsv(spark, folder, COHORT_RATINGS_SCHEMA)


def averages_round_trip(spark: SparkSession, ratings: DataFrame, folder: str) -> DataFrame:
    """Save the mean rating per movie as (movie_id, avg_rating) text and read it back."""
    averages = agg_avg_rating(valid_ratings(ratings.select("movie_id", "rating", "src_file", "line_no")))
    write_tsv(averages.select("movie_id", "avg_rating"), folder)
    return read_tsv(spark, folder, AVERAGES_SCHEMA)


def top_movies_staged_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The first job in three saved stages; naming a work folder lets a later run resume there."""
    return top_movies_staged(
        spark,
        tables.load_ratings(spark, data_dir),
        tables.load_users(spark, data_dir),
        tables.load_movies(spark, data_dir),
        work_dir or new_run_dir(spark, "top_movies_staged"),
    )


def movie_fans_staged_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, movie_id: str = "10"
) -> DataFrame:
    """The second job in two saved stages; naming a work folder lets a later run resume there."""
    return movie_fans_staged(
        spark,
        tables.load_ratings(spark, data_dir),
        tables.load_users(spark, data_dir),
        work_dir or new_run_dir(spark, "movie_fans_staged"),
        movie_id,
    )


def scan_tsv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female users' ratings saved as tab-separated text, read back with a schema."""
    return cohort_ratings_round_trip(
        spark,
        tables.load_ratings(spark, data_dir),
        tables.load_users(spark, data_dir),
        new_run_dir(spark, "cohort_ratings"),
    )


def sink_tsv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per movie saved as tab-separated text, read back unchanged."""
    return averages_round_trip(
        spark, tables.load_ratings(spark, data_dir), new_run_dir(spark, "averages")
    )
