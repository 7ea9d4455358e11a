"""Continuous versions of the ingest, upsert and analytic jobs.

Every job reads delivered feed rows as a stream (see ``feed_stream``), keeps
its progress and operator state in a checkpoint folder, and writes each
micro-batch with ``foreachBatch`` into batch folders that a replay
overwrites.  Stopping a job and starting it again on the same checkpoint
continues from the last committed batch, so nothing is lost or doubled.

Line copies (a re-delivered file) are dropped with a streaming
de-duplication on (src_file, line_no); copies hold the same text, so the
result does not depend on which copy reaches the state store first, nor on
how deliveries are cut into micro-batches.  The state keeps every line key,
so that no line is lost or doubled however late it comes; at large scale the state store should be
the RocksDB provider (``spark.sql.streaming.stateStore.providerClass``, set
by ``reelstats.session.cluster_settings``), which keeps the keys on local
disk with checkpointed snapshots.

Static inputs (profiles, the cohort) are computed once when a stream starts
and pinned with a reliable checkpoint, so micro-batches do not re-aggregate
them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.functions import utc_day
from reelstats.operators.feed import parse_accepted_ratings, profile_updates, reason_expr, with_fields
from reelstats.operators.filters import cohort_ids
from reelstats.operators.joins import join_semi_cohort, join_titles
from reelstats.operators.latest import dedup_dimension, latest_by_key
from reelstats.operators.merges import PROFILE_COLUMNS, current_profiles
from reelstats.operators.topk import top_k
from reelstats.workspace import ensure_checkpoint_dir
from reelstats.streaming.tables import (
    distinct_deliveries,
    read_batches,
    read_upserted,
    run_to_end,
    versions,
    write_batch,
)

HISTORY_SCHEMA = "src_file STRING, line_no BIGINT, user_id STRING, movie_id STRING, rating INT, ts BIGINT"
QUARANTINE_SCHEMA = (
    "src_file STRING, line_no BIGINT, arrived_at TIMESTAMP, feed STRING, line STRING, reason STRING"
)
SCORES_VERSION_SCHEMA = "movie_id STRING, n_ratings BIGINT, rating_sum BIGINT, as_of BIGINT"
FANS_SCHEMA = "src_file STRING, line_no BIGINT, user_id STRING, gender STRING, age STRING"
TOP_SCHEMA = "pos INT, movie_id STRING, title STRING, avg_rating DOUBLE"
DAY_COUNTS_SCHEMA = "event_day DATE, metric STRING, n BIGINT"
PROFILE_VERSION_SCHEMA = (
    "user_id STRING, gender STRING, age STRING, occupation STRING, zip STRING, "
    "from_feed INT, arrived_at TIMESTAMP, src_file STRING, line_no BIGINT"
)

SECONDS_PER_DAY = 86400
# A line counts for its event day if it first arrived by the day's start plus this many days.
LATENESS_DAYS = 4


def classified_ratings(feed: DataFrame) -> DataFrame:
    """Distinct delivered ratings lines with ``accepted``, ``reason`` and ``fields``.

    The stream's de-duplication has already removed re-deliveries, so each
    row counts as its line's first delivery.
    """
    rows = with_fields(distinct_deliveries(feed, "ratings")).withColumn(
        "first_arrival", F.col("arrived_at")
    )
    return rows.withColumn("reason", reason_expr()).withColumn(
        "accepted", F.col("reason").isNull()
    )


def accepted_ratings_stream(feed: DataFrame) -> DataFrame:
    """Accepted ratings lines as typed rows, each line once over the stream."""
    return parse_accepted_ratings(classified_ratings(feed))


def _version(spark: SparkSession, table_dir: str, schema: str, batch_id: int) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{table_dir}/batch_id={batch_id}")


def merge_version(
    spark: SparkSession,
    table_dir: str,
    schema: str,
    key: Sequence[str],
    order: Sequence[str],
    updates: DataFrame,
    batch_id: int,
) -> None:
    """Write the table as of ``batch_id``: the previous version with ``updates`` applied.

    Rows compete per key on ``order``; the previous version is the one of
    the greatest earlier batch, so a replayed batch rebuilds the same version.
    """
    columns = [f.name for f in StructType.fromDDL(schema).fields]
    earlier = [v for v in versions(spark, table_dir) if v < batch_id]
    previous = _version(spark, table_dir, schema, earlier[-1]) if earlier else None
    rows = updates.select(*columns)
    if previous is not None:
        rows = previous.select(*columns).unionByName(rows)
    payload = [c for c in columns if c not in key]
    merged = latest_by_key(rows, list(key), list(order), payload).select(*columns)
    write_batch(merged, table_dir, batch_id)


def read_version(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The latest written version of a versioned table; empty when none was written."""
    written = versions(spark, table_dir)
    if not written:
        return spark.createDataFrame([], schema)
    return _version(spark, table_dir, schema, written[-1])


# --- ingest -----------------------------------------------------------------


def ingest_ratings_stream(
    feed: DataFrame, out_dir: str, checkpoint_dir: str
) -> None:
    """Append accepted ratings lines to ``out_dir``/history, rejected ones to /quarantine."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(parse_accepted_ratings(batch), f"{out_dir}/history", batch_id)
        rejected = batch.where(~F.col("accepted")).select(
            "src_file", "line_no", "arrived_at", "feed", "line", "reason"
        )
        write_batch(rejected, f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    run_to_end(classified_ratings(feed), handle, checkpoint_dir)


def ingested_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows the ingest stream has appended to the history."""
    return read_batches(spark, f"{out_dir}/history", HISTORY_SCHEMA).drop("batch_id")


def quarantined_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """All delivered ratings lines the ingest stream rejected, with the reason."""
    return read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


# --- running averages -------------------------------------------------------


def movie_averages_stream(
    feed: DataFrame, out_dir: str, checkpoint_dir: str
) -> None:
    """Keep count and sum of accepted ratings per movie; upsert changed movies per batch.

    Each batch writes the per-movie table as of that batch (the previous
    version with the changed movies replaced), one row per movie, so a
    reader takes the latest version instead of scanning a growing log.
    """
    scores = accepted_ratings_stream(feed).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum(F.col("rating").cast("bigint")).alias("rating_sum"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("as_of", F.lit(int(batch_id)).cast("bigint"))
        merge_version(
            batch.sparkSession,
            f"{out_dir}/movies",
            SCORES_VERSION_SCHEMA,
            ["movie_id"],
            ["as_of"],
            updates,
            batch_id,
        )

    run_to_end(scores, handle, checkpoint_dir, output_mode="update")


def movie_averages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-movie table: number of accepted lines and their mean rating."""
    current = read_version(spark, f"{out_dir}/movies", SCORES_VERSION_SCHEMA)
    return current.select(
        "movie_id", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating")
    )


# --- top movies among female users ----------------------------------------


def top_movies_stream(
    feed: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    gender: str = "F",
    k: int = 5,
) -> None:
    """Running per-movie scores of the cohort; the current top k published per batch.

    The cohort comes from the static profile table, joined to the stream as
    a semi join.  After each batch the changed scores are merged into a new
    version of the score table (one row per movie, so a batch reads one
    bounded version, not a growing log), and the top k of that version,
    with titles, is written as the batch's published result.
    """
    # The static cohort is computed once when the stream starts, not per batch.
    ensure_checkpoint_dir(feed.sparkSession)
    cohort = cohort_ids(users, gender).distinct().checkpoint(eager=True)
    cohort_lines = join_semi_cohort(accepted_ratings_stream(feed), cohort)
    scores = cohort_lines.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum(F.col("rating").cast("bigint")).alias("rating_sum"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        scores_dir = f"{out_dir}/scores"
        updates = batch.withColumn("as_of", F.lit(int(batch_id)).cast("bigint"))
        merge_version(spark, scores_dir, SCORES_VERSION_SCHEMA, ["movie_id"], ["as_of"], updates, batch_id)
        current = spark.read.parquet(f"{scores_dir}/batch_id={int(batch_id)}")
        averages = current.select(
            "movie_id", (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating")
        )
        best = top_k(averages, k)
        published = join_titles(best, movies, bounded_rows=k).select(
            "pos", "movie_id", "title", "avg_rating"
        )
        write_batch(published, f"{out_dir}/published", batch_id)

    run_to_end(scores, handle, checkpoint_dir, output_mode="update")


def published_top_movies(spark: SparkSession, out_dir: str) -> DataFrame:
    """The most recently published top movies, best first."""
    latest = read_version(spark, f"{out_dir}/published", TOP_SCHEMA)
    return latest.orderBy(F.col("avg_rating").desc(), F.col("movie_id").asc()).select(
        "movie_id", "title", "avg_rating"
    )


# --- fans of one movie ------------------------------------------------------


def movie_fans_stream(
    feed: DataFrame,
    users: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    movie_id: str = "10",
    min_rating: int = 4,
) -> None:
    """Emit each accepted line rating ``movie_id`` at least ``min_rating``, with the rater's profile."""
    picked = accepted_ratings_stream(feed).where(
        (F.col("movie_id") == F.lit(str(movie_id))) & (F.col("rating") >= F.lit(int(min_rating)))
    )
    # Current profiles are computed once when the stream starts and reused by
    # every micro-batch, instead of re-aggregating the profile table per batch.
    ensure_checkpoint_dir(feed.sparkSession)
    profiles = (
        dedup_dimension(users.select("user_id", "gender", "age", "src_file", "line_no"))
        .select("user_id", "gender", "age")
        .checkpoint(eager=True)
    )
    fans = picked.join(profiles, on="user_id", how="inner").select(
        "src_file", "line_no", "user_id", "gender", "age"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/fans", batch_id)

    run_to_end(fans, handle, checkpoint_dir)


def published_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The days the stream has published as past their lateness allowance."""
    schema = "event_day DATE, n_ratings BIGINT, n_raters BIGINT, n_late BIGINT"
    return read_version(spark, f"{out_dir}/published", schema)


def emitted_fans(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every fan row the stream has emitted."""
    return read_batches(spark, f"{out_dir}/fans", FANS_SCHEMA).drop("batch_id")


# --- daily counts with a lateness allowance ---------------------------------


def _day_columns() -> list:
    days = F.unix_date(utc_day()).cast("bigint")
    deadline = F.timestamp_seconds((days + F.lit(LATENESS_DAYS)) * F.lit(SECONDS_PER_DAY))
    return [
        utc_day().alias("event_day"),
        (F.col("arrived_at") <= deadline).alias("on_time"),
    ]


def daily_counts_stream(feed: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Per event day: lines counted in time, their distinct raters, and late lines.

    A line counts for its day if its first delivery arrived by the day's
    start plus four days, which holds exactly when any of its deliveries
    did.  So three de-duplicated counters per day give the result however
    deliveries are batched: distinct lines, distinct lines with an in-time
    delivery, and distinct raters among in-time deliveries; late lines are
    the difference of the first two.  A fourth counter, lines per UTC
    arrival date, is the stream's clock: after each batch the days whose
    allowance has passed by the latest arrival date are published to
    ``out_dir``/published (their late count can still grow afterwards).

    Lines whose time gives no day are kept in ``out_dir``/quarantine, once each.
    """
    rows = with_fields(feed.where(F.col("feed") == F.lit("ratings"))).withColumn(
        "first_arrival", F.col("arrived_at")
    )
    classified = rows.withColumn("accepted", reason_expr().isNull())
    parsed = parse_accepted_ratings(classified, extra=("arrived_at",))
    dated = parsed.select("*", *_day_columns())
    timed = dated.where(F.col("event_day").isNotNull())
    lines = timed.select(
        F.lit("lines").alias("metric"), "event_day", "src_file", F.col("line_no").alias("k2")
    )
    in_time = timed.where("on_time").select(
        F.lit("in_time").alias("metric"), "event_day", "src_file", F.col("line_no").alias("k2")
    )
    raters = timed.where("on_time").select(
        F.lit("raters").alias("metric"),
        "event_day",
        F.col("user_id").alias("src_file"),
        F.lit(None).cast("bigint").alias("k2"),
    )
    arrival_days = F.floor(F.unix_seconds("arrived_at") / F.lit(SECONDS_PER_DAY)).cast("int")
    arrivals = parsed.select(
        F.lit("arrivals").alias("metric"),
        F.date_from_unix_date(arrival_days).alias("event_day"),
        "src_file",
        F.col("line_no").alias("k2"),
    )
    counters = (
        lines.unionByName(in_time)
        .unionByName(raters)
        .unionByName(arrivals)
        .dropDuplicates(["metric", "event_day", "src_file", "k2"])
        .groupBy("event_day", "metric")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/counters", batch_id)
        closed = daily_counts(batch.sparkSession, out_dir, closed_only=True)
        write_batch(closed, f"{out_dir}/published", batch_id)

    run_to_end(counters, handle, checkpoint_dir, output_mode="update")

    undated = dated.where(F.col("event_day").isNull()).select(
        "src_file", "line_no", "user_id", "movie_id", "rating", "ts", F.lit("no event day").alias("reason")
    )
    run_to_end(
        undated.dropDuplicates(["src_file", "line_no"]),
        lambda batch, batch_id: write_batch(batch, f"{out_dir}/quarantine", batch_id),
        f"{checkpoint_dir.rstrip('/')}-quarantine",
    )


def daily_counts(
    spark: SparkSession, out_dir: str, as_of: str | None = None, closed_only: bool = False
) -> DataFrame:
    """Rows per event day: n_ratings, n_raters, n_late.

    With ``as_of`` (a timestamp), only days whose lateness allowance has
    passed by then are returned, as they are final for counted lines.  With
    ``closed_only``, the cut is the stream's own clock: days whose allowance
    ended before the latest arrival date seen.
    """
    counters = read_upserted(
        spark, f"{out_dir}/counters", DAY_COUNTS_SCHEMA, ["event_day", "metric"]
    )
    if closed_only:
        clock = counters.where(F.col("metric") == F.lit("arrivals")).agg(F.max("event_day")).scalar()
        counters = counters.where(F.date_add("event_day", LATENESS_DAYS) < clock)
    counters = counters.where(F.col("metric") != F.lit("arrivals"))
    per_day = counters.groupBy("event_day").agg(
        F.sum(F.when(F.col("metric") == "in_time", F.col("n"))).alias("in_time"),
        F.sum(F.when(F.col("metric") == "raters", F.col("n"))).alias("raters"),
        F.sum(F.when(F.col("metric") == "lines", F.col("n"))).alias("lines"),
    )
    days = per_day.where(F.col("lines").isNotNull()).select(
        "event_day",
        F.coalesce(F.col("in_time"), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.coalesce(F.col("raters"), F.lit(0)).cast("bigint").alias("n_raters"),
        (F.col("lines") - F.coalesce(F.col("in_time"), F.lit(0))).cast("bigint").alias("n_late"),
    )
    if as_of is not None:
        closes = F.timestamp_seconds(
            (F.unix_date("event_day") + F.lit(LATENESS_DAYS)).cast("bigint") * F.lit(SECONDS_PER_DAY)
        )
        days = days.where(closes <= F.to_timestamp(F.lit(as_of)))
    return days


# --- profile upserts ----------------------------------------------------------


def upsert_users_stream(users: DataFrame, feed: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Apply delivered profile lines to the user table after each batch.

    Each batch writes a new version of the table: the previous version with
    the batch's counted lines applied.  Rows keep their precedence (feed over
    table, then arrival time, file and line), so the last line in arrival
    order wins even across batches.  Lines that do not count are quarantined.
    """
    initial = current_profiles(users).select(
        *PROFILE_COLUMNS,
        F.lit(0).alias("from_feed"),
        F.lit(None).cast("timestamp").alias("arrived_at"),
        F.lit(None).cast("string").alias("src_file"),
        F.lit(None).cast("bigint").alias("line_no"),
    )
    # The table as it was is the version before the first batch, also if nothing is delivered.
    if not versions(users.sparkSession, f"{out_dir}/users"):
        write_batch(initial, f"{out_dir}/users", -1)
    stream = feed.where(F.col("feed") == F.lit("users"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates, rejected = profile_updates(batch)
        updates = updates.withColumn("from_feed", F.lit(1))
        merge_version(
            spark,
            f"{out_dir}/users",
            PROFILE_VERSION_SCHEMA,
            ["user_id"],
            ["from_feed", "arrived_at", "src_file", "line_no"],
            updates,
            batch_id,
        )
        write_batch(rejected, f"{out_dir}/quarantine", batch_id)

    run_to_end(stream, handle, checkpoint_dir)


def upserted_users(spark: SparkSession, out_dir: str) -> DataFrame:
    """The user table as of the last processed batch."""
    return read_version(spark, f"{out_dir}/users", PROFILE_VERSION_SCHEMA).select(*PROFILE_COLUMNS)
