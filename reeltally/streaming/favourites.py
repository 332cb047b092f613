"""Streaming jobs that track each user's favourite movie, overall and per session."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.functions.dates import to_micros, time_bucket
from reeltally.operators import changes
from reeltally.operators.changes import (
    RATING_KEY,
    RATING_VERSION_COLUMNS,
    RATING_STATE_SCHEMA,
)
from reeltally.operators.favourites import preference_sort_key
from reeltally.sources.bucketed import BucketedTable
from reeltally.sources.scratch import workspace
from reeltally.sources.tables import output_folder, stream_table
from reeltally.streaming.job import StreamJob, deduplicate_events

FAVOURITE_SCHEMA = "user_id bigint, movie_id bigint, rating double, n_standing bigint"
SESSION_SCHEMA = (
    "user_id bigint, started_at timestamp, ended_at timestamp, n_ratings bigint, "
    "movie_id bigint, rating double"
)
SESSION_KEY = ["user_id", "started_at"]
SESSION_GAP = timedelta(minutes=30)

_USER_KEY = ["user_id"]


class CurrentFavourites(StreamJob):
    """Maintains one row per user in ``favourites``, based on the latest event per user and movie.

    ``ratings`` stores those events, including withdrawals, so a favourite can fall back to the
    next-best movie. It has one row per user and movie, so even the most active user's ratings are
    never collected in one place. Each batch recomputes favourites only for the users it contains.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ratings = BucketedTable(
            spark, f"{folder}/ratings", RATING_KEY, RATING_STATE_SCHEMA, _USER_KEY
        )
        self.favourites = BucketedTable(
            spark, f"{folder}/favourites", _USER_KEY, FAVOURITE_SCHEMA, _USER_KEY
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return changes.rating_changes(stream).drop("received_at")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with workspace(self.spark) as materialize:
            incoming = materialize(
                changes.latest(batch, RATING_KEY, RATING_VERSION_COLUMNS)
            )
            existing = materialize(self.ratings.matching(incoming, before=batch_id))
            updates = changes.get_newer_records(
                incoming, existing, RATING_KEY, RATING_VERSION_COLUMNS
            )
            self.ratings.upsert(updates, batch_id)
            favourites = (
                changes.latest(
                    existing.unionByName(incoming), RATING_KEY, RATING_VERSION_COLUMNS
                )
                .groupBy("user_id")
                .agg(*_best_positive_rating(), F.count("rating").alias("n_standing"))
            )
            self.favourites.upsert(favourites, batch_id)

    def result(self) -> DataFrame:
        return self.favourites.read()


class SessionFavourites(StreamJob):
    """Maintains each user's ``sessions``, split at gaps over 30 minutes, with their top ratings.

    Spark's built-in session windows require a watermark, which would drop late events. Instead,
    each new event becomes a single-event session that is merged with the user's existing sessions,
    and may bridge two of them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sessions = BucketedTable(
            spark, f"{folder}/sessions", SESSION_KEY, SESSION_SCHEMA, _USER_KEY
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_events(changes.get_rating_upserts(stream)).select(
            "user_id",
            F.col("rated_at").alias("started_at"),
            F.col("rated_at").alias("ended_at"),
            F.lit(1).alias("n_ratings"),
            "movie_id",
            "rating",
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # A user's events in one 30-minute bucket share a session, so combine them before shuffling.
        pre_aggregated = _aggregate_sessions(
            batch, time_bucket("started_at", SESSION_GAP)
        )
        with workspace(self.spark) as materialize:
            partial_sessions = materialize(pre_aggregated)
            existing = materialize(
                self.sessions.matching(partial_sessions, before=batch_id)
            )
            merged = materialize(
                _merge_adjacent_sessions(existing.unionByName(partial_sessions))
            )
            self.sessions.upsert(
                merged.subtract(existing), batch_id, existing.subtract(merged)
            )

    def result(self) -> DataFrame:
        return self.sessions.read()


def stream_current_favourites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each user's favourite movie as ratings are added, updated and withdrawn.

    Uses only the latest event per user and movie. Returns one row per user: the active rating count
    ``n_standing``, and the ``movie_id`` and ``rating`` of the top positive rating (null if none).
    """
    job = CurrentFavourites(
        spark, output_folder(spark, data_dir, output_dir, "live-favourites")
    )
    return job.run(stream_table(spark, data_dir, "rating_feed"), every)


def stream_session_favourites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each user's rating stream, splitting at inactivity gaps of over 30 minutes.

    Returns one row per session: ``started_at``, ``ended_at``, ``n_ratings``, and the ``movie_id``
    and ``rating`` of the top positive rating (null if none).
    """
    job = SessionFavourites(
        spark, output_folder(spark, data_dir, output_dir, "sessions")
    )
    return job.run(stream_table(spark, data_dir, "rating_feed"), every)


def _merge_adjacent_sessions(sessions: DataFrame) -> DataFrame:
    """Merge a user's sessions that overlap or are at most ``SESSION_GAP`` apart.

    A user has at most two rows per half hour here, so the time span bounds each window partition.
    """
    user_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.unix_micros("started_at") - F.unix_micros(
        max_previous_end
    ) > to_micros(SESSION_GAP)
    flagged_sessions = sessions.withColumn("after_gap", is_new_session)
    return _aggregate_sessions(
        flagged_sessions, F.count_if("after_gap").over(user_window)
    )


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        sessions.withColumn("group", group_key)
        .groupBy("user_id", "group")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_ratings").alias("n_ratings"),
            *_best_positive_rating(),
        )
        .drop("group")
    )


def _best_positive_rating() -> list[Column]:
    best = F.min(F.when(F.col("rating") > 0, preference_sort_key()))
    return [best["movie_id"].alias("movie_id"), (-best["negated"]).alias("rating")]
