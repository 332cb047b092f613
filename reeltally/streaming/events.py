"""Streaming jobs that append individual events or matched event pairs to tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.dates import to_micros, time_bucket
from reeltally.operators.catalogue import with_titles
from reeltally.operators.changes import RATING_KEY, validate_events
from reeltally.sources.bucketed import BucketedTable
from reeltally.sources.scratch import materialized, workspace
from reeltally.sources.tables import (
    append_batch,
    output_folder,
    read_batches,
    read_table,
    stream_table,
)
from reeltally.streaming.job import StreamJob, deduplicate_events

VALIDATED_EVENT_SCHEMA = (
    "event_id bigint, user_id bigint, movie_id bigint, change_kind string, rating double, "
    "title string, verdict string"
)
MATCH_SCHEMA = (
    "rate_event_id bigint, withdraw_event_id bigint, user_id bigint, movie_id bigint, "
    "rated_at timestamp, withdrawn_at timestamp"
)
TIMED_EVENT_SCHEMA = "event_id bigint, user_id bigint, movie_id bigint, rated_at timestamp, change_kind string"

QUICK_WITHDRAWAL_WINDOW = timedelta(hours=1)


class FeedIntake(StreamJob):
    """Routes deduplicated events, as sent and with titles, to ``accepted`` or ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame):
        super().__init__(spark, folder)
        self.movies = movies

    def transform(self, stream: DataFrame) -> DataFrame:
        return validate_events(deduplicate_events(stream))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with materialized(self.spark, batch) as events:
            enriched_events = with_titles(events, self.movies)
            is_valid = F.col("verdict") == "ok"
            append_batch(
                enriched_events.filter(is_valid), f"{self.folder}/accepted", batch_id
            )
            append_batch(
                enriched_events.filter(~is_valid), f"{self.folder}/quarantine", batch_id
            )

    def result(self) -> DataFrame:
        accepted = read_batches(
            self.spark, f"{self.folder}/accepted", VALIDATED_EVENT_SCHEMA
        )
        quarantined = read_batches(
            self.spark, f"{self.folder}/quarantine", VALIDATED_EVENT_SCHEMA
        )
        return accepted.union(quarantined)


class QuickWithdrawals(StreamJob):
    """Appends to ``matches`` every pair of a rating and a withdrawal up to an hour after it.

    Deduplicated events are stored in ``events``. Each batch joins its new events with each other
    and with existing events for the same user and movie. Spark can split hot keys in these joins.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key = ["event_id", *RATING_KEY]
        self.events = BucketedTable(
            spark, f"{folder}/events", key, TIMED_EVENT_SCHEMA, RATING_KEY
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events = stream.filter(F.col("change_kind").isin("rate", "withdraw"))
        return events.select(
            "event_id", *RATING_KEY, "rated_at", "change_kind"
        ).dropna()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with workspace(self.spark) as materialize:
            incoming = materialize(batch.distinct())
            existing = materialize(self.events.matching(incoming, before=batch_id))
            new = materialize(incoming.join(existing, "event_id", "left_anti"))
            matches = _match_withdrawals(new, existing.unionByName(new)).union(
                _match_withdrawals(existing, new)
            )
            append_batch(matches, f"{self.folder}/matches", batch_id)
            self.events.upsert(new, batch_id)

    def result(self) -> DataFrame:
        return read_batches(self.spark, f"{self.folder}/matches", MATCH_SCHEMA)


def stream_feed_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate feed events and store valid and invalid events separately.

    Returns both sets, with the parsed ``rating``, the ``title`` and a ``verdict``: 'ok',
    'bad_kind', 'no_id', 'no_time' or 'bad_rating'.
    """
    folder = output_folder(spark, data_dir, output_dir, "intake")
    job = FeedIntake(spark, folder, read_table(spark, data_dir, "movies"))
    return job.run(stream_table(spark, data_dir, "rating_feed"), every)


def stream_quick_withdrawals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect ratings withdrawn within an hour, which may indicate user error or probing.

    Returns one row per rating and withdrawal pair for the same user and movie, with both event ids
    and timestamps. The events may arrive in either order.
    """
    job = QuickWithdrawals(
        spark, output_folder(spark, data_dir, output_dir, "withdrawals")
    )
    return job.run(stream_table(spark, data_dir, "rating_feed"), every)


def _match_withdrawals(left_events: DataFrame, right_events: DataFrame) -> DataFrame:
    """Join ratings in ``left_events`` to their quick withdrawals in ``right_events``.

    The join key includes an hourly bucket, so a withdrawal is compared only with ratings from the
    same or previous hour, rather than the full history for that user and movie.
    """
    ratings = _select_events_by_kind(left_events, "rate", "rated_at").withColumn(
        "hour", time_bucket("rated_at", QUICK_WITHDRAWAL_WINDOW)
    )
    withdrawal_hour = time_bucket("withdrawn_at", QUICK_WITHDRAWAL_WINDOW)
    candidate_hours = F.explode(F.array(withdrawal_hour - 1, withdrawal_hour))
    withdrawals = _select_events_by_kind(
        right_events, "withdraw", "withdrawn_at"
    ).withColumn("hour", candidate_hours)
    delay = F.unix_micros("withdrawn_at") - F.unix_micros("rated_at")
    candidate_pairs = ratings.join(withdrawals, [*RATING_KEY, "hour"])
    return candidate_pairs.filter(
        delay.between(0, to_micros(QUICK_WITHDRAWAL_WINDOW))
    ).drop("hour")


def _select_events_by_kind(
    events: DataFrame, kind: str, timestamp_alias: str
) -> DataFrame:
    filtered = events.filter(F.col("change_kind") == kind).select(
        "event_id", *RATING_KEY, "rated_at"
    )
    return filtered.toDF(f"{kind}_event_id", *RATING_KEY, timestamp_alias)
