"""Process the change data capture (CDC) feeds for ratings and the catalogue.

Events can be late, out of order or duplicated. These transformations depend only on event contents,
so results are the same for any arrival order or batching.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.numbers import parse_rating
from reeltally.functions.titles import null_to_empty, min_non_empty
from reeltally.operators.catalogue import listed, titles
from reeltally.operators.ordered import close_periods, join_as_of
from reeltally.operators.sieve import sparse_lookup

RATING_KEY = ["user_id", "movie_id"]
RATING_STATE_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, event_id bigint"

# Columns that order the versions of a rating or catalogue entry. Nulls sort as oldest.
RATING_VERSION_COLUMNS = ["rated_at", "event_id", "rating"]
ENTRY_VERSION_COLUMNS = ["edited_at", "edit_id"]


def validate_events(feed: DataFrame) -> DataFrame:
    """Add each event's parsed ``rating`` and its ``verdict``: 'ok', or the first failed check."""
    kind = null_to_empty("change_kind")
    validation_status = (
        F.when(~kind.isin("rate", "withdraw"), "bad_kind")
        .when(F.col("user_id").isNull() | F.col("movie_id").isNull(), "no_id")
        .when(F.col("rated_at").isNull(), "no_time")
        .when((kind == "rate") & F.col("rating").isNull(), "bad_rating")
        .otherwise("ok")
    )
    parsed = feed.withColumn("rating", parse_rating(F.col("rating_raw")))
    return parsed.withColumn("verdict", validation_status)


def rating_changes(feed: DataFrame) -> DataFrame:
    """Return the valid events in the feed. Withdrawals have a null ``rating``."""
    rating = F.when(F.col("change_kind") == "rate", F.col("rating"))
    return (
        validate_events(feed)
        .filter(F.col("verdict") == "ok")
        .select(
            "event_id", *RATING_KEY, rating.alias("rating"), "rated_at", "received_at"
        )
    )


def get_rating_upserts(feed: DataFrame) -> DataFrame:
    """Return the valid events that insert or update a rating."""
    return rating_changes(feed).filter(F.col("rating").isNotNull())


def get_invalid_events(feed: DataFrame) -> DataFrame:
    """Return the distinct raw events rejected by ``rating_changes``, with their ``verdict``."""
    return (
        validate_events(feed).filter(F.col("verdict") != "ok").drop("rating").distinct()
    )


def latest(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by ``version_cols``."""
    value_cols = [name for name in df.columns if name not in (*key_cols, *version_cols)]
    latest_records = df.groupBy(*key_cols).agg(
        F.max(F.struct(*version_cols, *value_cols)).alias("winner")
    )
    return latest_records.select(*key_cols, "winner.*").select(*df.columns)


def get_newer_records(
    incoming: DataFrame,
    existing: DataFrame,
    key_cols: list[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the latest incoming record per key, if it is new or newer than the existing one."""
    matched = existing.join(
        incoming.select(*key_cols).distinct(), key_cols, "left_semi"
    )
    combined = matched.withColumn("is_stored", F.lit(True)).unionByName(
        incoming.withColumn("is_stored", F.lit(False))
    )
    latest_records = latest(combined, key_cols, [*version_cols, "is_stored"])
    return latest_records.filter(~F.col("is_stored")).drop("is_stored")


def get_active_ratings(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all existing and new ratings, except those withdrawn at or after their timestamp."""
    columns = [*RATING_KEY, "rating", "rated_at"]
    all_ratings = ratings.select(*columns).unionByName(
        changes.dropna(subset="rating").select(*columns)
    )
    withdrawals = (
        changes.filter(F.col("rating").isNull())
        .groupBy(*RATING_KEY)
        .agg(F.max("rated_at").alias("withdrawn_at"))
    )
    is_active = F.col("withdrawn_at").isNull() | (
        F.col("rated_at") > F.col("withdrawn_at")
    )
    return (
        sparse_lookup(all_ratings, withdrawals, RATING_KEY)
        .filter(is_active)
        .select(*columns)
    )


def catalogue_entries(movies: DataFrame) -> DataFrame:
    """Return one entry per listed movie in the ``entry_changes`` schema, older than any edit."""
    return (
        listed(movies)
        .groupBy("movie_id")
        .agg(
            min_non_empty("title").alias("title"),
            min_non_empty("genres").alias("genres"),
        )
        .withColumns(
            {
                "edit_id": F.lit(None).cast("long"),
                "edited_at": F.lit(None).cast("timestamp"),
                "is_removed": F.lit(False),
            }
        )
    )


def entry_changes(edits: DataFrame) -> DataFrame:
    """Return the valid catalogue edits. Deletes have an empty title and no genres."""
    is_put = F.col("change_kind") == "put"
    return edits.filter(_edit_verdict() == "ok").select(
        "movie_id",
        null_to_empty(F.when(is_put, F.col("title"))).alias("title"),
        null_to_empty(F.when(is_put, F.col("genres"))).alias("genres"),
        "edit_id",
        "edited_at",
        (~is_put).alias("is_removed"),
    )


def get_invalid_edits(edits: DataFrame) -> DataFrame:
    """Return the distinct raw edits rejected by ``entry_changes``, with their ``verdict``."""
    return (
        edits.withColumn("verdict", _edit_verdict())
        .filter(F.col("verdict") != "ok")
        .distinct()
    )


def title_history(movies: DataFrame, edits: DataFrame) -> DataFrame:
    """Build each movie's SCD Type 2 title history, with intervals ``[valid_from, valid_to)``.

    A null bound is unbounded. The original catalogue title has no ``edit_id``; after a delete the
    title is ''. Among edits with the same timestamp, only the highest ``edit_id`` is kept.
    """
    title_edits = latest(
        entry_changes(edits), ["movie_id", "edited_at"], ["edit_id"]
    ).select("movie_id", "title", "edit_id", F.col("edited_at").alias("valid_from"))
    return close_periods(
        title_edits.unionByName(titles(movies), allowMissingColumns=True), ["movie_id"]
    )


def titles_as_of(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Add the point-in-time title to each distinct event that has an id, movie and timestamp."""
    events = feed.select("event_id", "movie_id", "rated_at").dropna().distinct()
    periods = history.select("movie_id", "valid_from", "title", "edit_id")
    enriched = join_as_of(
        events, periods, on="movie_id", at="rated_at", row_id="event_id"
    )
    return enriched.withColumn("title", null_to_empty("title"))


def _edit_verdict() -> Column:
    return (
        F.when(~null_to_empty("change_kind").isin("put", "delete"), "bad_kind")
        .when(F.col("movie_id").isNull(), "no_id")
        .otherwise("ok")
    )
