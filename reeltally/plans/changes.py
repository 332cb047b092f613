"""Incrementally update stored tables from the change logs.

Each job builds its tables on the first run in an output directory and merges into them on later
runs. Withdrawals and deletes are kept as tombstones, so that an older, late-arriving event cannot
undo them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators import changes
from reeltally.operators.catalogue import with_titles
from reeltally.operators.changes import (
    ENTRY_VERSION_COLUMNS,
    RATING_KEY,
    RATING_VERSION_COLUMNS,
    RATING_STATE_SCHEMA,
)
from reeltally.operators.favourites import favourites, sum_by_title
from reeltally.operators.joins import lookup_join
from reeltally.operators.ratings import count_by
from reeltally.plans._inputs import read_movies, read_valid_ratings
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import (
    append_new,
    output_folder,
    read_table,
    replace_table,
)
from reeltally.sources.versioned import VersionedTable

ENTRY_STATE_SCHEMA = (
    "movie_id bigint, title string, genres string, edit_id bigint, edited_at timestamp, "
    "is_removed boolean"
)
FAVOURITE_SCHEMA = "user_id bigint, movie_id bigint, rating double, title string"
TITLE_COUNT_SCHEMA = "title string, n_users bigint"


class CurrentRatings:
    """The latest rating per user and movie, with a quarantine for invalid events."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(
            spark, f"{folder}/current_ratings", RATING_KEY, RATING_STATE_SCHEMA
        )
        self.quarantine_dir = f"{folder}/quarantined_events"

    def build(self, ratings: DataFrame) -> None:
        """Rebuild the table from valid stored ratings."""
        snapshot = ratings.withColumn("event_id", F.lit(None).cast("long"))
        self.table.replace(changes.latest(snapshot, RATING_KEY, RATING_VERSION_COLUMNS))

    def merge(self, feed: DataFrame) -> None:
        """Apply feed events, upserting only the ratings that changed."""
        append_new(changes.get_invalid_events(feed), self.quarantine_dir, "event_id")
        updates = changes.rating_changes(feed).drop("received_at")
        existing = self.table.read()
        self.table.upsert(
            changes.get_newer_records(
                updates, existing, RATING_KEY, RATING_VERSION_COLUMNS
            )
        )

    def read(self) -> DataFrame:
        """Read the active ratings, each with its source event ID, if any."""
        return self.table.read().filter(F.col("rating").isNotNull())


class CurrentCatalogue:
    """The latest catalogue entry per movie, with a quarantine for invalid edits."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(
            spark, f"{folder}/current_catalogue", ["movie_id"], ENTRY_STATE_SCHEMA
        )
        self.quarantine_dir = f"{folder}/quarantined_edits"

    def build(self, movies: DataFrame) -> None:
        """Rebuild the table from the stored catalogue."""
        self.table.replace(changes.catalogue_entries(movies))

    def merge(self, edits: DataFrame) -> None:
        """Apply edits, upserting only the entries that changed."""
        append_new(changes.get_invalid_edits(edits), self.quarantine_dir, "edit_id")
        updates = changes.entry_changes(edits)
        existing = self.table.read()
        self.table.upsert(
            changes.get_newer_records(
                updates, existing, ["movie_id"], ENTRY_VERSION_COLUMNS
            )
        )

    def read(self) -> DataFrame:
        """Read the active catalogue entries, each with its latest edit ID, if any."""
        return (
            self.table.read()
            .filter(~F.col("is_removed"))
            .drop("edited_at", "is_removed")
        )


class StoredFavourites:
    """Tables of per-user favourites, per-title counts and the feed events applied to them.

    The three tables share a version number. The counts are written last and determine the next
    version, so an interrupted refresh is fully overwritten by the next one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.events = VersionedTable(
            spark, f"{folder}/applied_events", ["event_id"], RATING_STATE_SCHEMA
        )
        self.favourites = VersionedTable(
            spark, f"{folder}/favourites", ["user_id"], FAVOURITE_SCHEMA
        )
        self.title_counts = VersionedTable(
            spark, f"{folder}/title_counts", ["title"], TITLE_COUNT_SCHEMA
        )

    def build(self, ratings: DataFrame, movies: DataFrame) -> None:
        """Write the initial version from valid stored ratings only."""
        self.favourites.replace(with_titles(favourites(ratings), movies), version=0)
        self.title_counts.replace(
            count_by(self.favourites.read(), "title", "n_users"), version=0
        )

    def refresh(
        self, feed: DataFrame, ratings: DataFrame, movies: DataFrame
    ) -> DataFrame:
        """Recompute favourites only for users with new events and return the changed counts."""
        version = self.title_counts.next_version()
        incoming_events = changes.rating_changes(feed).drop("received_at").distinct()
        applied_events = self.events.read(before=version)
        new_events = materialize(
            incoming_events.join(applied_events, "event_id", "left_anti")
        )
        self.events.upsert(new_events, version=version)
        affected_users = new_events.select("user_id").distinct()

        def filter_to_affected_users(df: DataFrame) -> DataFrame:
            return lookup_join(df, affected_users, "user_id", "left_semi")

        user_events = filter_to_affected_users(self.events.read())
        active_ratings = changes.get_active_ratings(
            filter_to_affected_users(ratings), user_events
        )
        new_favourites = materialize(with_titles(favourites(active_ratings), movies))
        old_favourites = filter_to_affected_users(self.favourites.read(before=version))
        self.favourites.upsert(new_favourites, removed=old_favourites, version=version)

        old_counts = self.title_counts.read(before=version)
        increments = new_favourites.select("title", F.lit(1))
        decrements = old_favourites.select("title", F.lit(-1))
        new_counts = sum_by_title(
            old_counts.union(increments).union(decrements)
        ).filter(F.col("n_users") > 0)
        self.title_counts.replace(new_counts, version)
        return (
            old_counts.toDF("title", "n_before")
            .join(self.title_counts.read().toDF("title", "n_after"), "title", "full")
            .fillna(0)
            .filter(F.col("n_before") != F.col("n_after"))
        )


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the rating feed into the current ratings table.

    Keeps the latest record per user and movie by ``rated_at``, breaking ties by the larger
    ``event_id`` (null for stored ratings) and then the higher rating. No row is returned if the
    latest record is a withdrawal.
    """
    store = CurrentRatings(spark, output_folder(spark, data_dir, output_dir, "ratings"))
    if not store.table.exists():
        store.build(read_valid_ratings(spark, data_dir))
    store.merge(read_table(spark, data_dir, "rating_feed"))
    return store.read()


def merge_catalogue_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge catalogue edits into the current catalogue table.

    The latest edit per movie takes precedence. A put replaces both ``title`` and ``genres`` and
    sets ``edit_id``; a delete removes the movie from the result.
    """
    store = CurrentCatalogue(
        spark, output_folder(spark, data_dir, output_dir, "catalogue")
    )
    if not store.table.exists():
        store.build(read_movies(spark, data_dir))
    store.merge(read_table(spark, data_dir, "movie_edits"))
    return store.read()


def refresh_favourite_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored favourites and title counts from the feed.

    Favourites are selected from both new and historical ratings. A withdrawal cancels ratings up
    to its timestamp. Returns ``n_before`` and ``n_after`` for titles whose count this run changed.
    """
    ratings = read_valid_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    store = StoredFavourites(
        spark, output_folder(spark, data_dir, output_dir, "favourites")
    )
    if not store.title_counts.exists():
        store.build(ratings, movies)
    return store.refresh(read_table(spark, data_dir, "rating_feed"), ratings, movies)


def feed_titles_as_of(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the movie title for each feed event with a point-in-time join.

    Writes ``title_history`` and returns one row per event that has a movie ID and a timestamp,
    with the ``title`` in effect at that time and the ``edit_id`` that set it, if any.
    """
    edits = read_table(spark, data_dir, "movie_edits")
    history = replace_table(
        changes.title_history(read_movies(spark, data_dir), edits),
        f"{output_folder(spark, data_dir, output_dir, 'titles')}/title_history",
    )
    return changes.titles_as_of(read_table(spark, data_dir, "rating_feed"), history)
