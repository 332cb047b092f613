"""Compute per-user favourites and per-title counts from the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import favourites, history, report, ties
from reeltally.operators.catalogue import with_titles
from reeltally.plans._inputs import (
    read_identified_ratings,
    read_movies,
    read_valid_ratings,
)
from reeltally.sources.tables import output_folder, replace_table


def favourite_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the favourites report from the stored tables without writing a file.

    Returns one row per ``n_users`` value in ascending order. ``titles`` is the sorted,
    space-separated list of titles favoured by exactly that many users.
    """
    return report.build_report(favourite_counts(spark, data_dir))


def favourite_histogram_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the favourites report, treating zero and negative ratings as eligible."""
    return report.build_report(favourite_counts(spark, data_dir, positive_only=False))


def favourite_counts(
    spark: SparkSession, data_dir: str, positive_only: bool = True
) -> DataFrame:
    """Count the users per favourite title.

    Returns one row per distinct title. Users with no favourite or an untitled favourite are counted
    under '', so ``n_users`` sums to the total number of users.
    """
    user_favourites = favourites.pick_favourites(
        read_identified_ratings(spark, data_dir), positive_only
    )
    return favourites.count_titles(user_favourites, read_movies(spark, data_dir))


def titles_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles by count into bounded lists, for catalogues too large for one row per count."""
    return report.title_lists(favourite_counts(spark, data_dir))


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title counts in report order: numerically by count, then by title."""
    return (
        favourite_counts(spark, data_dir)
        .select("n_users", "title")
        .orderBy("n_users", "title")
    )


def most_favoured_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the title favoured by the most users.

    Returns ``title`` and ``n_users``, with multiple rows if there is a tie. The empty title is
    excluded.
    """
    return favourites.top_titles(favourite_counts(spark, data_dir))


def favourite_per_user(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    positive_only: bool = True,
) -> DataFrame:
    """Select each user's favourite deterministically and write the result.

    Returns one row per user with ``movie_id``, ``title`` and ``rating``. By default, users with no
    positive rating get nulls and an empty title.
    """
    user_favourites = favourites.pick_favourites(
        read_identified_ratings(spark, data_dir), positive_only
    )
    favourites_with_titles = with_titles(user_favourites, read_movies(spark, data_dir))
    return replace_table(
        favourites_with_titles.select("user_id", "movie_id", "title", "rating"),
        output_folder(spark, data_dir, output_dir, "favourites"),
    )


def favourite_per_user_any(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's favourite, treating valid zero and negative ratings as eligible."""
    return favourite_per_user(spark, data_dir, output_dir, positive_only=False)


def favourite_rule_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users whose result depends on the minimum rating threshold.

    ``outcome`` is the user's result without the threshold: 'retitled', with the movie that would
    become their favourite, or 'dropped'.
    """
    ratings = read_identified_ratings(spark, data_dir)
    return favourites.rating_floor_diff(ratings, read_movies(spark, data_dir))


def favourite_tie_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive each title's count is to tie-breaking.

    Returns the title's user count if it loses every tie (``n_least``), if it wins every tie
    (``n_most``), under the default rule (``n_chosen``), and on average under random tie-breaking
    (``n_expected``).
    """
    return ties.tie_bounds(
        read_valid_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def favourite_random_pick(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Select each user's favourite, breaking ties randomly instead of by smallest ID.

    Returns one row per user with a positive rating: the selected ``movie_id``, its ``rating`` and
    ``n_tied``, the number of tied movies. The result is deterministic for a given seed.
    """
    return ties.pick_at_random(read_valid_ratings(spark, data_dir), seed)


def user_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's top five movies.

    Returns up to five rows per user. ``place`` is the 1-based rank by the user's highest rating for
    each movie, with ties broken by ID. Only positive ratings are considered.
    """
    return favourites.top_movies(
        read_valid_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def favourite_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of favourites for point-in-time queries.

    Returns one row per user and interval from ``valid_from`` to ``valid_to`` (null if current),
    with its ``movie_id`` and ``previous_movie_id``. Ratings without a timestamp are ignored.
    """
    return history.favourite_periods(read_valid_ratings(spark, data_dir))


def favourite_monthly_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fans gained, fans lost and total fans per movie and month."""
    return history.monthly_fans(
        read_valid_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def favourite_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three movies that most often replace each movie as a user's favourite."""
    return history.top_successors(read_valid_ratings(spark, data_dir))
