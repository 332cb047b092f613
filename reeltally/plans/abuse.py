"""Detect rating abuse that distorts the favourite counts."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import bursts, rings, twins
from reeltally.operators.catalogue import with_titles
from reeltally.operators.changes import rating_changes, get_active_ratings
from reeltally.operators.joins import lookup_join
from reeltally.plans._inputs import read_movies, read_valid_ratings, read_with_rentals
from reeltally.sources.tables import output_folder, read_table, replace_table


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spikes in the number of users rating a movie.

    Returns one row per movie and UTC day where ``n_raters`` is at least 20 and at least five times
    the daily average of the previous 28 days, whose total is ``n_before``. An extreme
    ``mean_rating`` and many ``n_single_use`` accounts suggest brigading.
    """
    return bursts.detect_rating_bursts(read_valid_ratings(spark, data_dir))


def repeat_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely bots that repeatedly resubmit a rating.

    Returns one row per user and movie with five or more distinct submission times within 24 hours.
    ``peak_24h`` is the highest count in any 24-hour window, first reached at ``peak_at``.
    """
    return bursts.repeat_raters(read_valid_ratings(spark, data_dir))


def approx_twin_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of likely duplicate accounts.

    Both accounts must have rated at least ten movies, with a ``jaccard`` similarity of at least
    0.8. The metrics are exact, but pairs near the threshold have a small chance of being missed.
    """
    return twins.find_similar_accounts(read_valid_ratings(spark, data_dir))


def detect_vote_rings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect coordinated voting rings and measure their impact on the title counts.

    Uses the stored ratings with the change feed applied. Returns one row per ring, with its main
    target title and that title's user count with and without all flagged rings. Writes the
    accounts to ``members`` and the recomputed counts for all titles to ``title_counts``.
    """
    output_path = output_folder(spark, data_dir, output_dir, "rings")
    movies = read_movies(spark, data_dir)
    feed = read_table(spark, data_dir, "rating_feed")
    return _report_rings(read_valid_ratings(spark, data_dir), feed, movies, output_path)


def detect_rental_rings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect voting rings across the service and its rental shop, which share user accounts.

    Produces the same outputs as ``detect_vote_rings``, using ratings and titles from both sources.
    """
    output_path = output_folder(spark, data_dir, output_dir, "rings")
    movies, ratings = read_with_rentals(spark, data_dir)
    return _report_rings(
        ratings, read_table(spark, data_dir, "rating_feed"), movies, output_path
    )


def _report_rings(
    stored_ratings: DataFrame, feed: DataFrame, movies: DataFrame, output_path: str
) -> DataFrame:
    ratings = get_active_ratings(stored_ratings, rating_changes(feed))
    scores, members = rings.find_rings(ratings)
    members = replace_table(members, f"{output_path}/members")
    title_counts = rings.recount_without_flagged(members, ratings, movies)
    title_counts = replace_table(title_counts, f"{output_path}/title_counts")
    targets = lookup_join(with_titles(scores, movies), title_counts, "title")
    return targets.fillna(0, ["n_users", "n_clean_users"])
