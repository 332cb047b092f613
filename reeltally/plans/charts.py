"""Compute rankings, breakdowns and voting results from the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import charts, elections
from reeltally.plans._inputs import read_movies, read_valid_ratings


def favourites_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the favourites within each genre.

    Returns the top ten movies per genre by ``n_fans``, with each movie's ``share`` of the genre's
    fans. A movie with multiple genres counts in full in each.
    """
    return charts.genre_chart(
        read_valid_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def favourite_genre_decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the favourites by genre and decade of release.

    Returns ``n_users`` and ``n_movies`` per cell. A null genre or decade marks a subtotal, which
    counts each user once. A missing genre is '', and the decade is 'unknown' if the title has no
    year.
    """
    ratings = read_valid_ratings(spark, data_dir)
    return charts.genre_decade_totals(ratings, read_movies(spark, data_dir))


def favourite_yearly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's favourites using only that year's ratings.

    Returns the top 20 movies per ``chart_year`` by ``n_fans``. ``previous_place`` is the movie's
    rank in the previous year, even if outside the top 20, or null if it had no fans that year.
    """
    return charts.yearly_chart(
        read_valid_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def favourite_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rater-to-fan conversion rate for each movie with at least one fan.

    ``share`` is ``n_fans / n_raters``. Rank by ``share_floor``, the lower bound of its 95%
    confidence interval, to find cult movies without favouring small samples.
    """
    return charts.compute_fan_conversion(
        read_valid_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def weighted_top_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 movies by Bayesian average rating.

    Each user has one vote per movie: their latest rating from 0.5 to 5. ``score`` includes a prior
    of 25 average votes, so that a few high ratings cannot put a movie at the top.
    """
    return charts.weighted_chart(
        read_valid_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def favourite_genre_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent genre among each user's liked movies.

    ``share`` is the fraction of their ``n_liked`` movies in that genre, and ``n_genres`` counts the
    distinct genres of those movies. Movies without a genre are ignored.
    """
    ratings = read_valid_ratings(spark, data_dir)
    return charts.favourite_genres(ratings, read_movies(spark, data_dir))


def favourite_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top 20 favourites pairwise.

    Returns one row per pair, ``movie_a`` < ``movie_b``, counting the users who rated the first
    higher, the second higher or both equally. Popularity alone gives no advantage.
    """
    return elections.head_to_head(read_valid_ratings(spark, data_dir))


def favourite_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an instant-runoff vote among the top ten favourites.

    In each ``round_no``, every user votes for their highest-rated remaining movie. The movie with
    the fewest ``n_votes`` is ``eliminated`` (the larger ID in a tie), until one remains.
    """
    return elections.instant_runoff(read_valid_ratings(spark, data_dir))


def covering_lineup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten movies to maximise user coverage.

    Each ``place`` goes to the movie liked by the most users not yet covered (``n_new_users``);
    ``n_covered`` is the running total. Selection stops early if no movie adds coverage.
    """
    ratings = read_valid_ratings(spark, data_dir)
    return elections.select_max_coverage_movies(ratings, read_movies(spark, data_dir))
