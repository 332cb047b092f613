"""Approximate aggregations with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators import estimates
from reeltally.plans._inputs import read_movies, read_valid_ratings
from reeltally.sources.tables import output_folder, replace_table


def approx_top_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for the most frequent favourite titles using a fixed-size sketch.

    Returns ``est_users`` for every title with at least 0.2% of all fans and for none below 0.1%.
    The absolute error is at most 0.1% of the total fan count.
    """
    ratings = read_valid_ratings(spark, data_dir)
    return estimates.frequent_favourites(ratings, read_movies(spark, data_dir))


def approx_genre_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct users rating each genre, per year and overall.

    Writes ``audience_sketches``, which ``operators.estimates.audiences`` can merge over any other
    range of years without rescanning the ratings.
    """
    ratings = read_valid_ratings(spark, data_dir)
    sketches = replace_table(
        estimates.audience_sketches(ratings, read_movies(spark, data_dir)),
        f"{output_folder(spark, data_dir, output_dir, 'audiences')}/audience_sketches",
    )
    period = F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
    return estimates.audiences(sketches, period)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the rating and fan counts across users and movies.

    Returns one row per ``metric`` and ``pct`` (25, 50, 75, 90, 95 and 99), with the exact
    ``n_values`` and an ``est_value`` whose rank error is at most 0.01%.
    """
    return estimates.activity_percentiles(read_valid_ratings(spark, data_dir))


def sampled_favourite_counts(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Quickly estimate the title counts from a 10% sample of users.

    ``est_users`` is ten times ``n_sampled``. The sample is deterministic for a given seed.
    """
    ratings = read_valid_ratings(spark, data_dir)
    return estimates.sampled_title_counts(
        ratings, read_movies(spark, data_dir), seed=seed
    )
