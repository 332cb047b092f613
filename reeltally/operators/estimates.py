"""Approximate aggregations with bounded error, using sketches and sampling."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.dates import utc_year
from reeltally.operators.catalogue import explode_genres, with_titles
from reeltally.operators.favourites import count_fans, count_titles, favourites
from reeltally.operators.joins import union_labelled
from reeltally.operators.ratings import count_by, dated_ratings

PERCENTILES = (25, 50, 75, 90, 95, 99)

# 2^15 registers give a distinct count with a standard error of 0.6% in 32 KB.
_HLL_BITS = 15

# Approximate percentiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000


def frequent_favourites(
    ratings: DataFrame, movies: DataFrame, error: float = 0.001
) -> DataFrame:
    """Estimate the counts of frequent favourite titles with a fixed-size frequent-items sketch.

    As fractions of the users with a favourite: every title with ``2 * error`` or more is reported,
    none below ``error`` is, and no estimate is off by more than ``error``.
    """
    # A sketch that tracks n items has an error under 3.5 / n, which must stay below `error` / 2.
    n_reported = math.ceil(1 / error)
    n_tracked = math.ceil(8 / error)
    sketch = F.call_function(
        "approx_top_k", F.col("title"), F.lit(n_reported), F.lit(n_tracked)
    )
    return (
        with_titles(favourites(ratings), movies)
        .agg(sketch.alias("frequent"), F.count("*").alias("n_users"))
        .select("n_users", F.inline("frequent").alias("title", "est_users"))
        .filter(F.col("est_users") >= F.col("n_users") * (1.5 * error))
        .drop("n_users")
    )


def audience_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count and a HyperLogLog sketch of the users per genre and UTC year."""
    yearly = dated_ratings(ratings).select(
        "user_id", "movie_id", utc_year("rated_at").alias("year")
    )
    return (
        explode_genres(yearly, movies)
        .groupBy("genre", "year")
        .agg(
            F.count("*").alias("n_ratings"),
            F.hll_sketch_agg("user_id", _HLL_BITS).alias("users"),
        )
    )


def audiences(sketches: DataFrame, period: Column) -> DataFrame:
    """Merge yearly sketches into rating counts and estimated users per genre and ``period``.

    The period is any expression of ``year``, such as its decade or a constant for all years.
    """
    return (
        sketches.withColumn("period", period)
        .groupBy("genre", "period")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("est_users"),
        )
    )


def activity_percentiles(ratings: DataFrame) -> DataFrame:
    """Estimate percentiles of movies per user, raters per movie and fans per movie."""
    user_movie_pairs = ratings.select("user_id", "movie_id").distinct()
    metrics = {
        "movies_per_user": count_by(user_movie_pairs, "user_id", "value"),
        "raters_per_movie": count_by(user_movie_pairs, "movie_id", "value"),
        "fans_per_movie": count_fans(ratings).withColumnRenamed("n_fans", "value"),
    }
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in PERCENTILES], _RANK_ACCURACY
    )
    percentile_map = F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    return (
        union_labelled(
            {name: counts.select("value") for name, counts in metrics.items()}, "metric"
        )
        .groupBy("metric")
        .agg(F.count("*").alias("n_values"), estimates.alias("estimates"))
        .select(
            "metric", "n_values", F.explode(percentile_map).alias("pct", "est_value")
        )
        .select("metric", "pct", "n_values", "est_value")
    )


def sampled_title_counts(
    ratings: DataFrame, movies: DataFrame, n_buckets: int = 10, seed: int = 0
) -> DataFrame:
    """Count the favourites of a ``1 / n_buckets`` sample of users, and scale the counts up.

    Users are sampled by a hash of seed and id during the ratings scan, so a sampled user keeps
    all their ratings and the other users' ratings are never shuffled.
    """
    is_sampled = F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.lit(n_buckets)) == 0
    counts = count_titles(favourites(ratings.filter(is_sampled)), movies).toDF(
        "title", "n_sampled"
    )
    return counts.withColumn("est_users", F.col("n_sampled") * n_buckets)
