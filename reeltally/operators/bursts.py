"""Detect spikes in rating activity for a movie or from a single user."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.dates import to_micros, utc_date
from reeltally.operators.joins import lookup_join
from reeltally.operators.ordered import add_running_aggregate
from reeltally.operators.ratings import count_by, dated_ratings
from reeltally.operators.sieve import probably_in
from reeltally.sources.scratch import materialize

BASELINE_DAYS = 28

_DAY_MICROS = to_micros(timedelta(days=1))


def trailing_baseline_sum(count_col: str, *partition_cols: str) -> Column:
    """Sum a daily count over the 28 days before ``rated_on``.

    Each window partition has one row per day, so its size is bounded even for hot keys.
    """
    window = Window.partitionBy(*partition_cols).orderBy(F.unix_date("rated_on"))
    return F.zeroifnull(F.sum(count_col).over(window.rangeBetween(-BASELINE_DAYS, -1)))


def detect_rating_bursts(
    ratings: DataFrame, min_raters: int = 20, factor: int = 5
) -> DataFrame:
    """Find UTC days when a movie had at least ``factor`` times its trailing mean of daily raters.

    ``n_single_use`` counts that day's raters who never rated another movie.
    """
    ratings = dated_ratings(ratings)
    single_movie_users = (
        ratings.groupBy("user_id")
        .agg((F.min("movie_id") == F.max("movie_id")).alias("is_single_use"))
        .filter("is_single_use")
    )
    daily_ratings = ratings.groupBy(
        "movie_id", utc_date("rated_at").alias("rated_on"), "user_id"
    ).agg(F.max("rating").alias("rating"))
    n_raters = F.col("n_raters")
    return (
        lookup_join(daily_ratings, single_movie_users, "user_id")
        .groupBy("movie_id", "rated_on")
        .agg(
            F.count("*").alias("n_raters"),
            F.avg("rating").alias("mean_rating"),
            F.count("is_single_use").alias("n_single_use"),
        )
        .withColumn("n_before", trailing_baseline_sum("n_raters", "movie_id"))
        .filter(
            (n_raters >= min_raters)
            & (n_raters * BASELINE_DAYS >= F.col("n_before") * factor)
        )
        .select(
            "movie_id",
            "rated_on",
            "n_raters",
            "n_before",
            "mean_rating",
            "n_single_use",
        )
    )


def repeat_raters(ratings: DataFrame, min_peak: int = 5) -> DataFrame:
    """Find users who rated one movie at ``min_peak`` or more distinct timestamps within 24 hours.

    Each submission increments a running count at its timestamp and decrements it a day later. This
    takes linear time, whereas a sliding window would rescan a day of submissions for every row.

    Few user-movie pairs have ``min_peak`` rows at all, so rows are first counted by a hash of the
    two ids, and only frequent pairs are shuffled with their timestamps. Duplicates and hash
    collisions can only increase that count, so the prefilter has no false negatives.
    """
    key_cols = ["user_id", "movie_id"]
    hashed_ratings = dated_ratings(ratings).select(
        *key_cols,
        F.xxhash64(*key_cols).alias("digest"),
        F.unix_micros("rated_at").alias("at")
    )
    frequent_hashes = materialize(
        count_by(hashed_ratings, "digest", "n_rows").filter(F.col("n_rows") >= min_peak)
    )
    submissions = probably_in(hashed_ratings, frequent_hashes, "digest").distinct()
    deltas = (
        materialize(
            lookup_join(submissions, frequent_hashes, "digest", "left_semi").drop(
                "digest"
            )
        )
        .withColumn("step", F.explode(F.lit([1, -1])))
        .withColumn(
            "at", F.col("at") + F.when(F.col("step") < 0, _DAY_MICROS).otherwise(0)
        )
    )
    peak = F.max(F.struct("n_recent", (-F.col("at")).alias("negated_at")))
    return (
        add_running_aggregate(
            deltas, "n_recent", F.sum, F.col("step"), key_cols, ["at", "step"]
        )
        .filter(F.col("step") > 0)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("n_submissions"),
            peak["n_recent"].alias("peak_24h"),
            F.timestamp_micros(-peak["negated_at"]).alias("peak_at"),
        )
        .filter(F.col("peak_24h") >= min_peak)
    )
