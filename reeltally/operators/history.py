"""Track changes to users' favourites over time. A lower rating never retracts an earlier one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.dates import utc_date
from reeltally.operators.catalogue import with_titles
from reeltally.operators.favourites import preference_sort_key
from reeltally.operators.joins import lookup_join
from reeltally.operators.ordered import (
    close_periods,
    add_running_aggregate,
    top_per_group,
)
from reeltally.operators.ratings import dated_ratings, positive_ratings
from reeltally.sources.scratch import materialize


def favourite_changes(ratings: DataFrame) -> DataFrame:
    """Return each change of a user's favourite, with its ``valid_from`` and ``previous_movie_id``.

    A rating causes a change if it outranks all the user's earlier ratings and is for another movie.
    Ratings with the same timestamp are ordered best first, so only the best of them can cause one.
    """
    earliest_ratings = (
        dated_ratings(positive_ratings(ratings))
        .groupBy("user_id", "movie_id", "rating")
        .agg(F.min("rated_at").alias("valid_from"))
    )
    order_by = ["valid_from", preference_sort_key()]
    with_prior_best = add_running_aggregate(
        earliest_ratings,
        "before",
        F.min,
        preference_sort_key(),
        ["user_id"],
        order_by,
        include_current=False,
    )
    prior_best = F.col("before")
    is_change = (preference_sort_key() < prior_best) & (
        F.col("movie_id") != prior_best["movie_id"]
    )
    return with_prior_best.filter(prior_best.isNull() | is_change).select(
        "user_id",
        "valid_from",
        "movie_id",
        prior_best["movie_id"].alias("previous_movie_id"),
    )


def favourite_periods(ratings: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of favourites: one row per user and validity period."""
    periods = close_periods(materialize(favourite_changes(ratings)), ["user_id"])
    return periods.select(
        "user_id", "valid_from", "valid_to", "movie_id", "previous_movie_id"
    )


def monthly_fans(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the fans each movie gained and lost per UTC month, with a month-end running total.

    Months without a change have no row. The window holds one row per month, even for a hot key.
    """
    exploded_ids = F.posexplode(F.array("movie_id", "previous_movie_id")).alias(
        "side", "movie_id"
    )
    net_fans = F.sum(F.col("n_gained") - F.col("n_lost"))
    monthly = (
        favourite_changes(ratings)
        .select(F.trunc(utc_date("valid_from"), "month").alias("month"), exploded_ids)
        .dropna(subset="movie_id")
        .groupBy("movie_id", "month")
        .agg(
            F.count_if(F.col("side") == 0).alias("n_gained"),
            F.count_if(F.col("side") == 1).alias("n_lost"),
        )
        .withColumn(
            "n_fans", net_fans.over(Window.partitionBy("movie_id").orderBy("month"))
        )
    )
    return with_titles(monthly, movies)


def top_successors(ratings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top movies each movie's fans switched to, with their ``share`` of its losses."""
    switch_counts = materialize(
        favourite_changes(ratings)
        .dropna(subset="previous_movie_id")
        .groupBy("previous_movie_id", "movie_id")
        .count()
        .toDF("movie_id", "next_movie_id", "n_switches")
    )
    loss_totals = switch_counts.groupBy("movie_id").agg(
        F.sum("n_switches").alias("n_lost")
    )
    ranked = top_per_group(
        switch_counts, ["movie_id"], [F.desc("n_switches"), "next_movie_id"], top_n
    )
    return (
        lookup_join(ranked, loss_totals, "movie_id")
        .withColumn("share", F.col("n_switches") / F.col("n_lost"))
        .select("movie_id", "place", "next_movie_id", "n_switches", "share")
    )
