"""Leave-last-out split: hold out each active user's latest movie for next-item evaluation."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.sources.scratch import materialize


class HoldoutSplit(NamedTuple):
    """Training and holdout sets, deduplicated to the highest ``rating`` per user and movie."""

    training: DataFrame
    held_out: DataFrame


def hold_out_latest(
    ratings: DataFrame, min_movies: int, condition: Column | None = None
) -> HoldoutSplit:
    """Hold out the most recently rated movie of each user with at least ``min_movies`` movies.

    ``condition`` filters on the highest rating, restricting which movies are counted and can be
    held out. Null timestamps sort earliest, and ties go to the larger movie id.
    """
    key_cols = ["user_id", "movie_id"]
    pairs = ratings.groupBy(*key_cols).agg(
        F.max("rating").alias("rating"), F.max("rated_at").alias("rated_at")
    )
    pairs = materialize(pairs)
    latest = F.max(F.struct("rated_at", "movie_id", "rating"))
    held_out = materialize(
        (pairs if condition is None else pairs.filter(condition))
        .groupBy("user_id")
        .agg(latest.alias("latest"), F.count("*").alias("n_movies"))
        .filter(F.col("n_movies") >= min_movies)
        .select("user_id", "latest.movie_id", "latest.rating")
    )
    return HoldoutSplit(
        materialize(pairs.join(held_out, key_cols, "left_anti").drop("rated_at")),
        held_out,
    )
