"""Measure how ties between a user's top-rated movies affect the counts, and break ties fairly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.catalogue import with_titles
from reeltally.operators.favourites import favourites
from reeltally.operators.joins import lookup_join
from reeltally.operators.ratings import highest_ratings_partitioned, positive_ratings
from reeltally.sources.scratch import materialize


def tie_bounds(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count users per title under worst-case, best-case, default and random tie-breaking."""
    default_favourites = favourites(ratings).withColumnRenamed("movie_id", "chosen_id")
    tied_movies = (
        lookup_join(
            positive_ratings(ratings),
            default_favourites,
            ["user_id", "rating"],
            "inner",
        )
        .select("user_id", "movie_id", "chosen_id")
        .distinct()
    )
    per_title = materialize(
        with_titles(tied_movies, movies)
        .groupBy("user_id", "title")
        .agg(
            F.count("*").alias("n_bearing"),
            F.bool_or(F.col("movie_id") == F.col("chosen_id")).alias("is_chosen"),
        )
    )
    per_user = per_title.groupBy("user_id").agg(F.sum("n_bearing").alias("n_tied"))
    return (
        lookup_join(per_title, per_user, "user_id")
        .groupBy("title")
        .agg(
            F.count_if(F.col("n_bearing") == F.col("n_tied")).alias("n_least"),
            F.count("*").alias("n_most"),
            F.count_if("is_chosen").alias("n_chosen"),
            F.sum(F.col("n_bearing") / F.col("n_tied")).alias("n_expected"),
        )
    )


def pick_at_random(ratings: DataFrame, seed: int = 0) -> DataFrame:
    """Pick one of each user's top-rated movies uniformly at random.

    Ties are broken by a hash of seed, user and movie, so task retries, row order and duplicates
    cannot change the result. The ratings are shuffled once, into partitions of bounded size.
    """
    tie_breaker = F.xxhash64(F.lit(seed), "user_id", "movie_id")
    return (
        highest_ratings_partitioned(positive_ratings(ratings), "user_id")
        .groupBy("user_id", "rating")
        .agg(
            F.min_by("movie_id", tie_breaker).alias("drawn"),
            F.count("*").alias("n_movies"),
        )
        .groupBy("user_id")
        .agg(
            F.max_by("drawn", "rating").alias("movie_id"),
            F.max("rating").alias("rating"),
            F.max_by("n_movies", "rating").alias("n_tied"),
        )
    )
