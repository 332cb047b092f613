"""Collect, flatten and summarise ratings by movie."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.titles import null_to_empty
from reeltally.operators.catalogue import with_titles_per_movie, titles, with_titles
from reeltally.operators.joins import lookup_join
from reeltally.operators.ordered import (
    collect_in_chunks,
    group_for_lists,
    add_running_aggregate,
)
from reeltally.operators.ratings import count_by, count_raters
from reeltally.operators.sieve import certainly_not_in, probably_in
from reeltally.sources.scratch import materialize

CHUNK_SIZE = 5_000

# Ratings are scaled down by this factor when their unscaled sum overflows.
_SCALE = 2.0**64


def collect_ratings(ratings: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Collect each movie's sorted (user, rating) ``pairs`` in chunks of at most ``chunk_size``.

    Only movies with multiple chunks need their ratings numbered. Movies known to fit in one chunk
    are aggregated directly, with a single shuffle.
    """
    # Adding zero normalises -0.0 to 0.0, so equal ratings are identical in lists of any length.
    votes = ratings.select("movie_id", "user_id", (F.col("rating") + 0).alias("rating"))
    rating_counts = materialize(count_by(votes, "movie_id", "n_ratings"))
    n_ratings = rating_counts.agg(F.sum("n_ratings")).first()[0] or 0
    popular_movies = rating_counts.filter(F.col("n_ratings") > chunk_size)
    single_chunk_votes = certainly_not_in(votes, popular_movies, "movie_id")
    votes_to_chunk = probably_in(votes, popular_movies, "movie_id")

    pair_cols = ["user_id", "rating"]
    single_chunks = group_for_lists(single_chunk_votes, n_ratings, "movie_id").agg(
        F.lit(0).alias("chunk_no"),
        F.sort_array(F.collect_list(F.struct(*pair_cols))).alias("pairs"),
    )
    return single_chunks.unionByName(
        collect_in_chunks(votes_to_chunk, "pairs", pair_cols, ["movie_id"], chunk_size)
    )


def unrated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the id and title of each catalogue movie with no ratings."""
    return titles(movies).join(
        ratings.select("movie_id").distinct(), "movie_id", "left_anti"
    )


def cogroup(
    ratings: DataFrame, movies: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return each movie's rating lists (empty if unrated) and title ('' if not in ``movies``)."""
    empty_chunk = {"chunk_no": F.lit(0), "pairs": F.array()}
    rating_lists = materialize(collect_ratings(ratings, chunk_size))
    return (
        with_titles(rating_lists, movies)
        .unionByName(
            unrated_movies(rating_lists.filter("chunk_no = 0"), movies).withColumns(
                empty_chunk
            )
        )
        .select("movie_id", "chunk_no", "title", "pairs")
    )


def full_join(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return every rating with its title, plus a null-padded row for each unrated movie.

    Spark cannot broadcast or skew-split a full outer join, so it is built as a union of two parts.
    """
    return with_titles(ratings, movies).unionByName(
        unrated_movies(ratings, movies), allowMissingColumns=True
    )


def explode_lists(rating_lists: DataFrame) -> DataFrame:
    """Explode stored lists into one row per complete entry, keeping ``movie_id`` and ``title``."""
    return (
        rating_lists.select(
            "movie_id", null_to_empty("title").alias("title"), F.inline("pairs")
        )
        .dropna(subset=["user_id", "rating_raw"])
        .select("user_id", "movie_id", "title", "rating_raw")
    )


def summarise_movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute per-movie rating and rater counts, mean, sample stddev, exact median and time span.

    Everything except the rater count is derived from the movie's rating histogram. Unlike Spark's
    built-in median, this never requires a single task to hold the whole histogram.
    """
    rating = F.col("rating")
    n = F.col("n")
    n_ratings = F.col("n_ratings")
    histogram = materialize(
        ratings.groupBy("movie_id", "rating").agg(
            F.count("*").alias("n"),
            F.min("rated_at").alias("first"),
            F.max("rated_at").alias("last"),
        )
    )
    unscaled_mean = F.sum(rating * n) / F.sum(n)
    scaled_mean = F.sum(rating / _SCALE * n) / F.sum(n) * _SCALE
    mean = (
        F.when(F.abs(unscaled_mean) < math.inf, unscaled_mean)
        .otherwise(scaled_mean)
        .alias("mean_rating")
    )
    totals = histogram.groupBy("movie_id").agg(F.sum(n).alias("n_ratings"), mean)
    cumulative = add_running_aggregate(
        histogram, "n_up_to", F.sum, n, ["movie_id"], ["rating"]
    )
    lower_median = F.min(F.when(2 * F.col("n_up_to") >= n_ratings, rating))
    upper_median = F.min(F.when(2 * F.col("n_up_to") > n_ratings, rating))
    sum_of_squares = F.sum(n * (rating - F.col("mean_rating")) ** 2)
    summary = (
        lookup_join(cumulative, totals, "movie_id")
        .groupBy("movie_id", "n_ratings", "mean_rating")
        .agg(
            F.sqrt(F.try_divide(sum_of_squares, n_ratings - 1)).alias("sd_rating"),
            (lower_median / 2 + upper_median / 2).alias("median_rating"),
            F.min("first").alias("first_rated_at"),
            F.max("last").alias("last_rated_at"),
        )
    )
    return with_titles_per_movie(
        summary.join(count_raters(ratings), "movie_id"), movies
    ).select(
        "movie_id",
        "title",
        "n_ratings",
        "n_raters",
        "mean_rating",
        "sd_rating",
        "median_rating",
        "first_rated_at",
        "last_rated_at",
    )
