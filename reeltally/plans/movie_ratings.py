"""Jobs that join ratings to movies, group them by movie, and flatten or summarise them."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import movie_ratings
from reeltally.operators.catalogue import with_titles
from reeltally.operators.ratings import parse_ratings
from reeltally.plans._inputs import (
    read_identified_ratings,
    read_movies,
    read_valid_ratings,
)
from reeltally.sources.tables import output_folder, read_table, replace_table


def join_ratings_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored rating to its movie title.

    Returns exactly one row per rating, including those with a null id or a non-numeric value.
    Movies without a catalogue title get an empty title.
    """
    ratings = parse_ratings(read_table(spark, data_dir, "ratings"))
    ratings_with_titles = with_titles(ratings, read_movies(spark, data_dir))
    return ratings_with_titles.select("user_id", "movie_id", "title", "rating")


def collect_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each rated movie's users and ratings into sorted lists of at most 5,000 entries."""
    return movie_ratings.collect_ratings(read_identified_ratings(spark, data_dir))


def cogroup_movie_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-movie rating lists with their titles.

    The (user, rating) ``pairs`` are sorted and split into chunks of 5,000, numbered by
    ``chunk_no``. Unrated movies get one empty chunk, and movies missing from the catalogue get an
    empty title.
    """
    ratings = read_identified_ratings(spark, data_dir)
    rating_lists = movie_ratings.cogroup(ratings, read_movies(spark, data_dir))
    return replace_table(
        rating_lists, output_folder(spark, data_dir, output_dir, "movie-ratings")
    )


def explode_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archived rating lists.

    Returns one row per entry that has a user and rating text, with the list's movie and title.
    ``rating`` is null if the text is not numeric.
    """
    return parse_ratings(
        movie_ratings.explode_lists(read_table(spark, data_dir, "rating_lists"))
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics for each movie.

    One row per rated movie: rating and rater counts, the mean, sample standard deviation and exact
    median of all valid ratings (including repeats), and the first and last rating timestamps.
    """
    ratings = read_valid_ratings(spark, data_dir)
    return movie_ratings.summarise_movie_ratings(ratings, read_movies(spark, data_dir))
