"""Data quality checks for catalogue issues that cause favourites to be dropped or merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.catalogue import titles
from reeltally.operators.favourites import count_fans
from reeltally.operators.joins import lookup_join
from reeltally.operators.ratings import count_by


def find_catalogue_gaps(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return 'unlisted', 'untitled' and 'unrated' movies with their rating and fan counts."""
    problem = (
        F.when(F.col("title").isNull(), "unlisted")
        .when(F.col("title") == "", "untitled")
        .when(F.col("n_ratings").isNull(), "unrated")
    )
    return (
        count_by(ratings, "movie_id", "n_ratings")
        .join(count_fans(ratings), "movie_id", "left")
        .join(titles(movies), "movie_id", "full")
        .select("movie_id", problem.alias("problem"), "n_ratings", "n_fans")
        .dropna(subset="problem")
        .fillna(0, ["n_ratings", "n_fans"])
    )


def find_title_collisions(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return movies that share a title, with fan counts per movie and per title."""
    titled_movies = (
        titles(movies)
        .filter(F.col("title") != "")
        .join(count_fans(ratings), "movie_id", "left")
        .fillna(0, ["n_fans"])
    )
    duplicate_titles = (
        titled_movies.groupBy("title")
        .agg(F.count("*").alias("n_movies"), F.sum("n_fans").alias("n_title_fans"))
        .filter(F.col("n_movies") > 1)
    )
    return lookup_join(titled_movies, duplicate_titles, "title", "inner").select(
        "movie_id", "title", "n_movies", "n_fans", "n_title_fans"
    )
