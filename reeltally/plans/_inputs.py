"""Input readers shared by the batch jobs."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.ratings import identified_ratings, valid_ratings
from reeltally.sources.tables import read_table


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw catalogue, including duplicate and conflicting entries."""
    return read_table(spark, data_dir, "movies")


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings that have a user ID, a movie ID and a parseable value."""
    return valid_ratings(read_table(spark, data_dir, "ratings"))


def read_with_rentals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the combined catalogue entries and valid ratings of the service and its rental shop."""
    movies, ratings = (
        read_table(spark, data_dir, name).union(
            read_table(spark, data_dir, f"rental_{name}")
        )
        for name in ("movies", "ratings")
    )
    return movies, valid_ratings(ratings)


def read_identified_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings that have a user ID and a movie ID. Unparseable values become null."""
    return identified_ratings(read_table(spark, data_dir, "ratings"))
