"""Parse, filter and deduplicate raw ratings into the views used by the other operators."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.numbers import (
    MAX_RATING,
    LIKE_THRESHOLD,
    MIN_RATING,
    parse_rating,
)
from reeltally.operators.joins import repartition_by_row_count


def parse_ratings(raw: DataFrame) -> DataFrame:
    """Replace ``rating_raw`` with a numeric ``rating``, null if unparseable. Keeps all rows."""
    parsed = raw.withColumn("rating_raw", parse_rating(F.col("rating_raw")))
    return parsed.withColumnRenamed("rating_raw", "rating")


def rejected_ratings(raw: DataFrame) -> DataFrame:
    """Return the raw rows whose rating is missing or non-numeric, with a rejection ``reason``."""
    rating_raw = F.col("rating_raw")
    reason = F.when(F.trim(rating_raw) != "", "not_a_number").otherwise("missing")
    return raw.filter(parse_rating(rating_raw).isNull()).withColumn("reason", reason)


def identified_ratings(raw: DataFrame) -> DataFrame:
    """Return parsed rows with non-null user and movie ids. The rating may still be null."""
    return parse_ratings(
        raw.filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    )


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Return parsed rows with a non-null user id, movie id and rating."""
    return identified_ratings(raw).filter(F.col("rating").isNotNull())


def dated_ratings(ratings: DataFrame) -> DataFrame:
    """Return ratings with a non-null ``rated_at`` timestamp."""
    return ratings.filter(F.col("rated_at").isNotNull())


def positive_ratings(ratings: DataFrame) -> DataFrame:
    """Return ratings greater than zero."""
    return ratings.filter(F.col("rating") > 0)


def in_range_ratings(ratings: DataFrame) -> DataFrame:
    """Return ratings between 0.5 and 5 stars inclusive."""
    return ratings.filter(F.col("rating").between(MIN_RATING, MAX_RATING))


def highest_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate by user and movie, keeping the highest rating."""
    return ratings.groupBy("user_id", "movie_id").agg(F.max("rating").alias("rating"))


def highest_ratings_partitioned(ratings: DataFrame, *partition_cols: str) -> DataFrame:
    """Compute ``highest_ratings`` in partitions small enough to also group or rank in memory.

    ``partition_cols`` must be ``user_id``, ``movie_id`` or both.
    """
    votes = ratings.select("user_id", "movie_id", "rating")
    return highest_ratings(
        repartition_by_row_count(
            _deduplicate_within_batches(votes), votes.count(), *partition_cols
        )
    )


def likes(ratings: DataFrame) -> DataFrame:
    """Return the distinct (user, movie) pairs with a rating of four stars or more."""
    return (
        ratings.filter(F.col("rating") >= LIKE_THRESHOLD)
        .select("user_id", "movie_id")
        .distinct()
    )


def count_raters(ratings: DataFrame) -> DataFrame:
    """Count the distinct users who rated each movie, as ``n_raters``."""
    return ratings.groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("n_raters")
    )


def count_by(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Count the rows for each value of ``key``."""
    return df.groupBy(key).agg(F.count("*").alias(output_col))


def _deduplicate_within_batches(votes: DataFrame) -> DataFrame:
    """Keep the highest rating per user and movie within each Arrow batch.

    This reduces duplicates from repeated submissions, with memory independent of partition size.
    """

    def deduplicate(batches):
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                ["user_id", "movie_id"], False
            )
            max_ratings = grouped.aggregate([("rating", "max")])
            yield from max_ratings.rename_columns(batch.schema.names).to_batches()

    return votes.mapInArrow(deduplicate, votes.schema.toNullable())
