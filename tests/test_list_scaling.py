"""Tests that rating lists are collected in bounded partitions and only long ones get row numbers."""

import math

import pytest

from reeltally import settings
from reeltally.operators.movie_ratings import cogroup, collect_ratings
from reeltally.session import configured
from reeltally.sources.tables import SCHEMAS, create_local_dataframe
from tests.helpers import assert_same_rows, collect_rows
from tests.workload import measured, generate_synthetic_ratings

RATINGS_SCHEMA = "movie_id bigint, user_id bigint, rating double"


def test_short_lists_use_one_shuffle_with_bounded_partitions(spark):
    ratings = generate_synthetic_ratings(spark, 10_000, 8, 100)
    movies = create_local_dataframe(spark, [(0, "Heat", "Crime")], SCHEMAS["movies"])
    with configured(spark, {settings.TASK_ROWS.key: 8_000}), measured(spark) as metrics:
        rating_lists = collect_rows(cogroup(ratings, movies))
    assert sum(len(pairs) for *_, pairs in rating_lists) == 80_000
    assert metrics.most_task_rows < 10_000
    assert metrics.shuffled_rows < 90_000


def test_duplicate_ratings_are_aggregated_before_shuffle(spark):
    duplicates = spark.range(100_000, numPartitions=8).selectExpr(
        "1L AS movie_id", "2L AS user_id", "5d AS rating"
    )
    with measured(spark) as metrics:
        chunk_sizes = collect_rows(
            collect_ratings(duplicates).selectExpr("chunk_no", "size(pairs)")
        )
    assert_same_rows(chunk_sizes, [(chunk_no, 5_000) for chunk_no in range(20)])
    assert metrics.shuffled_rows < 100


def test_negative_zero_is_normalised_in_short_and_long_lists(spark):
    ratings = create_local_dataframe(
        spark, [(1, 1, -0.0), (2, 1, -0.0), (2, 1, 0.0), (2, 2, -0.0)], RATINGS_SCHEMA
    )
    rating_lists = collect_rows(collect_ratings(ratings, chunk_size=2))
    assert [
        math.copysign(1, rating) for *_, pairs in rating_lists for _, rating in pairs
    ] == [1] * 4


def test_cogroup_returns_empty_lists_when_ratings_are_empty(spark):
    movies = create_local_dataframe(spark, [(1, "Heat", "Crime")], SCHEMAS["movies"])
    assert_same_rows(
        cogroup(create_local_dataframe(spark, [], RATINGS_SCHEMA), movies),
        [(1, 0, "Heat", ())],
    )
