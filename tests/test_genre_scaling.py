"""Tests that per-user genre counts need one shuffle by user, except for hot users with many likes."""

import pytest

from reeltally import settings
from reeltally.operators.charts import favourite_genres
from reeltally.session import configured
from reeltally.sources.tables import SCHEMAS, create_local_dataframe
from tests.helpers import assert_same_rows, collect_rows
from tests.workload import measured, generate_synthetic_ratings


def catalogue(spark, n_movies):
    """Generate synthetic movies with three genres each."""
    return spark.range(n_movies, numPartitions=16).selectExpr(
        "id AS movie_id", "concat('a', id % 5, '|b', id % 7, '|c', id % 9) AS genres"
    )


def test_likes_are_not_shuffled_once_per_genre(spark):
    ratings = generate_synthetic_ratings(spark, 10_000, 5, 500)
    n_likes = ratings.filter("rating >= 4").count()
    with measured(spark) as metrics:
        assert collect_rows(favourite_genres(ratings, catalogue(spark, 500)))
    assert metrics.shuffled_rows < 3.2 * n_likes


def test_hot_user_is_aggregated_across_multiple_tasks(spark):
    ratings = spark.range(40_000, numPartitions=16).selectExpr(
        "1L AS user_id", "id AS movie_id", "5d AS rating"
    )
    small_task_conf = {
        settings.SLICE_ROWS.key: 2_000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, small_task_conf), measured(spark) as metrics:
        profiles = collect_rows(favourite_genres(ratings, catalogue(spark, 40_000)))
    assert profiles == [(1, "a0", 0.2, 40_000, 21)]
    assert metrics.most_task_rows < 12_000


@pytest.mark.parametrize(
    "slice_rows", [1, 3, 1_000], ids=["most hot", "one hot", "none hot"]
)
def test_handles_nulls_duplicates_and_ties_at_any_skew_threshold(spark, slice_rows):
    genres = [
        (1, "b|a"),
        (1, "a||a"),
        (2, "b"),
        (3, "B| a"),
        (4, None),
        (5, "|"),
        (None, "c"),
    ]
    likes_by_user = {
        1: [1, 1, 2, 3, 4, 5, 6, None],
        2: [1, 3],
        3: [4, 5, 6],
        4: [1],
        None: [1, 2],
    }
    rows = [
        (user, movie, 4.0) for user in likes_by_user for movie in likes_by_user[user]
    ]
    rows += [(4, 2, 3.5), (4, 3, None), (5, 1, 1.0)]
    ratings = create_local_dataframe(
        spark, rows * 2, "user_id bigint, movie_id bigint, rating double"
    )
    movies = create_local_dataframe(
        spark, [(movie, "", text) for movie, text in genres], SCHEMAS["movies"]
    )
    expected = [
        (1, "b", 2 / 3, 3, 4),
        (2, " a", 0.5, 2, 4),
        (4, "a", 1.0, 1, 2),
        (None, "b", 1.0, 2, 2),
    ]
    with configured(spark, {settings.SLICE_ROWS.key: slice_rows}):
        assert_same_rows(favourite_genres(ratings, movies), expected)
