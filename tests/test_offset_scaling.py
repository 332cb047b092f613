"""Offset fitting avoids shuffling individual rating rows on every iteration."""

import numpy as np
import pytest

from reeltally import settings
from reeltally.models.offsets import OffsetModel, compute_debiased_scores
from reeltally.operators.ratings import highest_ratings
from reeltally.session import configured
from tests.helpers import FORCE_LARGE_SCALE_CONF, assert_same_rows, collect_rows
from tests.workload import measured, generate_synthetic_ratings


def test_ten_iterations_shuffle_few_rows_per_rating(spark):
    with measured(spark) as metrics:
        assert (
            len(
                collect_rows(
                    compute_debiased_scores(
                        generate_synthetic_ratings(spark, 10_000, 4, 200)
                    )
                )
            )
            == 200
        )
    assert metrics.shuffled_rows < 3 * 40_000


def test_individual_rating_rows_are_not_shuffled(spark):
    with measured(spark) as metrics:
        assert (
            len(
                collect_rows(
                    compute_debiased_scores(
                        generate_synthetic_ratings(spark, 10_000, 4, 200), 2
                    )
                )
            )
            == 200
        )
    assert metrics.shuffled_rows < 40_000 / 10


def test_movie_rows_are_shuffled_only_once_in_ten_iterations(spark):
    with measured(spark) as metrics:
        n_movies = len(
            collect_rows(
                compute_debiased_scores(
                    generate_synthetic_ratings(spark, 10_000, 4, 5_000)
                )
            )
        )
    assert metrics.shuffled_rows < 2 * n_movies


def test_additional_iterations_do_not_reshuffle_blocks(spark):
    ratings = generate_synthetic_ratings(spark, 10_000, 4, 50).coalesce(4)
    with measured(spark) as two_iter_metrics:
        compute_debiased_scores(ratings, 2)
    with measured(spark) as ten_iter_metrics:
        compute_debiased_scores(ratings, 10)
    assert ten_iter_metrics.shuffled_bytes < 1.1 * two_iter_metrics.shuffled_bytes


@pytest.mark.parametrize("sweeps, expected_rows", [(1, 10_000_000), (13, 1)])
def test_every_iteration_uses_all_rows_regardless_of_row_estimate(
    spark, sweeps, expected_rows
):
    ratings = generate_synthetic_ratings(spark, 60, 3, 40).coalesce(2)
    user_ids, movie_ids, rating_values = map(
        np.array, zip(*collect_rows(highest_ratings(ratings)))
    )
    unique_movie_ids, movie_idx, counts = np.unique(
        movie_ids, return_inverse=True, return_counts=True
    )
    residuals = rating_values - rating_values.mean()
    user_offsets = np.zeros(60)
    for _ in range(sweeps):
        movie_offsets = np.bincount(movie_idx, residuals - user_offsets[user_ids]) / (
            counts + 0.1
        )
        user_offsets = np.bincount(user_ids, residuals - movie_offsets[movie_idx]) / (
            np.bincount(user_ids) + 0.1
        )
    expected = list(
        zip(
            unique_movie_ids.tolist(),
            counts.tolist(),
            (rating_values.mean() + movie_offsets).tolist(),
        )
    )
    with configured(spark, {settings.BLOCK_RATINGS.key: 60}):
        assert_same_rows(
            compute_debiased_scores(ratings, sweeps, 0.1, expected_rows), expected
        )


def test_highest_rating_is_used_when_duplicates_span_partitions(spark):
    ratings = generate_synthetic_ratings(spark, 100, 30, 10).repartition(3)
    model = OffsetModel.fit(highest_ratings(ratings), 2, 5)
    expected = [
        (movie_id, n, model.mean + offset)
        for movie_id, n, offset in collect_rows(model.movies)
    ]
    with configured(spark, FORCE_LARGE_SCALE_CONF | {settings.TASK_ROWS.key: 200}):
        assert_same_rows(compute_debiased_scores(ratings, 2), expected)


def test_null_ids_are_fitted_as_regular_keys_across_blocks(spark):
    ratings = generate_synthetic_ratings(spark, 50, 4, 10)
    expected_df = OffsetModel.fit(ratings, 3, 5).movies.selectExpr(
        "nullif(movie_id, 0)", "n", "offset"
    )
    with_nulls = ratings.selectExpr(
        "nullif(user_id, 0) AS user_id", "nullif(movie_id, 0) AS movie_id", "rating"
    )
    with configured(spark, {settings.BLOCK_RATINGS.key: 40}):
        assert_same_rows(
            OffsetModel.fit(with_nulls, 3, 5).movies, collect_rows(expected_df)
        )
