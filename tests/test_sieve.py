"""A sparse lookup join returns the same result as a regular one without shuffling unmatched rows."""

import pytest
from reeltally.operators.changes import get_active_ratings
from reeltally.operators.joins import lookup_join
from tests.workload import measured, generate_synthetic_ratings


def test_sparse_withdrawals_do_not_shuffle_all_ratings(spark):
    ratings = generate_synthetic_ratings(spark, 5_000, 8, 10**6)
    withdrawals = ratings.filter("user_id < 10").selectExpr(
        "user_id", "movie_id", "double(null) AS rating", "rated_at"
    )
    with measured(spark) as metrics:
        assert get_active_ratings(ratings, withdrawals).count() == 40_000 - 80
    assert metrics.shuffled_rows < 2_000
