"""Repeat raters are detected without shuffling every submission. All accounts are synthetic."""

import pytest

from reeltally.operators import bursts
from reeltally.plans.abuse import repeat_raters
from tests.helpers import at, collect_rows, write_table
from tests.workload import measured, generate_synthetic_ratings


def test_non_repeated_ratings_are_shuffled_only_once(spark):
    bot_ratings = generate_synthetic_ratings(spark, 1, 200, 1).replace(0, -1, "user_id")
    ratings = generate_synthetic_ratings(spark, 5_000, 8, 10**6).union(bot_ratings)
    with measured(spark) as metrics:
        flagged_rows = collect_rows(bursts.repeat_raters(ratings))
    assert [row[:4] for row in flagged_rows] == [(-1, 0, 200, 200)]
    assert metrics.shuffled_rows < 42_000


def test_identical_submissions_are_deduplicated_before_shuffle(spark):
    duplicates = spark.range(100_000, numPartitions=8).selectExpr(
        "1L AS user_id", "2L AS movie_id", "timestamp_seconds(0) AS rated_at"
    )
    with measured(spark) as metrics:
        assert collect_rows(bursts.repeat_raters(duplicates)) == []
    assert metrics.shuffled_rows < 100
