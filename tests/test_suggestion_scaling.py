"""Recommendation scoring processes a bounded number of rows per task."""

from reeltally import settings
from reeltally.models.recommender import Recommender
from reeltally.operators.ratings import highest_ratings
from reeltally.session import configured
from reeltally.sources.scratch import materialize
from tests.helpers import assert_same_rows, collect_rows
from tests.workload import measured, generate_synthetic_ratings


def test_candidate_scoring_bounds_rows_per_task_under_skew(spark):
    """There are about 500,000 candidates, and a fifth of them belong to one account."""
    bot_ratings = spark.range(9_000).selectExpr(
        "-1L AS user_id", "id AS movie_id", "5d AS rating"
    )
    history = highest_ratings(
        generate_synthetic_ratings(spark, 12_000, 4, 10_000)
    ).union(bot_ratings)
    history = materialize(history)
    users = materialize(history.select("user_id").distinct())
    neighbours = spark.range(100_000, numPartitions=8).selectExpr(
        "id div 10 AS movie_id",
        "id * 7 % 10000 AS other_movie_id",
        "id % 8 / 8 AS score",
    )
    popularity = spark.range(10_000).selectExpr(
        "id AS movie_id", "id + 1 AS rank", "0.25d score"
    )
    model = Recommender(neighbours, popularity)

    small_tasks_conf = {settings.TASK_ROWS.key: 15_000, settings.SLICE_ROWS.key: 2_000}
    with configured(spark, small_tasks_conf), measured(spark) as metrics:
        suggestions = collect_rows(model.suggest(users, history))
    assert metrics.most_task_rows < 75_000
    assert len(suggestions) == 10 * 12_001
    assert_same_rows(model.suggest(users, history), suggestions)
