"""Random picks and top-N rankings process a bounded number of rows per task."""

from reeltally import settings
from reeltally.operators.favourites import top_movies
from reeltally.operators.ties import pick_at_random
from reeltally.session import configured
from tests.helpers import collect_rows
from tests.workload import measured, generate_synthetic_ratings


def test_random_pick_bounds_rows_per_task_under_skew(spark):
    """A third of the rows come from one synthetic account that repeatedly rates three movies."""
    bot_ratings = generate_synthetic_ratings(spark, 1, 40_000, 3).replace(
        0, -1, "user_id"
    )
    ratings = generate_synthetic_ratings(spark, 10_000, 8, 10**6).union(bot_ratings)
    with configured(spark, {settings.TASK_ROWS.key: 4_000}), measured(spark) as metrics:
        picks = sorted(collect_rows(pick_at_random(ratings)))
    assert metrics.most_task_rows <= 4_000
    assert len(picks) == 10_001
    assert picks[0][2:] == (5.0, 3)


def test_top_movies_bounds_rows_per_task(spark):
    ratings = generate_synthetic_ratings(spark, 20, 4_000, 10**6)
    movies = spark.range(1).selectExpr(
        "id AS movie_id", "'Heat' AS title", "'Crime' AS genres"
    )
    with configured(spark, {settings.TASK_ROWS.key: 4_000}), measured(spark) as metrics:
        assert len(collect_rows(top_movies(ratings, movies))) == 20 * 5
    assert metrics.most_task_rows < 5_000
