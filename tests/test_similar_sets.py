"""Similarity search cheaply prunes sets with no match and retains every set that has one."""

import random
from itertools import combinations

import pytest

from reeltally import settings
from reeltally.operators.twins import similar_sets
from reeltally.session import configured
from reeltally.sources.tables import create_local_dataframe
from tests.helpers import collect_rows
from tests.workload import measured, generate_synthetic_ratings


def test_dissimilar_sets_are_not_shuffled_once_per_band(spark):
    items = generate_synthetic_ratings(spark, 5_000, 8, 10**6).selectExpr(
        "user_id", "movie_id AS item"
    )
    with measured(spark) as metrics:
        assert similar_sets(items, 8, 0.6, only_connect=True).pairs.isEmpty()
    assert metrics.shuffled_rows < 5 * 40_000


@pytest.mark.parametrize(
    "conf", [{}, {settings.TILE_SIZE.key: 4, settings.SLICE_ROWS.key: 20}]
)
def test_pruning_has_no_false_negatives(spark, conf):
    rng, item_sets = random.Random(5), [{0, 1, 2, 3}, {0, 1, 2, 4}]
    for size in [4, 4, 8, 12, 20, 24, 300] * 12:
        base_items = [*rng.sample(range(5), 2), *rng.sample(range(5, 3_000), size - 2)]
        extra_items = rng.sample(
            range(3_000, 9_000), rng.choice([0, size // 4, size // 2])
        )
        item_sets += [
            set(base_items),
            {*rng.sample(base_items, size * 3 // 4), *extra_items},
        ]
    item_sets = [items for items in item_sets if len(items) >= 4]
    matched_users = {
        user
        for a, b in combinations(range(len(item_sets)), 2)
        if len(item_sets[a] & item_sets[b]) / len(item_sets[a] | item_sets[b]) >= 0.6
        for user in (a, b)
    }
    rows = [(user, item) for user, items in enumerate(item_sets) for item in items]
    with configured(spark, conf):
        owners = similar_sets(
            create_local_dataframe(spark, rows, "user_id long, item long"), 4, 0.6
        ).owners
    assert len(matched_users) > 50
    assert matched_users <= {user for (user,) in collect_rows(owners.select("user_id"))}
