"""Tests for generic operators against brute force, using much smaller slices than the default."""

import random
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from reeltally.operators import ordered
from reeltally.operators.components import connected_components
from reeltally.operators.pairs import tiled_pairs
from reeltally.operators.spelling import one_edit_pairs
from reeltally.sources.tables import create_local_dataframe
from tests.brute_force import components, one_edit_apart
from tests.helpers import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_huge")


def skewed_groups():
    rng = random.Random(3)
    sizes = {"hot": 300, None: 60, "small": 3, "single": 1}
    return {
        group: [rng.randint(-50, 50) for _ in range(n)] for group, n in sizes.items()
    }


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize(
    "aggregate, step", [(F.sum, int.__add__), (F.min, min), (F.max, max)]
)
def test_running_aggregates_carry_across_slices(
    spark, aggregate, step, include_current
):
    expected = []
    for group, values in skewed_groups().items():
        totals = list(accumulate(values, step))
        totals = totals if include_current else [None, *totals]
        positions = [None, *range(len(values) - 1)]
        expected += [(group, *row) for row in zip(positions, values, totals)]
    df = create_local_dataframe(
        spark, [row[:3] for row in expected], "g string, at bigint, v bigint"
    )
    result = ordered.add_running_aggregate(
        df, "so_far", aggregate, F.col("v"), ["g"], ["at"], include_current
    )
    assert_same_rows(result, expected)


def test_add_row_number_without_partition_keys(spark):
    numbered = ordered.add_row_number(spark.range(200), "place", [], [-F.col("id")])
    assert_same_rows(numbered, [(i, 200 - i) for i in range(200)])


def test_chunks_are_sorted_full_and_preserve_duplicates(spark):
    groups = skewed_groups() | {"copies": [1] * 40 + [0, 2]}
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = create_local_dataframe(spark, rows, "g string, v bigint")
    expected = [
        (group, start // 7, tuple(sorted(values)[start : start + 7]))
        for group, values in groups.items()
        for start in range(0, len(values), 7)
    ]
    assert_same_rows(ordered.collect_in_chunks(df, "vs", ["v"], ["g"], 7), expected)


def test_explode_range_spans_multiple_strides(spark):
    numbers = ordered.explode_range(spark.range(1), "n", F.lit(3), F.lit(200_000))
    summary = numbers.agg(F.min("n"), F.max("n"), F.count("n"), F.count_distinct("n"))
    assert collect_rows(summary) == [(3, 200_000, 199_998, 199_998)]


def test_tiled_pairs_emits_each_pair_once(spark):
    groups = {"large": range(23), "one tile": range(4), "single": range(1)}
    rows = [(group, item) for group, items in groups.items() for item in items]
    pairs = tiled_pairs(
        create_local_dataframe(spark, rows, "g string, item bigint"), "g", F.col("item")
    )
    assert_same_rows(
        pairs, [pair for items in groups.values() for pair in combinations(items, 2)]
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    chain = random.Random(5).sample(range(-60, 60), 120)
    edges = list(zip(chain, chain[1:])) + [
        (2**63 - 1, leaf) for leaf in range(100, 150)
    ]
    edges += [(200, 201), (201, 202), (202, 200), (201, 200), (300, 300)]
    expected = components(edge for edge in edges if edge[0] != edge[1])
    result = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(result, expected.items())


def test_one_edit_pairs_are_complete_at_any_length(spark):
    rng = random.Random(8)
    texts = {"".join(rng.choices("aé🎬", k=rng.randint(0, 5))) for _ in range(150)}
    texts |= {"a" * 600, "a" * 601, "a" * 300 + "b" + "a" * 299}
    for length in (255, 256, 257, 512, 700):
        base = "".join(rng.choices("abé🎬", k=length))
        texts.add(base)
        for pos in (0, 254, 255, 256, 257, length - 1, length):
            prefix = base[:pos]
            texts |= {
                prefix + base[pos + 1 :],
                prefix + "x" + base[pos:],
                prefix + "y" + base[pos + 1 :],
            }
    result = one_edit_pairs(
        create_local_dataframe(spark, [(text,) for text in texts], "text string")
    )
    expected = [
        pair for pair in combinations(sorted(texts), 2) if one_edit_apart(*pair)
    ]
    assert_same_rows([tuple(sorted(pair)) for pair in collect_rows(result)], expected)
