"""Tests for near-duplicate account and vote ring detection. All abusive accounts are synthetic."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reeltally import settings
from reeltally.operators.twins import (
    DESIGN_JACCARD,
    DESIGN_MISS_RATE,
    choose_lsh_params,
    similar_sets,
)
from reeltally.plans.abuse import (
    approx_twin_accounts,
    detect_rental_rings,
    detect_vote_rings,
)
from reeltally.session import configured
from tests.brute_force import group_by_key
from tests.helpers import assert_same_rows, at, collect_rows, select, write_table


def assert_similar_accounts(spark, data_dir):
    sets = group_by_key(select(data_dir, "SELECT user_id, movie_id FROM valid"))
    exact = {}
    for a, b in combinations(sorted(user for user in sets if len(sets[user]) >= 10), 2):
        n_common = len(sets[a] & sets[b])
        jaccard = n_common / (len(sets[a]) + len(sets[b]) - n_common)
        if jaccard >= 0.8:
            exact[a, b] = (n_common, jaccard)
    rows = collect_rows(approx_twin_accounts(spark, data_dir))
    missed = exact.keys() - {row[:2] for row in rows}
    assert_same_rows(rows, [(*pair, *exact[pair]) for pair in exact.keys() - missed])
    assert len(missed) <= math.ceil(0.05 * len(exact))
    assert all(exact[pair][1] < 1 for pair in missed)
    return rows


def test_similar_accounts_meet_recall_target(spark, data_dir):
    assert_similar_accounts(spark, data_dir)


def test_similar_accounts_with_duplicate_sets_and_at_jaccard_threshold(
    spark, tmp_path, as_if_huge
):
    sets = [range(12)] * 15 + [range(15)] * 6 + [range(16), range(9), range(9)]
    for start in range(100, 4000, 100):
        sets += [range(start, start + 12), range(start, start + 15)]
    ratings = [
        (user, movie, "-1", None)
        for user, movies in enumerate(sets)
        for movie in movies
    ]
    assert (
        len(assert_similar_accounts(spark, write_table(tmp_path, "ratings", ratings)))
        > 240
    )


def test_splitting_skewed_lsh_buckets_preserves_pairs(spark, tmp_path, as_if_huge):
    rng = random.Random(4)
    sets = [
        [*range(16), *rng.sample(range(16, 60), rng.randint(1, 4))] for _ in range(60)
    ]
    ratings = [
        (user, movie, "3", None) for user, movies in enumerate(sets) for movie in movies
    ]
    data_dir = write_table(tmp_path, "ratings", ratings)
    split_result = assert_similar_accounts(spark, data_dir)
    assert sum(jaccard == 0.8 for *_, jaccard in split_result) > 100
    with configured(spark, {settings.TILE_SIZE.key: len(sets)}):
        assert_same_rows(approx_twin_accounts(spark, data_dir), split_result)


@pytest.mark.parametrize("n_sets", [0, 10**4, 10**9, 10**11])
def test_lsh_params_maintain_recall_as_band_size_grows(n_sets):
    n_bands, n_hashes = choose_lsh_params(n_sets, min_size=10)
    assert (1 - DESIGN_JACCARD**n_hashes) ** n_bands <= DESIGN_MISS_RATE
    assert n_sets / 19**n_hashes <= 1


@pytest.mark.parametrize("n_unrelated", [0, 130_000])
def test_recall_holds_regardless_of_unrelated_account_count(spark, n_unrelated):
    """Each injected pair shares three of five distinct items (Jaccard similarity 0.6)."""
    user_id = F.floor(F.col("id") / 4)
    item_index = F.col("id") % 4
    is_shared = (user_id < 2_000) & (item_index < 3)
    item = F.when(is_shared, F.col("id") - user_id % 2 * 4).otherwise(F.col("id"))
    items = (
        spark.range(4 * (2_000 + n_unrelated))
        .select(user_id, item)
        .toDF("user_id", "item")
    )
    assert similar_sets(items, 4, 0.6, only_connect=True).pairs.count() >= 990


def test_flags_injected_rings_but_not_legitimate_users(spark, tmp_path):
    rng = random.Random(2)

    def make_organic_ratings(user, n_movies):
        movies = rng.sample(range(10, 300), n_movies)
        return [
            (user, m, str(rng.randint(1, 5)), at(rng.randint(0, 900))) for m in movies
        ]

    organic = [
        rating
        for user in range(300)
        for rating in make_organic_ratings(user, rng.randint(1, 14))
    ]
    premiere = [(user, 5, "5.0", at(500)) for user in range(60)]
    upvote_burst = [
        (user, 1, "5.0", at(100, minutes=user % 100)) for user in range(1000, 1030)
    ]
    downvote_burst = [
        (u, u, 2, "rate", "0.5", at(950), at(950)) for u in range(2000, 2020)
    ]
    lockstep = [
        (u, m, "0.5", at(m)) for u in range(3000, 3005) for m in range(301, 307)
    ]
    lockstep += [(u, u, "0.5", at(u)) for u in range(3000, 3005)]
    original = make_organic_ratings(4001, 15)
    copied = [
        (4000, movie, rating, time + (at(1) - at()))
        for _, movie, rating, time in original
    ]
    similar_taste = [
        (u, m, "3.0", at(rng.randint(0, 900)))
        for u in (5000, 5001)
        for m in range(20, 32)
    ]
    ratings = (
        organic + premiere + upvote_burst + lockstep + original + copied + similar_taste
    )
    write_table(tmp_path, "ratings", ratings)
    write_table(tmp_path, "rating_feed", downvote_burst)
    write_table(
        tmp_path, "movies", [(1, "Pushed", None), (2, "Sunk", None), (5, "Hit", None)]
    )

    rings = detect_vote_rings(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(
        rings.select("ring_id", "evidence", "n_accounts", "flagged"),
        [
            (1000, "wave", 30, True),
            (2000, "wave", 20, True),
            (3000, "lockstep", 5, True),
            (4000, "copy", 2, True),
            (5000, "copy", 2, False),
        ],
    )
    members = spark.read.parquet(f"{tmp_path}/out/members")
    assert_same_rows(
        members.filter("not flagged").select("user_id"), [(4001,), (5000,), (5001,)]
    )
    bursts = rings.filter("evidence = 'wave'").select(
        "title", "n_users", "n_clean_users"
    )
    assert_same_rows(bursts, [("Pushed", 30, 0), ("Sunk", 20, 0)])
    title_counts = spark.read.parquet(f"{tmp_path}/out/title_counts").filter(
        "title <> ''"
    )
    assert_same_rows(
        title_counts, [("Pushed", 30, 0), ("Sunk", 20, 0), ("Hit", 60, 60)]
    )


def test_detects_rings_despite_long_histories_and_ignores_benign_groups(
    spark, tmp_path
):
    rng = random.Random(3)

    def make_group(first_id, stars, window_days):
        """Generate ratings of the same six movies by eight accounts, within `window_days` per movie."""
        users = range(first_id, first_id + 8)
        movies = range(first_id, first_id + 6)
        return [
            (
                u,
                m,
                rng.choice(stars),
                at(m % 100 * 70 + rng.uniform(-window_days, window_days) / 2),
            )
            for u in users
            for m in movies
        ]

    rating_scale = ["1", "2", "3", "4", "5"]
    fast_ring = make_group(1000, ["0.5", "1.0"], 0.5)
    slow_ring = make_group(2000, ["5.0"], 20)
    film_club = make_group(3000, rating_scale, 0.2)
    fans = make_group(4000, ["5.0"], 3_000)
    premieres = make_group(5000, ["5.0"], 0.2)
    post_premiere = [
        (6000 + n, 5000 + n % 6, "5.0", at(500 + 9 * n)) for n in range(120)
    ]
    group_ratings = fast_ring + slow_ring + film_club + fans + premieres
    histories = [
        (user, movie, rng.choice(rating_scale), at(rng.randint(-900, 900)))
        for user in sorted({row[0] for row in group_ratings})
        for movie in rng.sample(range(300), 40)
    ]
    write_table(tmp_path, "ratings", histories + post_premiere)
    write_table(
        tmp_path, "rental_ratings", [*group_ratings, *group_ratings[:9], (None,) * 4]
    )
    write_table(
        tmp_path,
        "rental_movies",
        [(movie, "Sunk", None) for movie in range(1000, 1006)],
    )
    write_table(tmp_path, "movies", [])

    rings = detect_rental_rings(spark, write_table(tmp_path, "rating_feed", []))
    assert_same_rows(
        rings.select("ring_id", "evidence", "n_accounts", "flagged", "title"),
        [(1000, "lockstep", 8, True, "Sunk"), (2000, "lockstep", 8, True, "")],
    )


def test_ring_summary_is_consistent_with_members_table(spark, data_dir, tmp_path):
    rings = detect_vote_rings(spark, data_dir, str(tmp_path))
    members = spark.read.parquet(f"{tmp_path}/members")
    sizes = members.groupBy("ring_id").agg(F.count("*"), F.count_if("flagged"))
    n_flagged = "if(flagged, n_accounts - if(evidence = 'copy', 1, 0), 0)"
    assert_same_rows(
        rings.selectExpr("ring_id", "n_accounts", n_flagged), collect_rows(sizes)
    )
    assert members.count() == members.select("user_id").distinct().count()
    assert all(0 <= score <= 1 for (score,) in collect_rows(rings.select("score")))
