"""Tests that approximate and randomised results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reeltally.operators.estimates import PERCENTILES, audiences, frequent_favourites
from reeltally.plans import estimates
from reeltally.plans.favourites import favourite_random_pick
from tests.brute_force import group_by_key
from tests.helpers import assert_same_rows, collect_rows, select, write_table

TITLE_FANS_SQL = "SELECT title, count(*) FROM favourites GROUP BY title"


def assert_frequent_titles(estimated, exact):
    error_bound = 0.001 * sum(exact.values())
    assert {
        title for title, n in exact.items() if n >= 2 * error_bound
    } <= estimated.keys()
    for title, estimate in estimated.items():
        assert exact[title] >= error_bound
        assert abs(estimate - exact[title]) <= error_bound


def test_top_favourites(spark, data_dir):
    estimated = dict(collect_rows(estimates.approx_top_favourites(spark, data_dir)))
    assert_frequent_titles(estimated, dict(select(data_dir, TITLE_FANS_SQL)))


def test_top_favourites_when_cardinality_exceeds_sketch_capacity(spark):
    movie_id = F.when(F.col("id") % 2 == 0, F.floor(F.sqrt("id"))).otherwise(
        F.col("id")
    )
    ratings = spark.range(150_000).select("id", movie_id, F.lit(5.0))
    ratings = ratings.toDF("user_id", "movie_id", "rating")
    movies = ratings.select("movie_id", F.col("movie_id").cast("string").alias("title"))
    exact = Counter(str(i if i % 2 else math.isqrt(i)) for i in range(150_000))
    estimated = dict(collect_rows(frequent_favourites(ratings, movies)))
    assert len(estimated) > 50
    assert_frequent_titles(estimated, exact)


def exact_audiences(data_dir, period):
    rows = select(
        data_dir,
        f"""SELECT genre, {period}, count(*), count(DISTINCT user_id)
            FROM valid JOIN genres USING (movie_id) WHERE rated_at IS NOT NULL GROUP BY ALL""",
    )
    return {
        (g, p): (n, pytest.approx(n_users, rel=0.05, abs=2))
        for g, p, n, n_users in rows
    }


def test_genre_audiences_and_stored_sketches_are_within_tolerance(
    spark, data_dir, tmp_path
):
    def collect_by_key(df):
        return {row[:2]: row[2:] for row in collect_rows(df)}

    result = estimates.approx_genre_audience(spark, data_dir, str(tmp_path))
    yearly = exact_audiences(data_dir, "year(rated_at)::VARCHAR")
    assert collect_by_key(result) == yearly | exact_audiences(data_dir, "'all'")

    sketches = spark.read.parquet(f"{tmp_path}/audience_sketches")
    recent = audiences(sketches, F.col("year") >= 2022)
    assert collect_by_key(recent) == exact_audiences(data_dir, "year(rated_at) >= 2022")


def test_activity_percentiles(spark, data_dir):
    queries = {
        "movies_per_user": "SELECT count(*) FROM highest GROUP BY user_id",
        "raters_per_movie": "SELECT count(*) FROM highest GROUP BY movie_id",
        "fans_per_movie": "SELECT n_fans FROM fans",
    }
    counts = {
        name: sorted(n for (n,) in select(data_dir, sql))
        for name, sql in queries.items()
    }
    rows = collect_rows(estimates.approx_activity_quantiles(spark, data_dir))
    expected = [
        (name, pct, len(counts[name]))
        for name in counts
        if counts[name]
        for pct in PERCENTILES
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for metric, pct, n_values, value in rows:
        assert value in counts[metric]
        assert 100 * bisect_left(counts[metric], value) <= (pct + 0.1) * n_values
        assert 100 * bisect_right(counts[metric], value) >= (pct - 0.1) * n_values


@pytest.mark.parametrize("seed", [0, 1])
def test_sampled_counts(spark, data_dir, seed):
    exact = dict(select(data_dir, TITLE_FANS_SQL))
    rows = collect_rows(estimates.sampled_favourite_counts(spark, data_dir, seed))
    assert all(title in exact and estimate == 10 * n for title, n, estimate in rows)
    sampled = Counter({title: n for title, n, _ in rows})
    checks = [(sampled[title], n) for title, n in exact.items()]
    for n_sampled, n in [*checks, (sampled.total(), sum(exact.values()))]:
        assert n_sampled <= n
        assert abs(n_sampled - n / 10) <= 1.8 * math.sqrt(n) + 3


def test_random_pick_breaks_ties_uniformly(spark, data_dir):
    tied = group_by_key(
        select(
            data_dir,
            """SELECT {'user': user_id, 'rating': rating}, highest.movie_id
               FROM highest JOIN favourites USING (user_id, rating)""",
        )
    )
    picks = collect_rows(favourite_random_pick(spark, data_dir))
    assert {(u, r): n for u, _, r, n in picks} == {
        key: len(ids) for key, ids in tied.items()
    }
    assert all(movie in tied[user, rating] for user, movie, rating, _ in picks)
    probs = [1 / len(ids) for ids in tied.values()]
    for extremum in (min, max):
        n_extreme = sum(
            movie == extremum(tied[user, rating]) for user, movie, rating, _ in picks
        )
        assert (
            abs(n_extreme - sum(probs))
            <= 5 * math.sqrt(sum(p * (1 - p) for p in probs)) + 3
        )


def test_random_pick_depends_on_seed_not_row_order_or_duplicates(spark, tmp_path):
    ratings = [(user, movie, "5.0", None) for user in range(50) for movie in range(4)]
    clean_dir = write_table(tmp_path / "plain", "ratings", ratings)
    noisy_dir = write_table(
        tmp_path / "noisy", "ratings", ratings[::-1] + ratings[::4] * 5
    )
    picks = sorted(collect_rows(favourite_random_pick(spark, clean_dir)))
    assert sorted(collect_rows(favourite_random_pick(spark, noisy_dir))) == picks
    assert (
        sorted(collect_rows(favourite_random_pick(spark, clean_dir, seed=1))) != picks
    )
