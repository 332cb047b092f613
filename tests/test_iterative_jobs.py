"""Tests for exact jobs that are hard to express in SQL, against Python reference implementations."""

from collections import Counter
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest

from reeltally.operators import elections
from reeltally.operators.ratings import valid_ratings
from reeltally.plans.catalogue import title_spelling_variants
from reeltally.plans.charts import covering_lineup, favourite_runoff
from reeltally.sources.tables import read_table
from tests.brute_force import group_by_key, one_edit_apart
from tests.helpers import assert_same_rows, select


def test_instant_runoff_matches_reference(spark, data_dir):
    candidates = select(
        data_dir, "SELECT movie_id FROM fans ORDER BY n_fans DESC, movie_id LIMIT 10"
    )
    remaining = {movie for (movie,) in candidates}
    ratings = select(data_dir, "SELECT * FROM highest WHERE rating > 0")
    ballots = group_by_key((user, (-rating, movie)) for user, movie, rating in ratings)
    expected = []
    for round_no in range(1, len(remaining) + 1):
        choices = [
            [m for _, m in sorted(ballot) if m in remaining]
            for ballot in ballots.values()
        ]
        votes = Counter(choice[0] for choice in choices if choice)
        eliminated = min(
            remaining, key=lambda movie, votes=votes: (votes[movie], -movie)
        )
        expected += [
            (round_no, m, votes[m], m == eliminated and len(remaining) > 1)
            for m in remaining
        ]
        remaining.remove(eliminated)
    assert_same_rows(favourite_runoff(spark, data_dir), expected)


def greedy_lineup(data_dir):
    users_by_movie = group_by_key(
        select(data_dir, "SELECT movie_id, user_id FROM likes")
    )
    titles = dict(select(data_dir, "SELECT * FROM titles"))
    selected, covered = [], set()
    while len(selected) < 10 and any(
        users - covered for users in users_by_movie.values()
    ):
        movie = min(
            users_by_movie, key=lambda m: (-len(users_by_movie[m] - covered), m)
        )
        n_new = len(users_by_movie[movie] - covered)
        covered |= users_by_movie[movie]
        selected.append(
            (len(selected) + 1, movie, titles.get(movie, ""), n_new, len(covered))
        )
    return selected


def test_max_coverage_matches_greedy_reference(spark, data_dir):
    assert_same_rows(covering_lineup(spark, data_dir), greedy_lineup(data_dir))


def test_max_coverage_considers_movies_outside_shortlist(spark, odd):
    ratings = read_table(spark, odd, "ratings")
    movies = read_table(spark, odd, "movies")
    selected = elections.select_max_coverage_movies(
        valid_ratings(ratings), movies, shortlist_size=3
    )
    assert_same_rows(selected, greedy_lineup(odd))


def test_spelling_variants_match_reference(spark, data_dir):
    titles = select(
        data_dir, "SELECT DISTINCT title FROM titles WHERE movie_id IS NOT NULL"
    )
    lower = str.maketrans(ascii_uppercase, ascii_lowercase)
    normalised = {
        title: title.replace('"', "").strip(" ").translate(lower) for (title,) in titles
    }
    expected = [
        (a, b, int(normalised[a] != normalised[b]))
        for a, b in combinations(sorted(normalised), 2)
        if normalised[a] == normalised[b]
        or one_edit_apart(normalised[a], normalised[b])
    ]
    assert_same_rows(title_spelling_variants(spark, data_dir), expected)


def test_instant_runoff_rejects_too_many_candidates(spark, odd):
    with pytest.raises(ValueError, match="at most 16"):
        elections.instant_runoff(valid_ratings(read_table(spark, odd, "ratings")), 17)
