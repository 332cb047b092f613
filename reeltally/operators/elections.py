"""Choose among the top movies by pairwise comparison, instant runoff or maximum coverage.

Each job aggregates the ratings to counts whose size depends only on the number of candidates.
Nothing larger than these counts is ever collected to the driver.
"""

from itertools import combinations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reeltally.operators.catalogue import with_titles
from reeltally.operators.favourites import most_favoured_movies, preference_sort_key
from reeltally.operators.joins import lookup_join
from reeltally.operators.ratings import (
    count_by,
    highest_ratings,
    likes,
    positive_ratings,
)
from reeltally.sources.scratch import materialize, release, materialize_iteration
from reeltally.sources.tables import create_local_dataframe

# A runoff's tally has up to n * 2^(n-1) rows for n candidates.
_MAX_CANDIDATES = 16

# Each shortlisted movie takes one bit of a signed 64-bit bitmask.
_MAX_SHORTLIST = 63


def head_to_head(ratings: DataFrame, n_candidates: int = 20) -> DataFrame:
    """Count preferences for each pair of the most favoured movies among users who rated both."""
    candidates = sorted(most_favoured_movies(ratings, n_candidates))
    user_ratings = F.sort_array(F.collect_list(F.struct("movie_id", "rating")))
    rating_diff = F.col("a.rating") - F.col("b.rating")
    preference_counts = (
        highest_ratings(ratings.filter(F.col("movie_id").isin(candidates)))
        .groupBy("user_id")
        .agg(user_ratings.alias("card"))
        .select("card", F.posexplode("card").alias("position", "b"))
        .select(F.explode(F.slice("card", 1, F.col("position"))).alias("a"), "b")
        .groupBy(
            F.col("a.movie_id").alias("movie_a"), F.col("b.movie_id").alias("movie_b")
        )
        .agg(
            F.count_if(rating_diff > 0).alias("n_prefer_a"),
            F.count_if(rating_diff < 0).alias("n_prefer_b"),
            F.count_if(rating_diff == 0).alias("n_equal"),
        )
    )
    pairs = create_local_dataframe(
        ratings.sparkSession,
        list(combinations(candidates, 2)),
        "movie_a bigint, movie_b bigint",
    )
    return pairs.join(preference_counts, ["movie_a", "movie_b"], "left").fillna(0)


def instant_runoff(ratings: DataFrame, n_candidates: int = 10) -> DataFrame:
    """Return the vote counts for each round of an instant runoff among the most favoured movies.

    A user votes for a candidate exactly when all those they rank higher are eliminated. One pass
    counts users by candidate and set of higher-ranked candidates, and every round is computed from
    that tally.
    """
    if n_candidates > _MAX_CANDIDATES:
        raise ValueError(f"a runoff takes at most {_MAX_CANDIDATES} candidates")
    candidates = most_favoured_movies(ratings, n_candidates)
    tally = (
        highest_ratings(
            positive_ratings(ratings).filter(F.col("movie_id").isin(candidates))
        )
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(preference_sort_key()))["movie_id"].alias(
                "ballot"
            )
        )
        .select("ballot", F.posexplode("ballot").alias("position", "movie_id"))
        .groupBy("movie_id", F.sort_array(F.slice("ballot", 1, F.col("position"))))
        .count()
        .collect()
    )

    rows, remaining = [], set(candidates)
    for round_no in range(1, len(candidates) + 1):
        votes = dict.fromkeys(remaining, 0)
        for movie_id, higher_ranked, n_users in tally:
            if movie_id in remaining and remaining.isdisjoint(higher_ranked):
                votes[movie_id] += n_users
        last_place = min(sorted(remaining, reverse=True), key=votes.get)
        eliminated = last_place if len(remaining) > 1 else None
        rows += [
            (round_no, movie_id, n, movie_id == eliminated)
            for movie_id, n in votes.items()
        ]
        remaining.remove(last_place)
    schema = "round_no int, movie_id bigint, n_votes bigint, eliminated boolean"
    return create_local_dataframe(ratings.sparkSession, rows, schema)


def select_max_coverage_movies(
    ratings: DataFrame,
    movies: DataFrame,
    max_movies: int = 10,
    shortlist_size: int = _MAX_SHORTLIST,
) -> DataFrame:
    """Greedily select the movies liked by the most users who are not yet covered.

    Movies are selected from a shortlist for as long as that provably matches the full greedy
    search, so the likes are normally shuffled once rather than once per selected movie.
    """
    if not 1 <= shortlist_size <= _MAX_SHORTLIST:
        raise ValueError(f"a shortlist holds 1 to {_MAX_SHORTLIST} movies")
    uncovered = materialized = likes(ratings)
    rows, n_covered = [], 0
    while len(rows) < max_movies:
        uncovered = materialized = materialize_iteration(materialized, uncovered)
        selected = _greedy_select_from_candidates(
            uncovered, max_movies - len(rows), shortlist_size
        )
        if not selected:
            break
        for movie in selected:
            n_covered += movie.gain
            rows.append((len(rows) + 1, movie.movie_id, movie.gain, n_covered))
        covered = uncovered.filter(
            F.col("movie_id").isin([movie.movie_id for movie in selected])
        )
        uncovered = lookup_join(
            uncovered, covered.select("user_id"), "user_id", "left_anti"
        )

    schema = "place int, movie_id bigint, n_new_users bigint, n_covered bigint"
    result = with_titles(
        create_local_dataframe(ratings.sparkSession, rows, schema), movies
    )
    return result.select("place", "movie_id", "title", "n_new_users", "n_covered")


def _greedy_select_from_candidates(
    uncovered: DataFrame, max_movies: int, shortlist_size: int
) -> list[Row]:
    """Greedily select from the most liked movies until one outside the shortlist might rank higher.

    Marginal gains never increase, so the initial gain of the best excluded movie is an upper bound
    for all excluded movies.
    """
    order_by = [F.desc("gain"), "movie_id"]
    ranked = (
        count_by(uncovered, "movie_id", "gain")
        .orderBy(*order_by)
        .take(shortlist_size + 1)
    )
    shortlist = [row.movie_id for row in ranked[:shortlist_size]]
    ids = F.lit(shortlist).cast("array<bigint>")
    mask_counts = materialize(
        uncovered.filter(F.col("movie_id").isin(shortlist))
        .withColumn(
            "position", F.array_position(ids, F.col("movie_id")).cast("int") - 1
        )
        .groupBy("user_id")
        .agg(F.bit_or(F.expr("shiftleft(1L, position)")).alias("taste"))
        .groupBy("taste")
        .count()
    )
    masks_by_movie = mask_counts.select(
        "*", F.posexplode(ids).alias("position", "movie_id")
    ).filter(F.getbit("taste", "position") == 1)

    selected, selected_mask = [], 0
    while len(selected) < max_movies:
        best = (
            masks_by_movie.filter(F.col("taste").bitwiseAND(selected_mask) == 0)
            .groupBy("movie_id", "position")
            .agg(F.sum("count").alias("gain"))
            .orderBy(*order_by)
            .first()
        )
        if best is None or any(
            _ranks_higher(excluded, best) for excluded in ranked[shortlist_size:]
        ):
            break
        selected.append(best)
        selected_mask |= 1 << best.position
    release(mask_counts)
    return selected


def _ranks_higher(left: Row, right: Row) -> bool:
    return (-left.gain, left.movie_id) < (-right.gain, right.movie_id)
