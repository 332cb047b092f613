"""Detect rings of accounts that coordinate their votes, and recount favourites without them.

Three kinds of evidence link accounts:

* ``wave``: throwaway accounts that push (rate up) or nuke (rate down) one movie on one day, far
  above its baseline rate;
* ``lockstep``: accounts whose extreme votes go to the same movies on the same days, or that take
  part in the same *bursts*, periods in which a movie is pushed or nuked against its usual ratings.
  Comparing bursts separately prevents a long, normal rating history from masking a ring;
* ``copy``: accounts that give the same movies the same ratings.

Each connected component of linked accounts is a ring. The probability of missing a link is at most
0.1%, regardless of the number of accounts. Accounts that match the same representative account
(``leader``) are not compared with each other.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.dates import utc_date
from reeltally.operators.bursts import BASELINE_DAYS, trailing_baseline_sum
from reeltally.operators.catalogue import with_titles_per_movie
from reeltally.operators.components import connected_components
from reeltally.operators.favourites import favourites
from reeltally.operators.joins import lookup_join, union_labelled
from reeltally.operators.ratings import dated_ratings
from reeltally.operators.sieve import probably_in, sparse_lookup
from reeltally.operators.twins import similar_sets
from reeltally.sources.scratch import materialize

# Extreme vote thresholds: a push is at least PUSH_STARS, and a nuke at most NUKE_STARS.
PUSH_STARS = 4.5
NUKE_STARS = 1.0

# A throwaway account rates at most this many movies, all within this many days.
THROWAWAY_MAX_MOVIES = 2
THROWAWAY_MAX_DAYS = 2

# Minimum wave size: in accounts, as a multiple of the baseline, and as a share of the day's votes.
WAVE_MIN_ACCOUNTS = 10
WAVE_FACTOR = 5
WAVE_SHARE = 0.2

# A burst needs this many votes in one direction, within one of these windows (days on each side).
BURST_MIN_VOTES = 4
BURST_WINDOW_DAYS = (3, 45)

# Minimum share of the movie's votes in the window: absolute, and relative to the share outside it.
BURST_MIN_SHARE = 0.6
BURST_MIN_CONTRAST = 2

# Minimum vote counts and Jaccard similarity required to infer lockstep voting or copying.
LOCKSTEP_MIN_VOTES = 4
COPIED_MIN_VOTES = 8
MIN_JACCARD = 0.6

# The timing score halves when the vote dates have a standard deviation of this many days.
TIMING_HALF_LIFE_DAYS = 7

# Rings that score at least this are flagged, and their accounts are excluded from the recount.
FLAG_SCORE = 0.7


class Rings(NamedTuple):
    """``scores`` has a row per ring; ``members`` has each ``user_id``, its ring and ``flagged``.

    All accounts of a flagged ring are flagged, with one exception: where copying is the only
    evidence, the account that votes first may be a legitimate user who is being copied.
    """

    scores: DataFrame
    members: DataFrame


def find_rings(ratings: DataFrame) -> Rings:
    """Link accounts into rings, each identified by its smallest user id, and score the rings.

    The ``score``, from 0 to 1, is the geometric mean of ``overlap`` (the share of the ring's votes
    on movies rated by more than one member), and the rating ``agreement`` and ``timing`` proximity
    of those votes. ``movie_id`` is the movie on which the ring has the most impact. Accounts
    linked by bursts are scored only on their votes within bursts.
    """
    rating = F.col("rating")
    votes = materialize(
        dated_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(
            F.max("rating").alias("rating"),
            F.min(utc_date("rated_at")).alias("rated_on"),
        )
        .withColumn(
            "aim",
            F.when(rating >= PUSH_STARS, "push").when(rating <= NUKE_STARS, "sink"),
        )
    )
    extreme_votes = votes.filter(F.col("aim").isNotNull())
    bursts = materialize(_detect_bursts(votes))
    burst_votes = materialize(
        sparse_lookup(extreme_votes, bursts, ["movie_id", "rated_on", "aim"], "inner")
    )
    burst_links = materialize(
        _similarity_links(burst_votes, ["movie_id", "rush", "aim"], LOCKSTEP_MIN_VOTES)
    )
    same_day_links = _similarity_links(
        extreme_votes, ["movie_id", "rated_on", "aim"], LOCKSTEP_MIN_VOTES
    )
    links_by_evidence = {
        "wave": _wave_links(votes),
        "lockstep": same_day_links.union(burst_links),
        "copy": _similarity_links(votes, ["movie_id", "rating"], COPIED_MIN_VOTES),
    }
    links = materialize(union_labelled(links_by_evidence, "evidence"))

    members = connected_components(links.select("user_id", "leader")).toDF(
        "user_id", "ring_id"
    )
    evidence = (
        lookup_join(links, members, "user_id")
        .groupBy("ring_id")
        .agg(
            F.array_join(F.sort_array(F.collect_set("evidence")), ",").alias("evidence")
        )
    )
    burst_users = burst_links.select(
        F.explode(F.array("user_id", "leader")).alias("user_id")
    ).distinct()
    candidate_votes = probably_in(votes, members, "user_id")
    votes_to_score = lookup_join(
        candidate_votes, burst_users, "user_id", "left_anti"
    ).unionByName(
        lookup_join(burst_votes, burst_users, "user_id", "left_semi").drop("rush")
    )
    ring_votes = materialize(lookup_join(votes_to_score, members, "user_id", "inner"))
    scores = evidence.join(_ring_account_stats(ring_votes), "ring_id").join(
        _score_rings(ring_votes), "ring_id"
    )
    scores = materialize(scores)

    is_copy_source = (F.col("evidence") == "copy") & (
        F.col("user_id") == F.col("first_voter")
    )
    members = lookup_join(members, scores, "ring_id").select(
        "user_id", "ring_id", (F.col("flagged") & ~is_copy_source).alias("flagged")
    )
    return Rings(scores, members)


def recount_without_flagged(
    members: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Count favourites per title for all users (``n_users``) and unflagged (``n_clean_users``)."""
    per_movie = (
        favourites(ratings)
        .join(members.filter("flagged"), "user_id", "left")
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_fans"), F.count("ring_id").alias("n_in_rings"))
    )
    return (
        with_titles_per_movie(per_movie, movies)
        .groupBy("title")
        .agg(
            F.sum("n_fans").alias("n_users"),
            F.sum(F.col("n_fans") - F.col("n_in_rings")).alias("n_clean_users"),
        )
    )


def _wave_links(votes: DataFrame) -> DataFrame:
    is_throwaway = (F.count("*") <= THROWAWAY_MAX_MOVIES) & (
        F.date_diff(F.max("rated_on"), F.min("rated_on")) <= THROWAWAY_MAX_DAYS
    )
    throwaway_users = (
        votes.groupBy("user_id")
        .agg(is_throwaway.alias("throwaway"))
        .filter("throwaway")
    )
    extreme_votes = votes.filter(F.col("aim").isNotNull())
    suspect_votes = materialize(
        sparse_lookup(
            extreme_votes, materialize(throwaway_users), "user_id", "left_semi"
        )
    )

    day_keys = ["movie_id", "rated_on"]
    n_accounts = F.col("n_accounts")
    spikes = materialize(
        suspect_votes.groupBy(*day_keys, "aim")
        .agg(F.count("*").alias("n_accounts"), F.min("user_id").alias("leader"))
        .withColumn(
            "usual",
            trailing_baseline_sum("n_accounts", "movie_id", "aim") / BASELINE_DAYS,
        )
        .filter(
            (n_accounts >= WAVE_MIN_ACCOUNTS)
            & (n_accounts >= F.col("usual") * WAVE_FACTOR)
        )
    )
    daily_counts = (
        probably_in(votes, spikes, day_keys)
        .groupBy(*day_keys)
        .agg(F.count("*").alias("n_votes"))
    )
    waves = spikes.join(daily_counts, day_keys).filter(
        n_accounts >= F.col("n_votes") * WAVE_SHARE
    )
    return lookup_join(suspect_votes, waves, [*day_keys, "aim"], "inner").select(
        "user_id", "leader"
    )


def _detect_bursts(votes: DataFrame) -> DataFrame:
    """Return each movie, day and direction (``aim``) in a burst, with its start date as ``rush``.

    Film clubs (whose ratings vary) and premiere audiences (who agree with later viewers) do not
    trigger a burst. Windows hold one row per day and direction, so the date range bounds them.
    """
    day = F.unix_date("rated_on")
    direction_window = Window.partitionBy("movie_id", "aim").orderBy(day)
    max_radius = F.greatest(
        *[F.when(_is_burst(radius), radius) for radius in BURST_WINDOW_DAYS]
    )
    continues_burst = day - F.lag(day).over(direction_window) <= F.col("reach")
    return (
        votes.groupBy("movie_id", "rated_on", "aim")
        .agg(F.count("*").alias("n_votes"))
        .repartition("movie_id")
        .withColumn("reach", max_radius)
        .dropna(subset=["aim", "reach"])
        .withColumn(
            "opening", F.when(continues_burst, None).otherwise(F.col("rated_on"))
        )
        .select(
            "movie_id",
            "rated_on",
            "aim",
            F.max("opening").over(direction_window).alias("rush"),
        )
    )


def _is_burst(radius: int) -> Column:
    """Test same-direction votes within ``radius`` days against burst minimums and prior volume."""

    def count_votes(start: int, end: int, *group_cols: str) -> Column:
        day_window = Window.partitionBy("movie_id", *group_cols).orderBy(
            F.unix_date("rated_on")
        )
        return F.zeroifnull(F.sum("n_votes").over(day_window.rangeBetween(start, end)))

    all_time = Window.unboundedPreceding, Window.unboundedFollowing
    n_same_direction = count_votes(-radius, radius, "aim")
    n_total = count_votes(-radius, radius)
    n_preceding = count_votes(
        -radius - WAVE_FACTOR * (2 * radius + 1), -radius - 1, "aim"
    )
    baseline_share = (count_votes(*all_time, "aim") - n_same_direction) / (
        count_votes(*all_time) - n_total + BURST_MIN_VOTES
    )
    min_share = F.greatest(F.lit(BURST_MIN_SHARE), BURST_MIN_CONTRAST * baseline_share)
    return n_same_direction >= F.greatest(
        F.lit(BURST_MIN_VOTES), n_preceding, min_share * n_total
    )


def _similarity_links(
    votes: DataFrame, feature_cols: list[str], min_votes: int
) -> DataFrame:
    items = votes.select("user_id", F.xxhash64(*feature_cols).alias("item"))
    user_leaders, pairs = similar_sets(items, min_votes, MIN_JACCARD, only_connect=True)
    non_leaders = user_leaders.filter(F.col("user_id") != F.col("leader"))
    return non_leaders.select("user_id", "leader").union(
        pairs.select("leader_b", "leader_a")
    )


def _ring_account_stats(ring_votes: DataFrame) -> DataFrame:
    """Return each ring's ``n_accounts`` and ``first_voter``, the user with the lowest mean lag."""
    keys = ["ring_id", "movie_id"]
    first_vote_dates = ring_votes.groupBy(*keys).agg(
        F.min("rated_on").alias("opened_on")
    )
    return (
        lookup_join(ring_votes, first_vote_dates, keys)
        .groupBy("ring_id", "user_id")
        .agg(F.avg(F.date_diff("rated_on", "opened_on")).alias("lag"))
        .groupBy("ring_id")
        .agg(
            F.count("*").alias("n_accounts"),
            F.min_by("user_id", F.struct("lag", "user_id")).alias("first_voter"),
        )
    )


def _score_rings(ring_votes: DataFrame) -> DataFrame:
    per_movie = ring_votes.groupBy("ring_id", "movie_id").agg(
        F.count("*").alias("n"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_pop("rating").alias("star_scatter"),
        F.stddev_pop(F.unix_date("rated_on")).alias("day_scatter"),
        F.min("rated_on").alias("first_day"),
        F.max("rated_on").alias("last_day"),
    )
    n_shared = F.when(F.col("n") > 1, F.col("n")).otherwise(0)

    def average_over_shared_votes(value: Column) -> Column:
        return F.try_divide(F.sum(n_shared * value), F.sum(n_shared))

    impact = F.col("n") * F.abs(F.col("mean_rating") - (PUSH_STARS + NUKE_STARS) / 2)
    target_movie = F.max(F.struct(F.round(impact, 6), "movie_id", "mean_rating"))
    timing_score = F.pow(0.5, F.col("day_scatter") / TIMING_HALF_LIFE_DAYS)
    return (
        per_movie.groupBy("ring_id")
        .agg(
            F.sum("n").alias("n_votes"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            (F.sum(n_shared) / F.sum("n")).alias("overlap"),
            average_over_shared_votes(
                F.greatest(1 - F.col("star_scatter"), F.lit(0))
            ).alias("agreement"),
            average_over_shared_votes(timing_score).alias("timing"),
            target_movie["movie_id"].alias("movie_id"),
            target_movie["mean_rating"].alias("mean_rating"),
        )
        .withColumn(
            "score", F.cbrt(F.col("overlap") * F.col("agreement") * F.col("timing"))
        )
        .withColumn("flagged", F.col("score") >= FLAG_SCORE)
    )
