"""Select each user's favourite movie and count the favourites per title.

Favourites are selected and counted per movie before titles are joined. The ratings are therefore
shuffled once, partially aggregated to one row per user and partition, and the catalogue join
receives one row per movie regardless of its popularity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.catalogue import with_titles_per_movie, with_titles
from reeltally.operators.ordered import top_per_group
from reeltally.operators.ratings import (
    count_by,
    highest_ratings_partitioned,
    positive_ratings,
)


def preference_sort_key(tie_break: Sequence[str] = ("movie_id",)) -> Column:
    """Build a key that sorts the highest rating first: ``negated`` rating, then the tie-break."""
    return F.struct((-F.col("rating")).alias("negated"), *tie_break)


def pick_favourites(
    ratings: DataFrame,
    positive_only: bool = True,
    per: Sequence[str] = ("user_id",),
    tie_break: Sequence[str] = ("movie_id",),
) -> DataFrame:
    """Return each user's highest rating and its ``tie_break`` columns, taking the smallest on ties.

    With ``positive_only``, only ratings above zero are eligible, and a user without one gets a row
    of nulls. Otherwise any non-null rating is eligible, and a user without one is dropped.
    """
    if positive_only:
        sort_key = F.when(F.col("rating") > 0, preference_sort_key(tie_break))
    else:
        ratings = ratings.filter(F.col("rating").isNotNull())
        sort_key = preference_sort_key(tie_break)
    return (
        ratings.groupBy(*per)
        .agg(F.min(sort_key).alias("best"))
        .select(*per, "best.*")
        .select(*per, *tie_break, (-F.col("negated")).alias("rating"))
    )


def favourites(ratings: DataFrame) -> DataFrame:
    """Return the favourite ``movie_id`` and its ``rating`` for each user with a positive rating."""
    return pick_favourites(positive_ratings(ratings))


def count_fans(ratings: DataFrame) -> DataFrame:
    """Count each movie's ``n_fans`` (users whose favourite it is), omitting movies with none."""
    return count_by(favourites(ratings), "movie_id", "n_fans")


def most_favoured_movies(ratings: DataFrame, n_movies: int) -> list[int]:
    """Return the ids of the movies with the most fans, breaking ties by smallest id."""
    ranked = count_fans(ratings).orderBy(F.desc("n_fans"), "movie_id")
    return [row.movie_id for row in ranked.take(n_movies)]


def count_titles(user_favourites: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ``n_users`` per title, merging movies that share one. Missing titles count as ''."""
    return sum_by_title(
        with_titles_per_movie(count_by(user_favourites, "movie_id", "n_users"), movies)
    )


def sum_by_title(counts: DataFrame) -> DataFrame:
    """Sum ``n_users`` by title."""
    return counts.groupBy("title").agg(F.sum("n_users").alias("n_users"))


def top_titles(title_counts: DataFrame) -> DataFrame:
    """Return the titles with the highest count, excluding the missing-data placeholder ''."""
    non_empty = title_counts.filter(F.col("title") != "")
    return non_empty.filter(
        F.col("n_users") == non_empty.agg(F.max("n_users")).scalar()
    )


def rating_floor_diff(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the users whose outcome changes when zero and negative ratings are also eligible.

    With the rating floor, all of them are counted under ''. Without it they are 'dropped' if they
    have no valid rating, and 'retitled' if their highest-rated movie has a title.
    """
    best = F.min(F.when(F.col("rating").isNotNull(), preference_sort_key()))
    user_favourites = (
        ratings.groupBy("user_id")
        .agg(best["movie_id"].alias("movie_id"), (-best["negated"]).alias("rating"))
        .filter(F.col("rating").isNull() | (F.col("rating") <= 0))
    )
    is_dropped = F.col("rating").isNull()
    return (
        with_titles(user_favourites, movies)
        .filter(is_dropped | (F.col("title") != ""))
        .select(
            "user_id",
            F.when(is_dropped, "dropped").otherwise("retitled").alias("outcome"),
            "movie_id",
            F.when(~is_dropped, F.col("title")).alias("title"),
            "rating",
        )
    )


def top_movies(ratings: DataFrame, movies: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each user's highest-rated movies with their titles, using positive ratings only."""
    order_by = [F.desc("rating"), "movie_id"]
    max_ratings = highest_ratings_partitioned(
        positive_ratings(ratings), "user_id", "movie_id"
    )
    ranked = top_per_group(max_ratings, ["user_id"], order_by, top_n)
    return with_titles(ranked, movies).select(
        "user_id", "place", "movie_id", "title", "rating"
    )
