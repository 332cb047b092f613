"""Charts and breakdowns of the favourites by genre, decade, year and audience."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.dates import utc_year
from reeltally.functions.numbers import quantize_score
from reeltally.functions.titles import release_decade
from reeltally.operators.catalogue import (
    explode_genres,
    genre_lists,
    with_titles_per_movie,
    with_titles,
)
from reeltally.operators.favourites import count_fans, pick_favourites
from reeltally.operators.joins import lookup_join, separate_hot_keys
from reeltally.operators.ordered import top_overall, top_per_group
from reeltally.operators.ratings import (
    count_raters,
    dated_ratings,
    likes,
    in_range_ratings,
    positive_ratings,
)
from reeltally.sources.scratch import materialize

# The standard normal quantile for a two-sided 95% interval.
_Z_SCORE = 1.96


def genre_chart(ratings: DataFrame, movies: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each genre's top movies by fan count, with their ``share`` of the genre's fans."""
    fans = explode_genres(count_fans(ratings), movies)
    totals = fans.groupBy("genre").agg(F.sum("n_fans").alias("n_genre_fans"))
    chart = top_per_group(fans, ["genre"], [F.desc("n_fans"), "movie_id"], top_n)
    return (
        with_titles(lookup_join(chart, totals, "genre"), movies)
        .withColumn("share", F.col("n_fans") / F.col("n_genre_fans"))
        .select("genre", "place", "movie_id", "title", "n_fans", "share")
    )


def genre_decade_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count fans and favourite movies by genre and decade. A null key marks a subtotal.

    A cube would count a movie once per genre in the subtotals, so each movie is instead exploded
    over its own genres and decade, plus a single null in each dimension.
    """
    subtotal_key = F.lit(None).cast("string")
    genres = F.array_append(F.coalesce("genre_list", F.array(F.lit(""))), subtotal_key)
    return (
        with_titles_per_movie(count_fans(ratings), movies)
        .join(genre_lists(movies), "movie_id", "left")
        .withColumn(
            "decade", F.explode(F.array(release_decade(F.col("title")), subtotal_key))
        )
        .withColumn("genre", F.explode(genres))
        .groupBy("genre", "decade")
        .agg(F.sum("n_fans").alias("n_users"), F.count("*").alias("n_movies"))
    )


def yearly_chart(ratings: DataFrame, movies: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top movies by fan count per UTC rating year, with their previous year's rank.

    The previous rank, even outside the top N, is computed by counting the movies ranked higher.
    This is linear in a year's movie count and avoids a full sort.
    """
    yearly = dated_ratings(positive_ratings(ratings)).withColumn(
        "chart_year", utc_year("rated_at")
    )
    user_favourites = pick_favourites(yearly, per=["user_id", "chart_year"])
    fans = materialize(
        user_favourites.groupBy("chart_year", "movie_id").agg(
            F.count("*").alias("n_fans")
        )
    )
    sort_key = F.struct((-F.col("n_fans")).alias("negated"), "movie_id")
    chart = materialize(top_per_group(fans, ["chart_year"], [sort_key], top_n))

    join_keys = ["chart_year", "movie_id"]
    previous_fans = fans.withColumn("chart_year", F.col("chart_year") + 1)
    charted = previous_fans.join(chart, join_keys, "left_semi").select(
        *join_keys, sort_key.alias("own")
    )
    previous_sort_keys = previous_fans.select("chart_year", sort_key.alias("rival"))
    previous_ranks = (
        lookup_join(previous_sort_keys, charted, "chart_year", "inner")
        .groupBy(*join_keys)
        .agg(F.count_if(F.col("rival") <= F.col("own")).alias("previous_place"))
    )
    return (
        with_titles(chart.join(previous_ranks, join_keys, "left"), movies)
        .withColumn("place", F.col("place").cast("long"))
        .select("chart_year", "place", "movie_id", "title", "n_fans", "previous_place")
    )


def compute_fan_conversion(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the ``share`` of each movie's raters who are its fans, and its Wilson lower bound."""
    p = F.col("share")
    n = F.col("n_raters").cast("double")
    margin = _Z_SCORE * F.sqrt(p * (1 - p) / n + _Z_SCORE**2 / (4 * n * n))
    return (
        with_titles_per_movie(
            count_fans(ratings).join(count_raters(ratings), "movie_id"), movies
        )
        .withColumn("share", F.col("n_fans") / n)
        .withColumn(
            "share_floor", (p + _Z_SCORE**2 / (2 * n) - margin) / (1 + _Z_SCORE**2 / n)
        )
        .select("movie_id", "title", "n_raters", "n_fans", "share", "share_floor")
    )


def weighted_chart(
    ratings: DataFrame, movies: DataFrame, top_n: int = 100, prior_votes: int = 25
) -> DataFrame:
    """Return the top movies by the Bayesian average of each user's latest rating.

    The prior is ``prior_votes`` ratings at the global mean.
    """
    totals = (
        in_range_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("rated_at", "rating"))["rating"].alias("vote"))
        .groupBy("movie_id")
        .agg(F.sum("vote").alias("total"), F.count("*").alias("n_votes"))
    )
    global_mean = totals.agg(F.sum("total") / F.sum("n_votes")).scalar()
    score = (F.col("total") + prior_votes * global_mean) / (
        F.col("n_votes") + prior_votes
    )
    order_by = [quantize_score(F.col("score")).desc(), "movie_id"]
    chart = top_overall(totals.withColumn("score", score), order_by, top_n)
    return with_titles(chart, movies).select(
        "place", "movie_id", "title", "n_votes", "score"
    )


def favourite_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the most common genre among each user's liked movies, and its ``share`` of them.

    The join spreads a user's few likes across partitions, so partial aggregation saves little.
    Instead, likes are shuffled once by user and counted in one sorted window pass. Only hot keys
    (users with too many likes for that) are partially aggregated before the shuffle.
    """
    regular_likes, hot_key_likes = separate_hot_keys(likes(ratings), "user_id")
    count_exprs = {
        "n_bearing": F.count("*"),
        "n_first": F.count_if(F.col("genre_no") == 0),
    }
    genre_window = Window.partitionBy("user_id", "genre").orderBy("genre_no")
    unbounded_window = genre_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    regular_counts = (
        explode_genres(regular_likes, movies, deal_by="user_id")
        .withColumns(
            {name: expr.over(unbounded_window) for name, expr in count_exprs.items()}
        )
        .withColumn("like_no", F.row_number().over(genre_window))
        .filter(F.col("like_no") == 1)
    )
    hot_key_counts = (
        explode_genres(hot_key_likes, movies)
        .groupBy("user_id", "genre")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    return _get_top_genres(regular_counts).unionByName(_get_top_genres(hot_key_counts))


def _get_top_genres(genre_counts: DataFrame) -> DataFrame:
    """Return each user's top genre. ``n_first`` counts a movie only under its first genre."""
    return genre_counts.groupBy("user_id").agg(
        F.min_by("genre", F.struct(-F.col("n_bearing"), "genre")).alias("genre"),
        (F.max("n_bearing") / F.sum("n_first")).alias("share"),
        F.sum("n_first").alias("n_liked"),
        F.count("*").alias("n_genres"),
    )
