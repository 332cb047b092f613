"""Infer a movie's genre from the other movies that its audience rated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.numbers import floor_divide
from reeltally.operators.catalogue import genre_lists
from reeltally.operators.joins import lookup_join
from reeltally.operators.ordered import top_per_group
from reeltally.operators.ratings import count_by
from reeltally.sources.scratch import materialize

# Weights are fixed-point integers with this scale, so a movie's own labels can be subtracted from a
# sum exactly. Floating point would leave rounding error.
_VOTE_SCALE = 100_000

# Added to each user's total weight, so that a single other movie does not get a full vote.
_SMOOTHING = 30_000


def infer_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Predict a genre for every rated movie without using its own genres (leave-one-out).

    Each rater splits one vote across the genres of their other movies. Niche movies say more about
    preferences than popular ones, so movies are weighted by ``1 / sqrt(n_raters)``. Returns
    ``movie_id``, ``n_raters``, the catalogue's ``genre_list`` and ``predicted_genre``.
    """
    labels = materialize(genre_lists(movies))
    interactions = materialize(ratings.select("user_id", "movie_id").distinct())
    movie_features = materialize(
        count_by(interactions, "movie_id", "n_raters")
        .withColumn("weight", F.ceil(_VOTE_SCALE / F.sqrt("n_raters")))
        .join(labels, "movie_id", "left")
    )
    histories = lookup_join(interactions, movie_features, "movie_id")

    # The null-genre row holds the total weight of the user's history.
    genre_weights = materialize(
        histories.withColumn("genre", F.explode(F.array_append(_genres(), F.lit(None))))
        .groupBy("user_id", "genre")
        .agg(F.sum("weight").alias("in_genre"))
    )
    totals = genre_weights.filter(F.col("genre").isNull()).select(
        "user_id", F.col("in_genre").alias("all")
    )
    genre_weights = materialize(
        lookup_join(genre_weights.dropna(subset="genre"), totals, "user_id")
    )

    own_weight = F.when(
        F.array_contains(_genres(), F.col("genre")), F.col("weight")
    ).otherwise(0)
    vote = floor_divide(
        (F.col("in_genre") - own_weight) * _VOTE_SCALE,
        F.col("all") - F.col("weight") + _SMOOTHING,
    )
    top_genres = (
        lookup_join(histories, genre_weights, "user_id", "inner")
        .groupBy("movie_id", "genre")
        .agg(F.sum(vote).alias("votes"))
        .filter(F.col("votes") > 0)
        .groupBy("movie_id")
        .agg(F.min_by("genre", F.struct(-F.col("votes"), "genre")).alias("winner"))
    )
    return movie_features.join(top_genres, "movie_id", "left").select(
        "movie_id",
        "n_raters",
        "genre_list",
        F.coalesce("winner", _default_genre(labels)).alias("predicted_genre"),
    )


def compute_miss_rates(predictions: DataFrame, min_raters: int = 20) -> DataFrame:
    """Compute miss rates on labelled movies for the predictions and a most-frequent baseline."""
    eval_df = predictions.filter(
        F.col("genre_list").isNotNull() & (F.col("n_raters") >= min_raters)
    )
    genre_counts = (
        eval_df.select(F.explode("genre_list").alias("genre")).groupBy("genre").count()
    )
    n_baseline_hits = genre_counts.agg(F.max("count")).scalar()
    n_hits = F.count_if(F.array_contains("genre_list", F.col("predicted_genre")))
    return eval_df.agg(F.count("*").alias("n_movies"), n_hits.alias("n_hits")).select(
        "n_movies",
        (1 - F.try_divide("n_hits", "n_movies")).alias("miss_rate"),
        (1 - F.try_divide(n_baseline_hits, "n_movies")).alias("baseline_miss_rate"),
    )


def _genres() -> Column:
    return F.coalesce("genre_list", F.array())


def _default_genre(labels: DataFrame) -> Column:
    """Return the fallback genre for a movie with no votes, using only other movies' labels.

    The catalogue is hashed into two folds. The fallback is the most frequent genre in the other
    fold or, if that fold has no genres, a genre of some other movie.
    """
    fold = F.pmod(F.xxhash64("movie_id"), F.lit(2))
    counts = labels.select(fold.alias("half"), F.explode("genre_list").alias("genre"))
    counts = counts.groupBy("half", "genre").count()
    top_genres = top_per_group(
        counts, ["half"], [F.desc("count"), "genre"], 1
    ).collect()
    samples = (
        labels.select("movie_id", F.col("genre_list")[0]).orderBy("movie_id").take(2)
    )
    return F.coalesce(
        *[F.when(fold != row.half, row.genre) for row in top_genres],
        *[F.when(F.col("movie_id") != movie_id, genre) for movie_id, genre in samples],
        F.lit(None).cast("string"),
    )
