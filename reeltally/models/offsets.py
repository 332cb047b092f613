"""Model a rating as the global mean plus user and movie offsets (bias terms)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.numbers import MAX_RATING, MIN_RATING
from reeltally.models.user_blocks import UserBlocks
from reeltally.operators.joins import lookup_join
from reeltally.operators.ratings import highest_ratings, in_range_ratings
from reeltally.sources.scratch import materialize_iteration
from reeltally.sources.tables import replace_table, create_local_dataframe

# Number of sweeps per query plan. Sweeps in the same plan reuse one shuffle of the blocks.
_SWEEPS_PER_CHECKPOINT = 10


@dataclass(frozen=True)
class OffsetModel:
    """Bias model. ``users`` and ``movies`` each hold an id, rating count ``n`` and ``offset``."""

    mean: float
    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        n_sweeps: int,
        damping: float,
        blocks: UserBlocks | None = None,
    ) -> "OffsetModel":
        """Fit movie and user offsets by alternating least squares, given one rating per row.

        Each id is regularized as if it had ``damping`` extra ratings with zero residual, which
        shrinks the offsets of ids with few ratings toward zero. ``ratings`` should be materialized
        unless its ``blocks`` are provided.
        """
        blocks = blocks or UserBlocks.of(ratings)
        n = F.col("n")
        offset = F.col("offset")
        mean = blocks.movies.agg(F.sum("total") / F.sum(n)).first()[0]
        mean = (MIN_RATING + MAX_RATING) / 2 if mean is None else mean

        def solve_offsets(
            counts: np.ndarray, totals: np.ndarray, offset_sums: np.ndarray
        ) -> np.ndarray:
            return (totals - counts * mean - offset_sums) / (counts + damping)

        def solve_user_offsets(
            counts: np.ndarray, totals: np.ndarray, movie_offsets: np.ndarray
        ) -> np.ndarray:
            offset_sums = np.add.reduceat(movie_offsets, np.cumsum(counts) - counts)
            return np.repeat(solve_offsets(counts, totals, offset_sums), counts)

        initial_offset = (F.col("total") - n * mean) / (n + damping)
        movies = blocks.movies.withColumn("offset", initial_offset)
        for n_remaining in range(n_sweeps - 1, 0, -_SWEEPS_PER_CHECKPOINT):
            n_to_run = min(n_remaining, _SWEEPS_PER_CHECKPOINT)
            updated = blocks.sweep(
                movies,
                {"offset": offset},
                solve_user_offsets,
                "totals",
                solve_offsets,
                n_to_run,
            )
            movies = materialize_iteration(movies, updated)
        movies = movies.select("movie_id", "n", "offset")

        residual_sum = F.sum(F.col("rating") - mean - offset)
        users = (
            lookup_join(ratings, movies, "movie_id")
            .groupBy("user_id")
            .agg(
                F.count("*").alias("n"),
                (residual_sum / (F.count("*") + damping)).alias("offset"),
            )
        )
        return cls(mean, users, movies)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``predicted`` column to user-movie pairs. Unknown ids get an offset of zero."""
        scored = pairs.withColumn("predicted", F.lit(self.mean))
        for join_key, offsets in (("user_id", self.users), ("movie_id", self.movies)):
            scored = lookup_join(scored, offsets.select(join_key, "offset"), join_key)
            scored = scored.withColumn(
                "predicted", F.col("predicted") + F.zeroifnull("offset")
            )
            scored = scored.drop("offset")
        clipped = F.least(F.greatest("predicted", F.lit(MIN_RATING)), F.lit(MAX_RATING))
        return scored.withColumn("predicted", clipped)

    def save(self, path: str) -> None:
        spark = self.users.sparkSession
        replace_table(self.users, f"{path}/users")
        replace_table(self.movies, f"{path}/movies")
        replace_table(
            create_local_dataframe(spark, [(self.mean,)], "mean double"), f"{path}/mean"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OffsetModel":
        mean = spark.read.parquet(f"{path}/mean").first().mean
        return cls(
            mean,
            spark.read.parquet(f"{path}/users"),
            spark.read.parquet(f"{path}/movies"),
        )


def compute_debiased_scores(
    ratings: DataFrame,
    n_sweeps: int = 10,
    damping: float = 5,
    expected_rows: int | None = None,
) -> DataFrame:
    """Estimate each movie's rating with user bias removed.

    An approximate ``expected_rows`` avoids a counting pass. It does not affect the scores.
    """
    valid_ratings = in_range_ratings(ratings)
    blocks = UserBlocks.of_highest(valid_ratings, expected_rows)
    model = OffsetModel.fit(highest_ratings(valid_ratings), n_sweeps, damping, blocks)
    return model.movies.select(
        "movie_id",
        F.col("n").alias("n_raters"),
        (F.col("offset") + model.mean).alias("score"),
    )


def compute_rmse(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Compute the RMSE of the predictions and of a baseline using each movie's training mean."""
    movie_means = training.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    baseline = F.coalesce("movie_mean", training.agg(F.avg("rating")).scalar())
    return (
        lookup_join(predictions, movie_means, "movie_id")
        .withColumn("baseline", baseline)
        .agg(
            F.count("*").alias("n_held_out"),
            F.sqrt(F.avg((F.col("predicted") - F.col("rating")) ** 2)).alias("rmse"),
            F.sqrt(F.avg((F.col("baseline") - F.col("rating")) ** 2)).alias(
                "baseline_rmse"
            ),
        )
    )
