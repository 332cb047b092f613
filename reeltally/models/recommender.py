"""Item-based collaborative filtering for top-N recommendations (Deshpande and Karypis, 2004)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally import settings
from reeltally.functions.numbers import LIKE_THRESHOLD
from reeltally.operators.co_ratings import both_ways
from reeltally.operators.joins import repartition_by_row_count, lookup_join
from reeltally.operators.ordered import explode_range, add_row_number, top_per_group
from reeltally.operators.ratings import count_by
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import replace_table

# Pseudo-count added to each movie's like count to shrink scores with little support.
_SHRINKAGE = 20


@dataclass(frozen=True)
class Recommender:
    """Item-based recommender whose two tables scale with the catalogue size only.

    ``neighbours`` maps each ``movie_id`` to its top ``other_movie_id`` values with a ``score``, the
    fraction of its likes paired with the other movie. ``popularity`` holds every rated movie's
    ``rank`` by like count and a ``score``, the fraction of all users who like it.
    """

    neighbours: DataFrame
    popularity: DataFrame

    @classmethod
    def fit(
        cls, training: DataFrame, n_neighbours: int = 10, min_common: int = 2
    ) -> "Recommender":
        """Fit the model on materialized ratings with one row per user and movie.

        Each liked movie is paired only with the user's top-rated movie, with ties broken by hash.
        Every like contributes, and the cost stays linear in the number of likes per user.
        """
        is_liked = F.col("rating") >= LIKE_THRESHOLD
        n_users = training.select("user_id").distinct().count()
        n_likes = F.count_if(is_liked).alias("n_likes")
        like_counts = materialize(training.groupBy("movie_id").agg(n_likes))
        ranked = add_row_number(
            like_counts, "rank", [], [-F.col("n_likes"), "movie_id"]
        )
        popularity = ranked.select(
            "movie_id", "rank", (F.col("n_likes") / n_users).alias("score")
        )

        liked = training.filter(is_liked)
        top_movie = F.max_by(
            "movie_id", F.struct("rating", F.xxhash64("user_id", "movie_id"))
        )
        pair_cols = ["movie_id", "best_id"]
        pairs = (
            lookup_join(
                liked,
                liked.groupBy("user_id").agg(top_movie.alias("best_id")),
                "user_id",
            )
            .filter(F.col("movie_id") != F.col("best_id"))
            .groupBy(
                F.least(*pair_cols).alias("movie_a"),
                F.greatest(*pair_cols).alias("movie_b"),
            )
            .agg(F.count("*").alias("n_common"))
            .filter(F.col("n_common") >= min_common)
        )
        scored = lookup_join(both_ways(pairs), like_counts, "movie_id").withColumn(
            "score", F.col("n_common") / (F.col("n_likes") + _SHRINKAGE)
        )
        top = top_per_group(
            scored, ["movie_id"], [F.desc("score"), "other_movie_id"], n_neighbours
        )
        return cls(top.select("movie_id", "other_movie_id", "score"), popularity)

    def suggest(
        self, users: DataFrame, history: DataFrame, top_n: int = 10
    ) -> DataFrame:
        """Return the ``top_n`` movies per ``user_id``, excluding those in the user's ``history``.

        Candidates are the neighbours of the user's likes plus the most popular movies. A user with
        n ratings gets the first n + ``top_n`` popular movies, so enough remain after filtering.
        The cost is linear in the history; no user is scored against the whole catalogue. Each task
        scores a bounded number of candidates, and users with long histories are salted.
        """
        max_neighbours = (
            count_by(self.neighbours, "movie_id", "n").agg(F.max("n")).first()[0] or 0
        )
        n_related = (
            max_neighbours * F.count_if(F.col("rating") >= LIKE_THRESHOLD)
        ).alias("n_offers")
        movie_salt_counts = _compute_salt_counts(
            history.groupBy("movie_id").agg(n_related), "movie_id"
        )
        counts = history.groupBy("user_id").agg(
            F.count("*").alias("n_rated"), n_related
        )
        activity = materialize(
            users.join(counts, "user_id", "left")
            .fillna(0, ["n_rated", "n_offers"])
            .withColumn("n_offers", F.col("n_offers") + 2 * F.col("n_rated") + top_n)
        )
        n_users, n_candidates = activity.agg(
            F.count("*"), F.zeroifnull(F.sum("n_offers"))
        ).first()

        history = lookup_join(history, users, "user_id", "left_semi")
        related = self._related(
            history.filter(F.col("rating") >= LIKE_THRESHOLD),
            movie_salt_counts,
            n_candidates,
        )
        popular = self._popular(activity.select("user_id", "n_rated"), top_n)
        candidates = (
            popular.select("user_id", "movie_id", "score")
            .union(related.select("user_id", "other_movie_id", "score"))
            .union(history.select("user_id", "movie_id", F.lit(None)))
        )
        candidates = _with_salt(
            candidates, _compute_salt_counts(activity, "user_id"), "user_id", "movie_id"
        )
        scored = (
            repartition_by_row_count(candidates, n_candidates, "user_id", "lane")
            .groupBy("user_id", "lane", "movie_id")
            .agg(
                F.sum("score").alias("score"),
                F.bool_or(F.col("score").isNull()).alias("rated"),
            )
            .filter(~F.col("rated"))
        )
        order_by = [F.desc("score"), "movie_id"]
        top_per_salt = top_per_group(scored, ["user_id", "lane"], order_by, top_n)
        top_per_salt = repartition_by_row_count(
            top_per_salt.drop("place", "lane"), n_users * top_n, "user_id"
        )
        top_per_user = top_per_group(top_per_salt, ["user_id"], order_by, top_n)
        return top_per_user.select("user_id", "place", "movie_id", "score")

    def _related(
        self, liked: DataFrame, salt_counts: DataFrame, n_candidates: int
    ) -> DataFrame:
        """Join each like to its neighbours. Partitions are sized by output rows, not input rows."""
        join_keys = ["movie_id", "lane"]
        all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("n_lanes", F.lit(1)) - 1))
        neighbours = lookup_join(self.neighbours, salt_counts, "movie_id").withColumn(
            "lane", all_salts
        )
        liked = _with_salt(liked, salt_counts, "movie_id", "user_id")
        return repartition_by_row_count(liked, n_candidates, *join_keys).join(
            repartition_by_row_count(neighbours, n_candidates, *join_keys), join_keys
        )

    def _popular(self, activity: DataFrame, top_n: int) -> DataFrame:
        """Return the ``n_rated + top_n`` most popular movies for each user.

        The top ranks are broadcast, so only the rarely needed tail ranks are shuffled.
        """
        ranks = explode_range(
            activity, "rank", F.lit(1), F.col("n_rated") + top_n, shuffle=True
        )
        is_head = F.col("rank") <= settings.SLICE_ROWS.get(activity.sparkSession)
        head = ranks.join(F.broadcast(self.popularity.filter(is_head)), "rank")
        tail = lookup_join(ranks.filter(~is_head), self.popularity, "rank", "inner")
        return head.unionByName(tail)

    def hit_rates(
        self,
        recommendations: DataFrame,
        holdout: DataFrame,
        history: DataFrame,
        top_n: int = 10,
    ) -> DataFrame:
        """Compute the hit rate on held-out movies for the model and for a popularity baseline.

        The baseline scores a hit if the held-out movie ranks within ``top_n`` by popularity after
        excluding the movies the user has already rated.
        """
        ranks = self.popularity.select("movie_id", "rank")
        targets = lookup_join(
            holdout, ranks.toDF("movie_id", "hidden_rank"), "movie_id"
        )
        skipped_counts = (
            lookup_join(
                lookup_join(history, ranks, "movie_id"),
                targets.drop("movie_id"),
                "user_id",
                "inner",
            )
            .groupBy("user_id")
            .agg(F.count_if(F.col("rank") < F.col("hidden_rank")).alias("n_skipped"))
        )
        is_baseline_hit = F.col("hidden_rank") - F.zeroifnull("n_skipped") <= top_n
        return (
            targets.join(skipped_counts, "user_id", "left")
            .join(recommendations, ["user_id", "movie_id"], "left")
            .agg(
                F.count("*").alias("n_hidden"),
                F.try_divide(F.count("place"), F.count("*")).alias("hit_rate"),
                F.try_divide(F.count_if(is_baseline_hit), F.count("*")).alias(
                    "baseline_hit_rate"
                ),
            )
        )

    def save(self, path: str) -> None:
        replace_table(self.neighbours, f"{path}/neighbours")
        replace_table(self.popularity, f"{path}/popularity")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Recommender":
        neighbours = spark.read.parquet(f"{path}/neighbours")
        return cls(neighbours, spark.read.parquet(f"{path}/popularity"))


def _compute_salt_counts(key_sizes: DataFrame, key: str) -> DataFrame:
    """Return the salt count, ``n_lanes``, of the few keys whose ``n_offers`` exceed one bucket."""
    n_salts = F.ceil(
        F.col("n_offers") / settings.SLICE_ROWS.get(key_sizes.sparkSession)
    )
    hot_keys = key_sizes.select(key, n_salts.alias("n_lanes")).filter(
        F.col("n_lanes") > 1
    )
    return F.broadcast(materialize(hot_keys.distinct()))


def _with_salt(
    df: DataFrame, salt_counts: DataFrame, key: str, hash_col: str
) -> DataFrame:
    salt = F.pmod(F.xxhash64(hash_col), F.coalesce("n_lanes", F.lit(1)))
    return lookup_join(df, salt_counts, key).withColumn("lane", salt).drop("n_lanes")
