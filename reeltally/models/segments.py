"""Cluster users into audience segments with k-means over the genres they like."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.operators.catalogue import explode_genres
from reeltally.operators.joins import lookup_join
from reeltally.operators.ordered import add_row_number
from reeltally.operators.ratings import count_by, likes
from reeltally.sources.scratch import materialize


def count_genre_likes(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the distinct movies each user likes in each genre, as ``n_liked``."""
    by_user_genre = explode_genres(likes(ratings), movies).groupBy("user_id", "genre")
    return by_user_genre.agg(F.count("*").alias("n_liked"))


def assign_segments(
    genre_likes: DataFrame, n_segments: int = 8, n_starts: int = 2, seed: int = 0
) -> DataFrame:
    """Cluster users and return each one's ``segment_no`` and total genre likes, ``n_all``.

    Expects the materialized output of ``count_genre_likes``. Identical profiles are deduplicated
    and weighted by user count. K-means only finds a local optimum, so it runs ``n_starts`` times
    and the model with the most non-empty clusters, then the lowest training cost, is selected.
    """
    profiles = materialize(_build_profiles(genre_likes))
    if profiles.isEmpty():
        return profiles.select("user_id", "n_all", F.lit(0).alias("segment_no"))
    features = _struct_to_vector(F.col("profile")).alias("features")
    points = materialize(
        count_by(profiles, "profile", "n_users").select("n_users", features)
    )
    # The default solver fails when it finds fewer initial centroids than segments.
    kmeans = KMeans(k=n_segments, solver="row", maxIter=10, tol=0.01)
    kmeans.setWeightCol("n_users").setPredictionCol("segment_no")
    models = [kmeans.setSeed(seed + run).fit(points) for run in range(n_starts)]
    best_model = max(models, key=_score_clustering)
    return best_model.transform(profiles.select("user_id", "n_all", features)).drop(
        "features"
    )


def describe_segments(segments: DataFrame, genre_likes: DataFrame) -> DataFrame:
    """Return each segment's ``n_users`` and mean profile, with one ``mean_share`` row per genre."""
    totals = (
        lookup_join(genre_likes, segments, "user_id")
        .groupBy("segment_no", "genre")
        .agg(F.sum(F.col("n_liked") / F.col("n_all")).alias("total"))
    )
    return lookup_join(
        totals, count_by(segments, "segment_no", "n_users"), "segment_no"
    ).select(
        "segment_no",
        "n_users",
        "genre",
        (F.col("total") / F.col("n_users")).alias("mean_share"),
    )


def _build_profiles(genre_likes: DataFrame) -> DataFrame:
    """Build each user's ``profile``, a sparse vector of likes per genre normalized to sum to 1.

    Genres are free text and each is a dimension, with no cap on cardinality. The vector is
    returned as a struct in MLlib's storage format.
    """
    genres = materialize(genre_likes.select("genre").distinct())
    genre_index = materialize(add_row_number(genres, "number", [], ["genre"]))
    entries = F.sort_array(F.collect_list(F.struct("number", "n_liked")))
    profile = F.struct(
        F.lit(0).alias("type"),
        F.lit(genres.count()).alias("size"),
        F.transform("entries.number", lambda number: number - 1).alias("indices"),
        F.transform("entries.n_liked", lambda n_liked: n_liked / F.col("n_all")).alias(
            "values"
        ),
    )
    return (
        lookup_join(genre_likes, genre_index, "genre")
        .groupBy("user_id")
        .agg(F.sum("n_liked").alias("n_all"), entries.alias("entries"))
        .select("user_id", "n_all", profile.alias("profile"))
    )


def _struct_to_vector(struct_col: Column) -> Column:
    """Convert a struct to an MLlib vector via JSON, since Spark has no direct cast."""
    json_col = F.to_json(F.struct(struct_col.alias("vector")))
    return F.from_json(json_col, StructType().add("vector", VectorUDT()))["vector"]


def _score_clustering(fit: KMeansModel) -> tuple[int, float]:
    return sum(size > 0 for size in fit.summary.clusterSizes), -fit.summary.trainingCost
