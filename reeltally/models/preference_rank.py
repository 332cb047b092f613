"""PageRank over a graph with an edge from each movie to its raters' higher-rated favourites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.favourites import favourites
from reeltally.operators.joins import lookup_join
from reeltally.operators.ratings import highest_ratings
from reeltally.sources.scratch import materialize, release, materialize_iteration
from reeltally.sources.tables import create_local_dataframe

# Iterations between checkpoints run as one query plan and reuse a single shuffle of the edges.
_ITERATIONS_PER_CHECKPOINT = 2


def rank_by_preference(
    ratings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of every rated movie in the preference graph. Scores sum to 1.

    Each iteration distributes a ``damping`` fraction of a movie's score over its outgoing edges.
    The remainder, including the full score of dangling nodes, is redistributed uniformly. This
    mass is tracked in an extra teleport node with a null id, so an iteration is a single join and
    sum, with no separate global aggregation.
    """
    deduped_ratings = materialize(highest_ratings(ratings))
    edges = materialize(_links(deduped_ratings))
    out_weights = edges.groupBy("movie_id").agg(F.sum("n_users").alias("n_out"))
    nodes = materialize(
        deduped_ratings.select("movie_id")
        .distinct()
        .join(out_weights, "movie_id", "left")
    )
    n_movies, n_non_dangling = nodes.agg(F.count("*"), F.count("n_out")).first()
    uniform_prob = 1 / max(n_movies, 1)
    transitions = materialize(_build_transitions(edges, nodes, damping, uniform_prob))
    release(deduped_ratings, edges)

    teleport_rows = [(None, 1 - damping * n_non_dangling * uniform_prob)]
    scores = nodes.select("movie_id", F.lit(uniform_prob).alias("score")).unionByName(
        create_local_dataframe(
            ratings.sparkSession, teleport_rows, "movie_id bigint, score double"
        )
    )
    checkpoint = scores
    for iteration in range(1, iterations + 1):
        scores = (
            lookup_join(transitions, scores, "movie_id")
            .groupBy(F.col("target").alias("movie_id"))
            .agg(F.sum(F.col("share") * F.col("score")).alias("score"))
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint = materialize_iteration(checkpoint, scores)
    return scores.filter(F.col("movie_id").isNotNull())


def _links(ratings: DataFrame) -> DataFrame:
    """Count the users who rated ``movie_id`` strictly lower than their favourite, ``target``."""
    user_favourites = favourites(ratings).toDF("user_id", "target", "best_rating")
    return (
        lookup_join(ratings, user_favourites, "user_id", "inner")
        .filter(F.col("rating") < F.col("best_rating"))
        .groupBy("movie_id", "target")
        .agg(F.count("*").alias("n_users"))
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Build the transition matrix: the ``share`` of each node's score passed to each target.

    The teleport node holds the mass to redistribute in the next iteration. Every transition into
    a movie therefore also adds to it, by the fraction that movie will not pass along its edges.
    """
    teleport_id = F.lit(None).cast("long")
    edge_transitions = lookup_join(edges, nodes, "movie_id").select(
        "movie_id",
        "target",
        (F.col("n_users") / F.col("n_out") * damping).alias("share"),
    )
    to_movies = edge_transitions.union(
        nodes.select(teleport_id, "movie_id", F.lit(uniform_prob))
    )
    teleport_prob = F.when(F.col("n_out").isNull(), 1.0).otherwise(1 - damping)
    to_teleport = (
        lookup_join(to_movies, nodes.toDF("target", "n_out"), "target")
        .groupBy("movie_id")
        .agg(
            teleport_id.alias("target"),
            F.sum(F.col("share") * teleport_prob).alias("share"),
        )
    )
    return to_movies.unionByName(to_teleport)
