"""Near-duplicate detection using DartMinHash LSH banding and exact verification.

Two texts *match* if the weighted Jaccard similarity of their word shingles meets a threshold.
Matches are the edges of a graph whose connected components are the *clusters*. Candidate pairs are
never materialized:

1. Texts with identical shingles are deduplicated first, so copies add no further cost.
2. Texts whose signatures agree in a band share an LSH bucket. Buckets with the same smallest id
   (the ``leader``) are merged into a *candidate group*, so a text is shuffled once per group rather
   than once per band.
3. Each group is split into tiles of bounded size. A task clusters each tile exactly and emits at
   most one edge per member. All but the largest groups fit in a single tile.
4. If a multi-tile group still spans several clusters, members with too much unique text to match
   any other are pruned. The remaining members outside the largest cluster are then compared with
   all others, tile by tile. No match within a bucket is missed, however large the bucket is.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    owners,
)
from reeltally.llm.dart_minhash import (
    ShingleSets,
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from reeltally.llm.workers import map_slices, iter_slices, text_or_empty
from reeltally.operators.components import connected_components
from reeltally.operators.joins import (
    broadcast_if_small,
    lookup_join,
    repartition_for_fanout,
)
from reeltally.operators.ordered import explode_range
from reeltally.sources.scratch import materialize, workspace

# Row limit for broadcasting a narrow table of ids. Larger tables use a shuffle join.
MAX_BROADCAST_ROWS = 500_000

# Fixed overhead added to each member's text size, which also bounds the members per tile.
_MEMBER_BYTES = 1_024
# Number of texts sketched per batch, kept small enough to fit in the CPU cache.
_SKETCH_BATCH_SIZE = 48
# Lets a similarity equal to the threshold pass despite floating-point rounding.
_TOLERANCE = 1e-9

Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares a bucket with probability 1 - (1 - s^band_rows)^n_bands,
    regardless of corpus size. With the defaults, that is 0.99994 at the threshold. Use shorter bands
    for a lower threshold. ``tile_bytes`` only affects how the work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_rows: int = 6
    tile_bytes: int = 2 * 2**20

    def allows(self, overlap, left_total, right_total):
        """Return whether two texts with these total weights and ``overlap`` meet the threshold."""
        return overlap >= (self.threshold - _TOLERANCE) * (
            left_total + right_total - overlap
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into clusters of near duplicates.

    Returns one row per ``doc_id``, which must be an integer, with ``class_id`` (the smallest id in
    its cluster), ``class_size`` and ``kept`` (true for that smallest id).

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle matches
    only texts with the same words, and all null, empty and blank texts form one cluster. Rows with
    the same id are treated as one document, which matches whatever any of its texts matches.
    Rows with a null id cannot be identified and are excluded. Other columns are not read.
    """
    docs = _select_docs_with_id(docs)
    clusters = materialize(_assign_clusters(docs, similarity))
    sizes = clusters.groupBy("class_id").agg(F.count("*").alias("class_size"))
    clustered = lookup_join(
        docs.select("doc_id").distinct(),
        lookup_join(clusters, sizes, "class_id"),
        "doc_id",
    )
    cluster_id = F.coalesce("class_id", "doc_id")
    return clustered.select(
        "doc_id",
        cluster_id.alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (cluster_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its rows and columns.

    See ``cluster_near_duplicates`` for the matching rules. Rows with a null id are kept.
    """
    clusters = _assign_clusters(_select_docs_with_id(docs), similarity)
    duplicate_ids = materialize(clusters.filter("doc_id != class_id").select("doc_id"))
    return docs.join(_maybe_broadcast(duplicate_ids), "doc_id", "left_anti").select(
        docs["*"]
    )


def _select_docs_with_id(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_or_empty()).filter(
        "doc_id IS NOT NULL"
    )


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the cluster id (``class_id``) of every ``doc_id`` that matches another document."""
    with workspace(docs.sparkSession) as store:
        schema = "doc_id bigint, fingerprint binary, buckets array<bigint>"
        sketches = store(
            map_slices(docs, partial(_compute_lsh_buckets, similarity), schema)
        )
        duplicates = store(
            _find_duplicates_by_key(
                sketches.select("fingerprint", "doc_id"), "fingerprint", store
            )
        )
        deduplicated = sketches.join(
            _maybe_broadcast(duplicates), ["fingerprint", "doc_id"], "left_anti"
        )
        bucketed = deduplicated.select(F.explode("buckets").alias("bucket"), "doc_id")
        collisions = _find_duplicates_by_key(bucketed, "bucket", store)
        memberships = collisions.select(
            "leader", F.explode(F.array("leader", "doc_id")).alias("doc_id")
        )
        candidate_groups = store(memberships.distinct())

        candidate_docs = docs.join(
            _maybe_broadcast(candidate_groups.select("doc_id")), "doc_id", "left_semi"
        )
        texts = store(
            candidate_docs.distinct().withColumn(
                "size", F.octet_length("text") + _MEMBER_BYTES
            )
        )
        members = candidate_groups.join(texts.select("doc_id", "size"), "doc_id")
        members = store(_with_tiles(members, ["leader"], similarity.tile_bytes))
        edges = store(
            _find_edges_in_tiles(
                store(_assign_first_pass_tiles(members)), texts, similarity
            )
        )

        multi_tile_members = members.filter("n_tiles > 1").select(
            "leader", "doc_id", "size"
        )
        if not multi_tile_members.isEmpty():
            unresolved = _find_unresolved_members(
                multi_tile_members, texts, edges, similarity, store
            )
            tile_assignments = store(
                _assign_second_pass_tiles(unresolved, similarity.tile_bytes)
            )
            edges = edges.union(
                _find_edges_in_tiles(tile_assignments, texts, similarity)
            )
        components = connected_components(
            edges.union(duplicates.select("doc_id", "leader"))
        )
        return components.toDF("doc_id", "class_id")


def _find_duplicates_by_key(df: DataFrame, key: str, store: Materializer) -> DataFrame:
    """Return the rows that share a key with a smaller ``doc_id``, with the smallest as ``leader``."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    leaders = store(id_ranges.filter("leader < last").drop("last"))
    return lookup_join(df, _maybe_broadcast(leaders), key, "inner").filter(
        "doc_id != leader"
    )


def _with_tiles(
    members: DataFrame, group_keys: list[str], tile_bytes: int
) -> DataFrame:
    """Hash-partition the members of each group into ``n_tiles`` tiles of about ``tile_bytes``."""
    tile_counts = members.groupBy(*group_keys).agg(
        F.ceil(F.sum("size") / tile_bytes).alias("n_tiles")
    )
    tile = F.pmod(F.xxhash64("leader", "doc_id"), F.col("n_tiles"))
    return lookup_join(members, tile_counts, group_keys, "inner").withColumn(
        "tile", tile
    )


def _assign_first_pass_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to its tile and replicate the leader to every tile of its group."""
    is_leader = F.col("doc_id") == F.col("leader")
    first_tile = F.when(is_leader, 0).otherwise(F.col("tile"))
    last_tile = F.when(is_leader, F.col("n_tiles") - 1).otherwise(F.col("tile"))
    return explode_range(members, "meeting", first_tile, last_tile)


def _find_unresolved_members(
    members: DataFrame,
    texts: DataFrame,
    edges: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Return the members of multi-tile groups that could still match a text in another cluster.

    A text's overlap with any single text is bounded by its overlap with all other texts combined.
    This bound prunes members that share only a passage or a template with the rest.
    """
    clusters = connected_components(edges).toDF("doc_id", "class_id")
    clustered = lookup_join(members, clusters, "doc_id")
    clustered = store(
        clustered.withColumn("class_id", F.coalesce("class_id", "doc_id"))
    )
    group_flags = clustered.groupBy("leader").agg(
        (F.min("class_id") < F.max("class_id")).alias("mixed")
    )
    clustered = store(
        lookup_join(clustered, group_flags.filter("mixed"), "leader", "left_semi")
    )

    shingles = store(
        map_slices(
            texts.join(clustered, "doc_id", "left_semi").select("doc_id", "text"),
            partial(_explode_shingles, similarity),
            "doc_id bigint, total double, shingle bigint, weight double",
        )
    )
    shared_shingles = (
        shingles.groupBy("shingle").count().filter("count > 1").select("shingle")
    )
    shared_weights = (
        lookup_join(shingles, shared_shingles, "shingle", "left_semi")
        .groupBy("doc_id", "total")
        .agg(F.sum("weight").alias("shared"))
        .filter(similarity.allows(F.col("shared"), F.col("total"), F.col("shared")))
    )
    candidates = store(clustered.join(shared_weights, "doc_id"))
    group_stats = (
        candidates.groupBy("leader", "class_id")
        .agg(F.sum("size").alias("size"), F.min("total").alias("lightest"))
        .groupBy("leader")
        .agg(
            F.max(F.struct("size", "class_id")).alias("main"),
            F.min("lightest").alias("lightest"),
        )
    )
    is_main = F.col("class_id") == F.col("main.class_id")
    return store(
        lookup_join(candidates, group_stats, "leader", "inner")
        .filter(similarity.allows(F.col("shared"), F.col("total"), F.col("lightest")))
        .select("leader", "doc_id", "size", is_main.alias("is_main"))
    )


def _assign_second_pass_tiles(unresolved: DataFrame, tile_bytes: int) -> DataFrame:
    """Pair each tile outside the largest cluster with itself and every other tile in its group."""
    tiled = _with_tiles(unresolved, ["leader", "is_main"], tile_bytes)
    is_main, size = F.col("is_main"), F.col("size")
    tile_counts = unresolved.groupBy("leader").agg(
        F.ceil(F.sum(F.when(is_main, size).otherwise(0)) / tile_bytes).alias("n_main"),
        F.ceil(F.sum(F.when(~is_main, size)) / tile_bytes).alias("n_outside"),
    )
    # Tiles of the main (largest) cluster get negative ids.
    tiled = lookup_join(tiled, tile_counts.filter("n_outside > 0"), "leader", "inner")
    tiled = tiled.withColumn(
        "tile", F.when(is_main, -1 - F.col("tile")).otherwise(F.col("tile"))
    )
    first_tile = F.when(is_main, 0).otherwise(-F.col("n_main"))
    replicated = explode_range(tiled, "host", first_tile, F.col("n_outside") - 1)
    return replicated.withColumn("meeting", F.sort_array(F.array("tile", "host")))


def _find_edges_in_tiles(
    tile_assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    tiled_texts = texts.join(
        _maybe_broadcast(tile_assignments.select("leader", "meeting", "doc_id")),
        "doc_id",
    )
    comparison_sets = (
        repartition_for_fanout(tiled_texts, "leader", "meeting")
        .groupBy("leader", "meeting")
        .agg(F.collect_list(F.struct("doc_id", "text")).alias("members"))
        .select("members")
    )
    return map_slices(
        comparison_sets, partial(_link_members, similarity), "one bigint, other bigint"
    )


def _maybe_broadcast(materialized_df: DataFrame) -> DataFrame:
    return broadcast_if_small(materialized_df, MAX_BROADCAST_ROWS)


def _compute_lsh_buckets(
    similarity: SimilarityConfig, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    n_bands = similarity.n_bands
    for batch in iter_slices(docs, max_rows=_SKETCH_BATCH_SIZE):
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        buckets = compute_band_keys(
            compute_signatures(shingle_sets, n_bands * similarity.band_rows), n_bands
        )
        row_offsets = np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": to_binary_array(
                    shingle_sets.fingerprints().ravel(), 2 * row_offsets
                ),
                "buckets": to_list_array(buckets.ravel(), n_bands * row_offsets),
            }
        )


def _explode_shingles(
    similarity: SimilarityConfig, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    shingle_sets = build_shingle_sets(docs["text"], similarity.shingle_words)
    doc_indices = owners(np.diff(shingle_sets.offsets))
    yield pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "total": shingle_sets.totals()[doc_indices],
            "shingle": shingle_sets.shingles.view(np.int64),
            "weight": shingle_sets.weights,
        }
    )


def _link_members(
    similarity: SimilarityConfig, meetings: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Cluster each tile or tile pair and emit edges from members to their cluster representative."""
    doc_ids, texts = meetings["members"].flatten().flatten()
    shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
    offsets = lengths_to_offsets(meetings["members"].value_lengths().to_numpy())
    representatives = [
        start + _label_clusters(shingle_sets.take(np.arange(start, end)), similarity)
        for start, end in zip(offsets, offsets[1:])
    ]
    representatives = np.concatenate(representatives)
    edges = pa.record_batch({"one": doc_ids, "other": doc_ids.take(representatives)})
    yield edges.filter(representatives != np.arange(len(doc_ids)))


def _label_clusters(
    shingle_sets: ShingleSets, similarity: SimilarityConfig
) -> np.ndarray:
    """Cluster a small set of texts exactly, labelling each with its representative's index.

    Two texts are compared only if they are still in different clusters and the weight each shares
    with the rest of the set is enough to meet the threshold.
    """
    totals = shingle_sets.totals()
    _, codes, counts = np.unique(
        shingle_sets.shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[codes] > 1
    shared_weights = np.add.reduceat(
        shingle_sets.weights * is_shared, shingle_sets.offsets[:-1]
    )
    offsets = lengths_to_offsets(is_shared)[shingle_sets.offsets]
    shingle_sets = ShingleSets(
        codes[is_shared], shingle_sets.weights[is_shared], offsets
    )

    labels = np.arange(len(totals))
    query_weights = np.zeros(len(counts))
    candidates = np.flatnonzero(
        similarity.allows(shared_weights, totals, shared_weights)
    )
    for next_pos, query in enumerate(candidates[:-1], 1):
        targets = candidates[next_pos:]
        max_overlaps = np.minimum(shared_weights[query], shared_weights[targets])
        can_match = similarity.allows(max_overlaps, totals[query], totals[targets])
        targets = targets[can_match & (labels[targets] != labels[query])]
        if len(targets):
            query_slice = slice(offsets[query], offsets[query + 1])
            target_sets = shingle_sets.take(targets)
            query_weights[shingle_sets.shingles[query_slice]] = shingle_sets.weights[
                query_slice
            ]
            min_weights = np.minimum(
                query_weights[target_sets.shingles], target_sets.weights
            )
            query_weights[shingle_sets.shingles[query_slice]] = 0
            overlaps = np.add.reduceat(min_weights, target_sets.offsets[:-1])
            matches = targets[
                similarity.allows(overlaps, totals[query], totals[targets])
            ]
            merge_mask = np.zeros(len(labels), bool)
            merge_mask[labels[matches]] = True
            labels[merge_mask[labels]] = labels[query]
    return labels
