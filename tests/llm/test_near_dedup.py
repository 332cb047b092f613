"""Test DartMinHash estimates and near-duplicate clusters against exact pairwise similarity."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reeltally.llm.dart_minhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from reeltally.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from reeltally.llm.queries import near_duplicates
from reeltally.llm.workers import iter_slices
from tests.helpers import assert_same_rows
from tests.llm.helpers import documents, edge_case_rows, random_prose, read_sample_rows


def weights_of(text):
    words = tuple((text or "").encode().lower().split())
    counts = Counter(words[i : i + 5] for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(n) for shingle, n in counts.items()}


def jaccard(left, right):
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap / (sum(left.values()) + sum(right.values()) - overlap)


def brute_force(rows):
    weights = {doc_id: weights_of(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingles in weights.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in weights}
    groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for group in groups for pair in itertools.combinations(group, 2)}:
        if b not in clusters[a] and jaccard(weights[a], weights[b]) >= 0.8 - 1e-12:
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )
    return [
        (i, min(members), len(members), i == min(members))
        for i, members in clusters.items()
    ]


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def near_duplicate_corpus():
    """Build a corpus with near-duplicates above and below the similarity threshold.

    Also includes texts with a shared passage, a transitive chain and exact duplicates.
    """
    base_text = random_prose(150, seed=1)
    passage = random_prose(70, seed=2)
    chain_words = random_prose(400, seed=3).split()
    texts = [apply_random_edits(base_text, 1 + n % 5, seed=n) for n in range(120)]
    texts += [f"{passage} {random_prose(4 + n % 30, seed=100 + n)}" for n in range(60)]
    texts += [" ".join(chain_words[n : n + 200]) for n in range(0, 200, 20)]
    texts += [random_prose(30, seed=4)] * 50 + [
        random_prose(44, seed=5),
        random_prose(54, seed=5),
        random_prose(55, seed=6),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize("n_words", [8, 200, 20_000])
def test_signature_match_rate_approximates_weighted_jaccard(n_words):
    text = random_prose(n_words, seed=1)
    texts = [f"{text} {text} {text}", f"{text} {random_prose(n_words // 4, seed=2)}"]
    left_sig, right_sig = compute_signatures(
        build_shingle_sets(pa.array(texts), 5), 4_096
    )
    assert (left_sig == right_sig).mean() == pytest.approx(
        jaccard(*map(weights_of, texts)), abs=0.025
    )


def test_band_collisions_at_threshold_match_documented_rate():
    texts = [
        random_prose(n_words, seed) for seed in range(4_000) for n_words in (44, 54)
    ]
    shingle_batches = (
        build_shingle_sets(batch, 5)
        for batch in iter_slices(pa.array(texts), max_rows=100)
    )
    band_keys = np.vstack(
        [
            compute_band_keys(compute_signatures(sets, 32 * 6), 32)
            for sets in shingle_batches
        ]
    )
    n_shared = (band_keys[::2] == band_keys[1::2]).sum(axis=1)
    assert n_shared.mean() == pytest.approx(32 * 0.8**6, rel=0.02)
    assert n_shared.var() == pytest.approx(32 * 0.8**6 * (1 - 0.8**6), rel=0.1)
    assert (n_shared > 0).mean() > 0.9995


@pytest.mark.parametrize("tile_bytes", [2**21, 12_000])
def test_clusters_match_brute_force_with_and_without_tiling(spark, tile_bytes):
    clusters_df = cluster_near_duplicates(
        documents(spark, near_duplicate_corpus()),
        SimilarityConfig(tile_bytes=tile_bytes),
    )
    assert_same_rows(clusters_df, brute_force(near_duplicate_corpus()))


def test_removes_near_duplicates_and_preserves_schema(spark):
    text = random_prose(100, seed=1)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (3, None),
        (2, apply_random_edits(text, 1, 0)),
        (4, " "),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert deduped_df.dtypes == documents(spark, rows).dtypes
    assert_same_rows(deduped_df.select("doc_id", "text"), rows[:4])


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample):
    expected = brute_force(read_sample_rows(sample, "documents", "doc_id", "text"))
    assert_same_rows(near_duplicates(spark, sample), expected)
