"""Test the distributed language model against a pure-Python reference implementation."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.llm import ngram_counts
from reeltally.llm.interpolated_lm import fit_mixture, score_documents
from reeltally.llm.queries import language_model_scores
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.helpers import documents, edge_case_rows, read_sample_rows


def extract_trigrams(text):
    tokens = ["begin", "begin", *(text or "").encode().lower().split(), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def brute_force(rows, is_training, weights=None):
    ngrams, contexts = Counter(), Counter()
    for trigram in (
        t
        for doc_id, text in rows
        if is_training(doc_id)
        for t in extract_trigrams(text)
    ):
        ngrams.update(trigram[n:] for n in range(3))
        contexts.update(trigram[n:-1] for n in range(3))
    n_tokens = contexts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngrams)

    def compute_probability(trigram):
        suffixes = [trigram[n:] for n in (2, 1, 0) if contexts[trigram[n:-1]]]
        mixture = weights[len(suffixes), contexts[suffixes[-1][:-1]].bit_length()]
        assert mixture[: len(suffixes) + 1].sum() == pytest.approx(1)
        estimates = [
            1 / (vocab_size + 1),
            *(ngrams[g] / contexts[g[:-1]] for g in suffixes),
        ]
        return sum(weight * estimate for weight, estimate in zip(mixture, estimates))

    for doc_id, text in rows:
        counts = [ngrams[trigram[2:]] for trigram in extract_trigrams(text)]
        base_score = sum(
            math.log10((c + 1) / (n_tokens + vocab_size + 1)) for c in counts
        )
        row = (
            doc_id,
            is_training(doc_id),
            len(counts),
            sum(map(bool, counts)),
            n_tokens,
            base_score,
        )
        if weights is not None:
            row += (
                sum(
                    math.log10(compute_probability(trigram))
                    for trigram in extract_trigrams(text)
                ),
            )
        yield row


def markov_text(seed):
    """Generate text in which each word is usually determined by the previous two."""
    rng = random.Random(seed)
    tokens = [rng.randrange(12), rng.randrange(12)]
    for _ in range(60):
        tokens.append(
            sum(tokens[-2:]) % 12 if rng.random() < 0.8 else rng.randrange(12)
        )
    return " ".join(map(str, tokens))


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array([[0.7, 0.1], [0.2, 0.2], [0.1, 0.7]])
    weights = fit_mixture(components, 1e6 * components @ [0.25, 0.75], np.ones(2))
    assert weights == pytest.approx([0.25, 0.75], abs=1e-3)


def test_scores_match_brute_force_and_trigram_weight_dominates(spark):
    rows = [
        *((n, markov_text(n)) for n in range(400)),
        *edge_case_rows(),
        (None, "1 2 3"),
    ]
    scored = score_documents(
        documents(spark, rows), F.col("doc_id") % 4 > 0, shard_tokens=9_000
    )
    expected = brute_force(rows, lambda i: i is not None and i % 4 > 0, scored.weights)
    assert_same_rows(scored.documents, expected)
    assert scored.weights[3, 7, 3] > 0.8


def test_fan_in_limits_hot_key_requests_without_changing_scores(spark, monkeypatch):
    def answer_with_size_check(requests):
        assert len(requests) <= 3 * len(ngram_counts.Role)
        return original_answer(requests)

    original_answer = ngram_counts._answer
    monkeypatch.setattr(ngram_counts, "_answer", answer_with_size_check)
    rows = [*((n, markov_text(n)) for n in range(400)), *edge_case_rows()]
    docs_df = documents(spark, rows).repartition(8)
    scored = score_documents(
        docs_df, F.col("doc_id") % 4 > 0, shard_tokens=30_000, fan_in=3
    )
    assert_same_rows(
        scored.documents, brute_force(rows, lambda i: i % 4 > 0, scored.weights)
    )

    monkeypatch.undo()
    assert scored.weights == pytest.approx(
        score_documents(docs_df, F.col("doc_id") % 4 > 0).weights
    )


def test_empty_training_set_and_empty_table(spark):
    untrained_df = score_documents(
        documents(spark, [(1, "a b")]), F.lit(False), order=2
    ).documents
    assert collect_rows(untrained_df) == [(1, False, 3, 0, 0, 0.0, 0.0)]
    assert score_documents(
        documents(spark, []), F.lit(True), order=1
    ).documents.isEmpty()


def test_query_has_exact_counts_and_beats_baseline_on_held_out_text(spark, sample):
    scores = language_model_scores(spark, sample).toArrow()
    rows = read_sample_rows(sample, "documents", "doc_id", "text")
    reference_rows = brute_force(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 != 2
    )
    expected = [
        (doc_id, not is_training, *rest)
        for doc_id, is_training, *rest in reference_rows
    ]
    assert_same_rows(collect_rows(scores.drop_columns("score")), expected)
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert held_out.base_score.sum() < held_out.score.sum() < 0
