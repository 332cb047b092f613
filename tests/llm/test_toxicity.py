"""Test Kneser-Ney probabilities and evaluate the toxicity classifier on held-out labels."""

import numpy as np
import pytest

from reeltally.llm.kneser_ney import SYMBOL_BITS, KneserNey
from reeltally.llm.queries import toxicity_scores
from reeltally.llm.toxicity import TrainingConfig, fit_toxicity
from tests.helpers import assert_same_rows, sample_dir
from tests.llm.helpers import (
    documents,
    edge_case_rows,
    random_prose,
    read_sample_rows,
    table,
)


def packed(*symbols):
    return sum(
        symbol << SYMBOL_BITS * position
        for position, symbol in enumerate(reversed(symbols))
    )


def labels(spark, rows):
    return table(spark, rows, "doc_id bigint, toxic int")


def toxic_text(seed):
    """Generate text with two synthetic insults that share a stem but rarely repeat exactly."""
    return f"{random_prose(30, seed)} Grumble{seed}! {random_prose(30, -seed - 1)} grumble{seed + 1}"


def test_bigram_probability_matches_manual_calculation():
    ngrams = np.array([packed(0, 1), packed(0, 2), packed(1, 2)])
    model = KneserNey(
        ngrams, np.array([[3, 0], [1, 0], [2, 5]]), 2, n_symbols=3, discount=0.5
    )
    base_prob = (1 + 3) / (3 + 4)
    class0_prob = 0.5 / 4 + 0.5 * 2 / 4 * (1.5 / 3 + 0.5 * 2 / 3 * base_prob)
    class1_prob = 0.5 / 1 + 0.5 * base_prob
    assert model.probabilities(np.array([packed(0, 2)]))[0] == pytest.approx(
        [class0_prob, class1_prob]
    )


def test_probabilities_sum_to_one_for_every_context():
    rng = np.random.default_rng(0)
    ngrams = np.unique([packed(*rng.integers(0, 5, 3)) for _ in range(40)])
    model = KneserNey(ngrams, rng.integers(0, 4, (len(ngrams), 2)), 3, 6, 0.75)
    for context in np.ndindex(6, 6):
        continuations = np.array([packed(*context, symbol) for symbol in range(6)])
        assert model.probabilities(continuations).sum(axis=0) == pytest.approx([1, 1])


def test_drops_unseen_insults_and_keeps_edge_case_rows(spark):
    training_rows = [
        (n, toxic_text(n) if n % 5 == 0 else random_prose(60, n)) for n in range(300)
    ] + edge_case_rows()
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)]
    label_rows += [
        (0, 1),
        (5, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
        (10_000, 1),
        (10_005, 0),
    ]
    model = fit_toxicity(
        documents(spark, training_rows),
        labels(spark, label_rows),
        TrainingConfig(250, order=3),
    )

    clean_rows = [
        *edge_case_rows(),
        (None, random_prose(60, 700)),
        (1, random_prose(8, 701)),
    ]
    docs_df = documents(spark, [*clean_rows, (2, toxic_text(800)), (3, "grumbler")])
    clean_df = model.drop_toxic(docs_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)
    assert_same_rows(
        model.score(docs_df).filter("doc_id = 10000"), [(10_000, 0.0, 0.0)]
    )


@pytest.mark.parametrize("marks", [[], [(1, 1)]])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, marks):
    docs_df = documents(spark, [(1, toxic_text(1)), (2, None)])
    model = fit_toxicity(docs_df, labels(spark, marks))
    assert model.drop_toxic(docs_df).count() == 2
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("scale, least_f1", [("sf0.01", 0.8), ("sf0.1", 0.95)])
def test_f1_score_on_held_out_labels(spark, scale, least_f1):
    true_labels = dict(read_sample_rows(sample_dir(scale), "labels", "doc_id", "toxic"))
    scores = toxicity_scores(spark, sample_dir(scale)).collect()
    assert all(0 <= row.score <= 1 for row in scores)
    pairs = [
        (r.predicted, true_labels[r.doc_id])
        for r in scores
        if r.held_out and r.doc_id in true_labels
    ]
    assert 2 * pairs.count((1, 1)) / np.sum(pairs) >= least_f1
