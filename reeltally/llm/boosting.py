"""Histogram-based gradient-boosted trees for binary classification, fitted on a bounded sample.

The trees are oblivious: all nodes at a level share the same split. A row's leaf index is therefore
one bit per comparison, which allows scoring to be vectorized over columns.
"""

from dataclasses import dataclass

import numpy as np

_MAX_SPLITS = 31


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble: each tree's leaf values, and its split feature and threshold per level."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Predict log-odds from ``columns`` of shape (n_features, n_samples)."""
        scores = np.zeros(columns.shape[1])
        for features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves
        ):
            leaf_ids = np.zeros(columns.shape[1], np.uint16)
            for feature, threshold in zip(features, thresholds):
                leaf_ids += leaf_ids + (columns[feature] > threshold)
            scores += leaf_values[leaf_ids]
        return scores


def fit_trees(
    columns: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 120,
    depth: int = 6,
    learning_rate: float = 0.3,
    l2_penalty: float = 2.0,
    feature_share: float = 0.35,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, with L2 regularization of leaf values.

    Each level samples a ``feature_share`` fraction of the features, so the model does not rely on
    a single one. Sampling uses a fixed seed, so training is deterministic.
    """
    quantiles = np.linspace(0, 1, _MAX_SPLITS, endpoint=False)
    bin_edges = [
        np.unique(np.quantile(column, quantiles, method="lower")) for column in columns
    ]
    bins = [
        np.searchsorted(edges, column).astype(np.uint8)
        for edges, column in zip(bin_edges, columns)
    ]
    rng = np.random.default_rng(0)
    n_sampled_features = max(1, round(feature_share * len(columns)))

    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probabilities = (1 + np.tanh(log_odds / 2)) / 2
        derivatives = labels - probabilities, probabilities * (1 - probabilities)
        leaf_ids, features, thresholds = np.zeros(len(labels), np.int64), [], []
        for level in range(depth):
            hist_offsets = leaf_ids * (_MAX_SPLITS + 1)
            _, split_bin, feature = max(
                (
                    *_find_best_split(
                        hist_offsets + bins[f],
                        2**level,
                        len(bin_edges[f]),
                        derivatives,
                        l2_penalty,
                    ),
                    f,
                )
                for f in rng.choice(len(columns), n_sampled_features, replace=False)
            )
            leaf_ids += leaf_ids + (bins[feature] > split_bin)
            features.append(feature)
            thresholds.append(bin_edges[feature][split_bin])
        neg_gradients, hessians = (
            np.bincount(leaf_ids, values, 2**depth) for values in derivatives
        )
        leaf_values = learning_rate * neg_gradients / (hessians + l2_penalty)
        log_odds += leaf_values[leaf_ids]
        trees.append((features, thresholds, leaf_values))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _find_best_split(
    hist_indices: np.ndarray,
    n_leaves: int,
    n_splits: int,
    derivatives: tuple,
    l2_penalty: float,
) -> tuple[float, int]:
    """Return the gain and bin index of the best split shared by all leaves."""
    neg_gradients, hessians = (
        np.bincount(hist_indices, values, n_leaves * (_MAX_SPLITS + 1))
        .reshape(n_leaves, -1)
        .cumsum(axis=1)
        for values in derivatives
    )
    left_scores = neg_gradients**2 / (hessians + l2_penalty)
    right_scores = (neg_gradients[:, -1:] - neg_gradients) ** 2 / (
        hessians[:, -1:] - hessians + l2_penalty
    )
    gains = (left_scores + right_scores).sum(axis=0)[:n_splits]
    return gains.max(), gains.argmax()
