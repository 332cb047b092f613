"""Per-class interpolated Kneser-Ney models that back off to a shared distribution.

Each n-gram of symbols is packed into one integer, with its last symbol in the lowest bits.
"""

import numpy as np
import pandas as pd

SYMBOL_BITS = 20
MAX_ORDER = 63 // SYMBOL_BITS


class KneserNey:
    """One model per column of ``counts``, whose rows correspond to the distinct packed ``ngrams``.

    The highest order uses raw counts. Lower orders use continuation counts: the number of distinct
    contexts in which the class saw an n-gram. Unigrams back off to a shared distribution, built by
    summing their counts across classes with add-one smoothing. An n-gram unseen in one class thus
    gets a probability informed by the other classes.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        order: int,
        n_symbols: int,
        discount: float,
    ):
        self._levels = []
        for n in range(order, 0, -1):
            contexts, context_idx = np.unique(
                ngrams >> SYMBOL_BITS, return_inverse=True
            )
            context_totals = _sum_by_group(context_idx, counts, len(contexts))
            discounted_probs = np.maximum(counts - discount, 0) / np.maximum(
                context_totals[context_idx], 1
            )
            backoffs = 1 - _sum_by_group(context_idx, discounted_probs, len(contexts))
            self._levels.insert(
                0,
                (
                    _LookupTable(ngrams, discounted_probs, 0),
                    _LookupTable(contexts, backoffs, 1),
                ),
            )
            if n > 1:
                ngrams, suffix_idx = np.unique(
                    _ngram_suffix(ngrams, n - 1), return_inverse=True
                )
                counts = _sum_by_group(suffix_idx, counts > 0, len(ngrams))
        shared_counts = 1 + np.bincount(ngrams, counts.sum(axis=1), n_symbols)
        self._shared = shared_counts / shared_counts.sum()

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last symbol | preceding symbols) for each packed n-gram and class."""
        probs = self._shared[_ngram_suffix(ngrams, 1), None]
        for n, (discounted_probs, backoffs) in enumerate(self._levels, 1):
            suffixes = _ngram_suffix(ngrams, n)
            probs = (
                discounted_probs[suffixes] + backoffs[suffixes >> SYMBOL_BITS] * probs
            )
        return probs


class _LookupTable:
    """Maps keys to rows of values, with a default for missing keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        self._keys = pd.Index(keys)
        self._values = np.vstack([values, np.full(values.shape[1], default)])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]


def _ngram_suffix(ngrams: np.ndarray, n_symbols: int) -> np.ndarray:
    return ngrams & (2 ** (SYMBOL_BITS * n_symbols) - 1)


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in values.T]
    )
