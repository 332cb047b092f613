"""Score documents with a deleted-interpolation n-gram model (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of
each order. The mixture weights depend on the token's *bucket*: the longest context seen in training
and the bit length of that context's count. To learn the weights, a subset of the training documents
is held out (deleted) from the counts, and the mixtures are fitted to that subset by
expectation-maximisation. Final scores use the counts from all training documents, without pruning.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.ngram_counts import (
    Block,
    Role,
    count_ngrams,
    make_blocks,
    compute_shard_count,
)
from reeltally.llm.workers import text_or_empty
from reeltally.session import configured
from reeltally.sources.scratch import materialize

MAX_ORDER = 4

_N_MAGNITUDE_BUCKETS = 64
# Tokens are pooled for fitting if the ratios of their estimates agree to within a factor of two.
# Ratios below 2^-24 are clamped to the last step, which bounds the number of pools per bucket.
_RATIO_STEPS = 25
_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-7
# Clean up the shuffle files of each n-gram order before the next order writes its own.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SCORES_SCHEMA = "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint"


class ScoringResult(NamedTuple):
    """The scored ``documents`` and the learned interpolation ``weights``.

    ``weights[k, m]`` holds the mixture weights, from the uniform distribution up to the highest
    order, for tokens whose longest seen context is that of the k-gram and has an m-bit count.
    """

    documents: DataFrame
    weights: np.ndarray


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    holdout_one_in: int = 10,
    shard_tokens: int = 1_000_000,
    fan_in: int = 100_000,
) -> ScoringResult:
    """Train on the rows where ``is_training`` is true, then score the ``text`` of all rows.

    Text is split on ASCII whitespace, A-Z is lowercased and an end token is appended, so a null or
    empty text has one token. Duplicate rows are counted each time they occur. The output has one
    row per input row, including those with null or duplicate ids, with these columns:

    * ``doc_id`` and ``is_training``;
    * ``n_tokens``, the token count, and ``n_known``, how many of them were seen in training;
    * ``train_tokens``, the total number of training tokens;
    * ``score``, the text's log10 probability, with all unknown words mapped to a single token;
    * ``base_score``, the same score under an add-one unigram baseline.

    With no training rows, every token is unknown and both scores are 0. Other columns are read only
    by ``is_training``. One in ``holdout_one_in`` training texts is held out to fit the weights.
    The split is by content hash, so no text is predicted from its own duplicates.
    ``shard_tokens`` and ``fan_in`` only affect how counting is partitioned (see ``ngram_counts``).
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}, not {order}")
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(holdout_one_in)) == 0
    training_role = F.when(is_holdout, Role.DELETED.value).otherwise(
        Role.RETAINED.value
    )
    role = (
        F.when(is_training, training_role).otherwise(Role.UNCOUNTED.value).alias("role")
    )
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty(), role)
    blocks = materialize(make_blocks(texts))

    role_totals = np.zeros((len(Role), 2), np.int64)
    for row in (
        blocks.groupBy("role")
        .agg(F.sum("n_tokens"), F.sum(F.size("doc_ids")))
        .collect()
    ):
        role_totals[row.role] = row[1:]
    n_shards = compute_shard_count(role_totals[:, 0].sum(), shard_tokens)
    count_for_order = partial(
        count_ngrams, blocks, n_shards=n_shards, n_blocks=blocks.count(), fan_in=fan_in
    )
    with configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        responses_by_order = [
            materialize(count_for_order(n)) for n in range(order, 0, -1)
        ]
    n_types = responses_by_order[-1].agg(F.sum("n_types")).first()[0] or 0
    responses = reduce(DataFrame.union, responses_by_order)

    retained_estimator = _Estimator(
        order, n_shards, n_types, *role_totals[Role.RETAINED].tolist()
    )
    holdout_blocks = blocks.where(F.col("role") == Role.DELETED.value)
    weights = _fit_weights(
        holdout_blocks, responses.where("after_deletion"), retained_estimator
    )

    training_totals = role_totals[Role.RETAINED] + role_totals[Role.DELETED]
    estimator = _Estimator(order, n_shards, n_types, *training_totals.tolist())
    scores = _cogroup_with_responses(
        blocks,
        responses.where(~F.col("after_deletion")),
        partial(_score_block, estimator, weights),
        f"{_SCORES_SCHEMA}, train_tokens bigint, base_score double, score double",
    )
    return ScoringResult(
        scores, weights.reshape(order + 1, _N_MAGNITUDE_BUCKETS, order + 1)
    )


def fit_mixture(
    likelihoods: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit the mixture weights of fixed components by expectation-maximisation.

    Each row of ``likelihoods`` is an observation whose frequency is given by ``counts``. ``prior``
    adds pseudo-counts to each component so that no weight collapses to zero.
    """
    weights = prior / prior.sum()
    for _ in range(_MAX_ITERATIONS):
        expected_counts = prior + weights * (
            (counts / (likelihoods @ weights)) @ likelihoods
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < _CONVERGENCE_TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class _Estimator:
    """Model settings and corpus totals needed to estimate probabilities from n-gram counts."""

    order: int
    n_shards: int
    n_types: int
    n_tokens: int
    n_docs: int

    def estimates(self, block: Block, answers: pa.Table) -> tuple[np.ndarray, ...]:
        """Return each token's per-order probability estimates, bucket and unigram count."""
        n_block_tokens = block.lengths.sum()
        estimates = np.full((self.order + 1, n_block_tokens), 1 / (self.n_types + 1))
        buckets = np.zeros(n_block_tokens, np.int64)
        context_counts = np.full(n_block_tokens, self.n_tokens)
        for n in range(1, self.order + 1):
            counts = block.counts(answers, n, self.n_shards)
            if n == 1:
                unigram_counts = counts
            estimates[n] = counts / np.maximum(context_counts, 1)
            buckets = np.where(
                context_counts > 0,
                n * _N_MAGNITUDE_BUCKETS + np.frexp(context_counts)[1],
                buckets,
            )
            # Every word is followed by a token, so a context's count equals its count as an n-gram.
            context_counts = block.previous(counts, self.n_docs)
        return estimates, buckets, unigram_counts

    def usable(self, buckets: np.ndarray) -> np.ndarray:
        """Return a mask per bucket: 1 for orders whose context was seen in training, otherwise 0."""
        return (
            np.arange(self.order + 1) <= buckets[:, None] // _N_MAGNITUDE_BUCKETS
        ).astype(float)


def _cogroup_with_responses(
    blocks: DataFrame, answers: DataFrame, block_fn: Callable, schema: str
) -> DataFrame:
    def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return block_fn(block.to_struct_array()[0], block_responses)

    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _fit_weights(
    holdout_blocks: DataFrame, answers: DataFrame, estimator: _Estimator
) -> np.ndarray:
    """Fit mixture weights per bucket. Buckets with no held-out tokens weight usable orders equally."""
    ratio_cols = [f"ratio_{n}" for n in range(estimator.order + 1)]

    def pool_tokens(row: pa.StructScalar, block_responses: pa.Table) -> pa.Table:
        estimates, buckets, _ = estimator.estimates(Block(row), block_responses)
        estimates /= estimates.max(axis=0)
        steps = -np.log2(np.maximum(estimates, 2.0 ** (1 - _RATIO_STEPS)))
        shape = [
            len(ratio_cols) * _N_MAGNITUDE_BUCKETS,
            *[_RATIO_STEPS] * len(ratio_cols),
        ]
        codes, pool_ids = pd.factorize(
            np.ravel_multi_index([buckets, *steps.astype(int)], shape)
        )
        sums = {
            name: np.bincount(codes, values)
            for name, values in zip(ratio_cols, estimates)
        }
        pool_buckets = np.unravel_index(pool_ids, shape)[0]
        return pa.table(
            {
                "bucket": pool_buckets,
                "pool": pool_ids,
                "count": np.bincount(codes),
                **sums,
            }
        )

    def fit_bucket(pools: pa.Table) -> pa.Table:
        bucket = pools["bucket"].to_numpy()[:1]
        counts = pools["count"].to_numpy()
        means = np.column_stack(
            [pools[name].to_numpy() / counts for name in ratio_cols]
        )
        mixture = fit_mixture(means, counts, estimator.usable(bucket)[0])
        return pa.table({"bucket": bucket, "mixture": [mixture]})

    schema = "bucket bigint, pool bigint, count bigint" + "".join(
        f", {r} double" for r in ratio_cols
    )
    mixtures = (
        _cogroup_with_responses(holdout_blocks, answers, pool_tokens, schema)
        .groupBy("bucket", "pool")
        .agg(*[F.sum(name).alias(name) for name in ["count", *ratio_cols]])
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket bigint, mixture array<double>")
    )
    weights = estimator.usable(np.arange(len(ratio_cols) * _N_MAGNITUDE_BUCKETS))
    weights /= weights.sum(axis=1, keepdims=True)
    for bucket, mixture in mixtures.collect():
        weights[bucket] = mixture
    return weights


def _score_block(
    estimator: _Estimator, weights: np.ndarray, row: pa.StructScalar, answers: pa.Table
) -> pa.Table:
    block = Block(row)
    estimates, buckets, unigram_counts = estimator.estimates(block, answers)
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    add_one_probs = (unigram_counts + 1) / (estimator.n_tokens + estimator.n_types + 1)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "is_training": pa.repeat(
                row["role"].as_py() != Role.UNCOUNTED, len(block.firsts)
            ),
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(
                unigram_counts > 0, block.firsts, dtype=np.int64
            ),
            "train_tokens": pa.repeat(estimator.n_tokens, len(block.firsts)),
            "base_score": np.add.reduceat(np.log10(add_one_probs), block.firsts),
            "score": np.add.reduceat(np.log10(interpolated_probs), block.firsts),
        }
    )
