"""Score toxicity by comparing toxic and non-toxic Kneser-Ney language models.

A text's *log ratio* is its log-likelihood under the toxic model minus that under the non-toxic
model, normalized by length. Platt scaling converts the log ratio to a score.

Most words are too rare or too evenly distributed to predict the class, and their sampling noise
would outweigh the few that do. A word therefore gets its own symbol only if it is significantly
more frequent in toxic texts. Otherwise it backs off to its longest qualifying stem, and finally to
a shared out-of-vocabulary (OOV) symbol. Given a shared symbol, each word it represents is equally
likely in both classes, so that term cancels out of the ratio.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm.arrays import owners
from reeltally.llm.kneser_ney import MAX_ORDER, SYMBOL_BITS, KneserNey
from reeltally.llm.words import SPLIT_ON_PUNCTUATION, TokenizedTexts
from reeltally.llm.workers import make_column_udf, map_slices, text_or_empty
from reeltally.sources.scratch import workspace

_OOV_SYMBOL = 0
_STEM_BYTES = (6, 4)
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for a toxicity model.

    Training uses at most ``max_labelled`` labelled documents, sampled by a hash of their ids. A
    word or stem gets a symbol if it is at least ``min_lift`` times as frequent in toxic texts as in
    non-toxic ones, with a G-statistic of at least ``min_evidence`` (10 is a p-value of about
    1/600). The model is broadcast, so fitting fails if the sample has more than ``max_ngrams``
    distinct symbol n-grams. In that case, raise ``min_evidence`` or lower ``max_labelled``.
    """

    max_labelled: int = 30_000
    order: int = 2
    discount: float = 0.75
    min_lift: float = 10.0
    min_evidence: float = 10.0
    max_ngrams: int = 5_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models, with the ``slope`` and ``intercept`` for Platt scaling."""

    vocabulary: "_Vocabulary"
    models: KneserNey
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full ``text`` of every row, including rows with null or duplicate ids.

        Returns ``doc_id``, the per-token ``log_ratio``, and a ``score`` from 0 to 1, where 0.5 or
        more means toxic. Null texts and texts with no words get a log ratio and score of 0. Other
        columns are not read.
        """
        with_ratio = docs.select(
            "doc_id", self._ratio(docs.sparkSession).alias("ratio")
        )
        return with_ratio.select(
            "doc_id",
            F.coalesce("ratio", F.lit(0.0)).alias("log_ratio"),
            self._curve(F.col("ratio")).alias("score"),
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows whose ``score`` is below the threshold, preserving all columns."""
        with_ratio = docs.select(
            F.struct("*").alias("row"), self._ratio(docs.sparkSession).alias("r")
        )
        return with_ratio.where(self._curve(F.col("r")) < threshold).select("row.*")

    def _ratio(self, spark: SparkSession) -> Column:
        model_bc = spark.sparkContext.broadcast(self)
        ratio_udf = make_column_udf(
            spark, lambda texts: model_bc.value._ratios(texts), "double"
        )
        return ratio_udf(text_or_empty())

    def _ratios(self, texts: pa.Array) -> pa.Array:
        ngrams, lengths = self.vocabulary.ngrams(texts)
        codes, unique_ngrams = pd.factorize(ngrams)
        nontoxic_logp, toxic_logp = np.log(self.models.probabilities(unique_ngrams)).T
        sums = np.bincount(
            owners(lengths), (toxic_logp - nontoxic_logp)[codes], len(lengths)
        )
        return pa.array(sums / np.maximum(lengths, 1), mask=lengths == 0)

    def _curve(self, ratio: Column) -> Column:
        return F.coalesce(
            (1 + F.tanh((self.slope * ratio + self.intercept) / 2)) / 2, F.lit(0.0)
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Other labels, null ids and labels with no matching document are ignored. Texts are deduplicated
    and labelled toxic if any duplicate is. If either class has no examples, there is nothing to
    compare, and the model scores every text near 0.
    """
    if not 1 <= config.order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}, not {config.order}")
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .where(F.col("toxic").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(config.max_labelled)
    )
    with workspace(docs.sparkSession) as materialize:
        labelled = docs.select("doc_id", "text").join(
            F.broadcast(materialize(sampled_labels)), "doc_id"
        )
        sample = materialize(
            labelled.groupBy(text_or_empty()).agg(F.max("toxic").alias("toxic"))
        )
        n_toxic, n_texts = sample.agg(
            F.count_if(F.col("toxic") == 1), F.count("*")
        ).first()
        vocabulary = _Vocabulary(
            _select_discriminative_keys(sample, n_toxic, n_texts, config), config.order
        )
        model = ToxicityModel(vocabulary, _fit_models(sample, vocabulary, config))
        if n_toxic in (0, n_texts):
            return ToxicityModel(vocabulary, model.models, 0.0, -20.0)
        calibration_data = (
            sample.select(model._ratio(docs.sparkSession), "toxic").dropna().toArrow()
        )
    coefs = _fit_platt_scaling(
        *(column.to_numpy() for column in calibration_data.columns)
    )
    return ToxicityModel(vocabulary, model.models, *coefs)


class _Vocabulary:
    """Encode texts as bit-packed n-grams of symbols."""

    def __init__(self, keys: np.ndarray, order: int):
        self._keys = pd.Index(np.sort(keys))
        self._order = order
        self.n_symbols = 1 + len(keys)

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each word, and the word count of each text.

        There are no start or end symbols, since text boundaries do not predict the class.
        """
        words = TokenizedTexts(texts, SPLIT_ON_PUNCTUATION)
        codes, keys = _backoff_keys(words)
        word_symbols = np.full(keys.shape[1], _OOV_SYMBOL)
        for indices in map(self._keys.get_indexer, keys[::-1]):
            word_symbols[indices >= 0] = 1 + indices[indices >= 0]
        ngrams = symbols = word_symbols[codes]
        for _ in range(self._order - 1):
            contexts = np.roll(ngrams, 1)
            contexts[words.offsets[:-1][words.counts > 0]] = _OOV_SYMBOL
            ngrams = contexts << SYMBOL_BITS | symbols
        return ngrams, words.counts


def _backoff_keys(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Factorize words into codes and hashes, with a row for full words and one per stem length."""
    codes, hashes = pd.factorize(words.hashes())
    word_idx = np.empty(len(hashes), np.int64)
    word_idx[codes] = np.arange(len(codes))
    starts = words.starts[word_idx]
    lengths = words.ends[word_idx] - words.starts[word_idx]
    stems = [
        words.hash_spans(starts, np.minimum(lengths, n)) + np.uint64(n)
        for n in _STEM_BYTES
    ]
    return codes, np.stack([hashes, *stems]).view(np.int64)


def _select_discriminative_keys(
    sample: DataFrame, n_toxic: int, n_texts: int, config: TrainingConfig
) -> np.ndarray:
    """Return the hashes of words and stems that are significantly more frequent in toxic texts."""

    def count_doc_frequencies(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = TokenizedTexts(rows["text"], SPLIT_ON_PUNCTUATION)
        codes, keys = _backoff_keys(words)
        for key_codes, unique_keys in map(pd.factorize, keys):
            key_text_pairs = pd.unique(
                key_codes[codes] * len(rows) + owners(words.counts)
            )
            key_idx, text_idx = np.divmod(key_text_pairs, len(rows))
            yield _counts_by_class(
                unique_keys[key_idx], rows["toxic"].to_numpy()[text_idx]
            )

    def g_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0.0)

    pooled_rate = (F.col("ordinary") + F.col("toxic")) / max(n_texts, 1)
    g_statistic = sum(
        g_term(F.col(name), size * pooled_rate)
        + g_term(size - F.col(name), size * (1 - pooled_rate))
        for name, size in {"ordinary": n_texts - n_toxic, "toxic": n_toxic}.items()
    )
    has_min_lift = (
        F.col("toxic") * (n_texts - n_toxic)
        >= config.min_lift * F.col("ordinary") * n_toxic
    )
    selected = _sum_by_class(sample, count_doc_frequencies).where(
        has_min_lift & (g_statistic >= config.min_evidence)
    )
    return _collect_bounded(selected.select("key"), 2**SYMBOL_BITS - 1, "symbols")[
        "key"
    ].to_numpy()


def _fit_models(
    sample: DataFrame, vocabulary: _Vocabulary, config: TrainingConfig
) -> KneserNey:
    ngram_counts = _sum_by_class(sample, partial(_count_ngrams, vocabulary))
    ngrams, *counts = (
        c.to_numpy()
        for c in _collect_bounded(ngram_counts, config.max_ngrams, "n-grams").columns
    )
    return KneserNey(
        ngrams,
        np.column_stack(counts),
        config.order,
        vocabulary.n_symbols,
        config.discount,
    )


def _count_ngrams(
    vocabulary: _Vocabulary, rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    ngrams, lengths = vocabulary.ngrams(rows["text"])
    yield _counts_by_class(ngrams, np.repeat(rows["toxic"].to_numpy(), lengths))


def _counts_by_class(keys: np.ndarray, is_toxic: np.ndarray) -> pa.RecordBatch:
    codes, unique_keys = pd.factorize(keys)
    counts = np.bincount(2 * codes + is_toxic, minlength=2 * len(unique_keys))
    return pa.record_batch(
        {"key": unique_keys, "ordinary": counts[::2], "toxic": counts[1::2]}
    )


def _sum_by_class(sample: DataFrame, count_func: Callable) -> DataFrame:
    partial_counts = map_slices(
        sample, count_func, "key bigint, ordinary bigint, toxic bigint"
    )
    return partial_counts.groupBy("key").agg(
        *[F.sum(name).alias(name) for name in ("ordinary", "toxic")]
    )


def _collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    table = rows.limit(max_rows + 1).toArrow()
    if len(table) > max_rows:
        raise ValueError(
            f"more than {max_rows} {description}: raise min_evidence or lower max_labelled"
        )
    return table


def _fit_platt_scaling(ratios: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on the ratios. Platt's smoothed targets keep the slope finite."""
    n_toxic = is_toxic.sum()
    targets = np.where(
        is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (len(ratios) - n_toxic + 2)
    )
    features = np.column_stack([ratios, np.ones(len(ratios))])

    def log_loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (np.logaddexp(0, logits) - targets * logits).sum()

    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        scores = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = (features.T * scores * (1 - scores)) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, (scores - targets) @ features)
        coefs = min(
            (coefs - step / 4**n_backtracks for n_backtracks in range(5)), key=log_loss
        )
    return float(coefs[0]), float(coefs[1])
