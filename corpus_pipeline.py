"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but
the last are row filters that preserve every column. Empty input produces empty output.

The stages share executors, so they use small Arrow batches and read buffers. A stage called on its
own does not restore these session settings, because its result is evaluated lazily.
"""

from pyspark.sql import DataFrame, SparkSession

from reeltally.llm import pieces
from reeltally.llm.decontamination import decontaminate
from reeltally.llm.exact_dedup import drop_exact_duplicates
from reeltally.llm.near_dedup import drop_near_duplicates
from reeltally.llm.queries import PIECE_MODEL, train_toxicity_model
from reeltally.llm.tables import read_table, tokenizer_file
from reeltally.llm.workers import get_small_batch_conf
from reeltally.session import configured
from reeltally.sources.scratch import materialize, materialize_iteration


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on labelled data and drop toxic documents. Keep null and empty texts."""
    _configure_small_batches(spark)
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Identical rows are reduced to one. Null, empty and blank texts form a single duplicate group.
    """
    _configure_small_batches(spark)
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with a null id are kept."""
    _configure_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Keep empty texts."""
    _configure_small_batches(spark)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token ``ids`` to each row, verified by decoding. A null text has no ids."""
    _configure_small_batches(spark)
    return pieces.encode(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    (_, first_stage), *remaining_stages = STAGES
    with configured(spark, get_small_batch_conf(spark)):
        docs = materialize(
            first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
        )
        for _, stage in remaining_stages:
            docs = materialize_iteration(docs, stage(spark, docs, sf_dir))
    return docs


def _configure_small_batches(spark: SparkSession) -> None:
    for key, value in get_small_batch_conf(spark).items():
        spark.conf.set(key, value)
