"""Helpers for reading text corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following tables, each of which may have additional columns.

    * ``documents``: ``doc_id``, ``text``
    * ``labels``: ``doc_id``, ``toxic``
    * ``benchmark``: ``item_id``, ``text``
    * ``pages``: ``page_id``, ``url``, ``html``
    * ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
    """
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
