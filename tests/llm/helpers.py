"""Helpers for building small corpora with edge cases and reading the sample tables."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.jobs import Job, get_reference_sql
from reeltally.sources.tables import create_local_dataframe
from tests.helpers import assert_same_rows, collect_rows

# Column names that the operators use internally and that input columns could collide with.
CONFLICTING_COLUMNS = (
    "row findings digest locator others content score ratio r role class_id leader size serial "
    "ids chunk shard start host path rule verdict winner item side part toxic dotted.name"
).split()

# Synthetic edge cases: null, blank, punctuation-only, non-Latin scripts and control bytes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "?!",
    "one",
    "ONE  two\nThree",
    "Ärger ÄRGER ΟΔΟΣ İ é     \x1c 梦想 🙂",
    "nul\x00byte <|endoftext|> it's",
    "x" * 70 + " " + "x" * 71,
]


def random_prose(n_words: int, seed: int, vocab_size: int = 5_000) -> str:
    """Generate text by sampling words uniformly from a synthetic vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return (id, text) rows with the edge-case texts, a very long text and one duplicate row."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, random_prose(60_000, seed=first_id)], first_id)
    )
    return [*rows, rows[5]]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    df = create_local_dataframe(spark, list(rows), schema).repartition(3)
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows using ``table``."""
    return table(spark, rows, "doc_id bigint, text string")


def read_sample_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return collect_rows(
        pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    )


def assert_query_matches_sql(spark: SparkSession, query: Job, data_dir: str) -> None:
    """Assert that a query's column names and rows match those of its reference SQL."""
    with duckdb.connect() as db:
        for name in ("documents", "benchmark", "pages"):
            db.from_arrow(pq.read_table(f"{data_dir}/{name}.parquet")).create(name)
        expected = db.sql(get_reference_sql(query)).to_arrow_table()
    result_df = query(spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, collect_rows(expected))


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
