"""Helpers for building small input tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from reeltally import settings
from reeltally.jobs import Job, get_reference_sql, with_shared_definitions
from reeltally.sources.tables import SCHEMAS

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_PAIRS = pa.list_(pa.struct({"user_id": _ID, "rating_raw": _TEXT}))
ARROW_SCHEMAS = {
    "ratings": dict(user_id=_ID, movie_id=_ID, rating_raw=_TEXT, rated_at=_TIME),
    "movies": dict(movie_id=_ID, title=_TEXT, genres=_TEXT),
    "input_lines": dict(file_name=_TEXT, line_no=_ID, line_text=_TEXT),
    "pick_lines": dict(folder=_TEXT, file_name=_TEXT, line_no=_ID, line_text=_TEXT),
    "rating_lists": dict(movie_id=_ID, title=_TEXT, pairs=_PAIRS),
    "rating_feed": dict(
        event_id=_ID,
        user_id=_ID,
        movie_id=_ID,
        change_kind=_TEXT,
        rating_raw=_TEXT,
        rated_at=_TIME,
        received_at=_TIME,
    ),
    "movie_edits": dict(
        edit_id=_ID,
        movie_id=_ID,
        change_kind=_TEXT,
        title=_TEXT,
        genres=_TEXT,
        edited_at=_TIME,
    ),
}
ARROW_SCHEMAS |= {
    f"rental_{name}": ARROW_SCHEMAS[name] for name in ("movies", "ratings")
}

# Config overrides that force a few hundred rows through the code paths for very large groups.
FORCE_LARGE_SCALE_CONF = {
    settings.SLICE_ROWS.key: 5,
    settings.TILE_SIZE.key: 4,
    settings.PAIRS_PER_VOTE.key: 1,
    settings.LINKS_PER_TASK.key: 12,
    settings.MAX_CHANGE_SETS.key: 2,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 25,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.01'."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(
        days=days, **timedelta_kwargs
    )


def write_table(data_dir: Path, name: str, rows: Iterable[tuple]) -> str:
    """Append rows to an input table as a new Parquet file and return the data directory."""
    schema = pa.schema(ARROW_SCHEMAS[name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )
    return str(data_dir)


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    """Write text files from a mapping of relative path to content and return the directory."""
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def report_text(report_dir: Path) -> str:
    """Read the single report file in a directory, ignoring metadata and hidden files."""
    (part_file,) = [
        path for path in report_dir.iterdir() if not path.name.startswith(("_", "."))
    ]
    return part_file.read_bytes().decode()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB query over the input tables, treating missing tables as empty."""
    with duckdb.connect() as db:
        db.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            empty_table = pa.schema(ARROW_SCHEMAS[name]).empty_table()
            db.from_arrow(pq.read_table(path) if path.exists() else empty_table).create(
                name
            )
        return db.sql(statement).to_arrow_table()


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a query with the shared SQL definitions in scope and return its rows."""
    return collect_rows(run_sql(data_dir, with_shared_definitions(statement)))


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples of Python values, preserving row order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [_lists_to_tuples(row) for row in table.to_pylist()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates.

    Floats are compared with a tolerance because summation order can vary.
    """
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert _values_match(got, wanted), f"{got!r:.500} != {wanted!r:.500}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that a job's column names, types and rows match those of its reference SQL."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, get_reference_sql(job))
    assert _schema_signature(actual) == _schema_signature(expected)
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _schema_signature(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _lists_to_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return (True, [_sort_key(element) for element in value])
    return (
        value is not None,
        float(f"{value:.6g}") if isinstance(value, float) else value,
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
