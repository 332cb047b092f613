"""Run vectorized functions inside Spark tasks, on slices of bounded size.

Spark's Arrow batches can hold tens of megabytes of text, and processing needs many times the input
size in working memory, so each batch is split further. A single row is never split.

Spark reuses Python workers across tasks, so each task ends by returning freed memory to the OS.
"""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.sources.folders import Folder
from reeltally.sources.scratch import new_folder

SLICE_BYTES = 2 * 2**20
SLICE_ROWS = 8_192

_SMALL_BATCH_CONF = {
    # Slightly below a power of two, because a batch includes the row that exceeds the limit and
    # Arrow grows its buffers by doubling.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**20 * 7 // 8),
    "parquet.hadoop.vectored.io.enabled": "false",
}

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def iter_slices(
    rows: Rows, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[Rows]:
    """Recursively halve the rows until each slice is within both limits or is a single row."""
    if len(rows) > max_rows or (len(rows) > 1 and rows.nbytes > max_bytes):
        yield from iter_slices(rows[: len(rows) // 2], max_bytes, max_rows)
        yield from iter_slices(rows[len(rows) // 2 :], max_bytes, max_rows)
    elif len(rows):
        yield rows


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` and return the output batches as a DataFrame."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in iter_slices(batch, max_bytes))
        yield from (result for chunk in chunks for result in func(chunk))
        release_freed_memory()

    return df.mapInArrow(run, schema)


def make_column_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps an array to another of the same length.

    All other columns stay in the JVM. The UDF is marked non-deterministic only to stop Spark from
    re-evaluating it for a filter on its result.
    """
    ship_package(spark)

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (func(chunk) for array in arrays for chunk in iter_slices(array))
        release_freed_memory()

    return F.arrow_udf(run, return_type).asNondeterministic()


def get_small_batch_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that transfer text in small batches, preferring values set on the session.

    A running task holds several copies of its Arrow batch, off-heap and in its Python worker. A
    vectored read copies an entire Parquet column chunk through an off-heap buffer, which each
    reader thread then retains.
    """
    return {key: spark.conf.get(key, value) for key, value in _SMALL_BATCH_CONF.items()}


def release_freed_memory() -> None:
    """Return freed pages retained by the Arrow and libc allocators to the OS."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = Folder(spark, f"{new_folder(spark, 'package')}.zip")
    stream = target.file_system.create(target.location)
    stream.write(buffer.getvalue())
    stream.close()
    target.file_system.deleteOnExit(target.location)
    spark.sparkContext.addPyFile(target.path)
    _contexts_with_package.add(spark.sparkContext)
