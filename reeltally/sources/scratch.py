"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. Unlike blocks held by executors they survive
the loss of a machine, and their file sizes tell Spark truthfully which side of a join is small.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reeltally.session import is_local
from reeltally.sources.folders import Folder

_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which may be left unset only in local mode."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _process_temp_folder()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root, for jobs with no explicit output path."""
    return f"{shared_root(spark)}/reeltally/{label}-{uuid.uuid4().hex}"


def temp_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under the shared root that is deleted recursively on application exit."""
    folder = Folder(spark, new_folder(spark, label))
    folder.file_system.mkdirs(folder.location)
    folder.file_system.deleteOnExit(folder.location)
    return folder.path


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Checkpoint a DataFrame to Parquet, computing it once and truncating its lineage.

    The files are deleted when the result is passed to ``release``, or otherwise on application
    exit. The result belongs to ``spark`` if given, and to the input's session by default.
    """
    spark = spark or rows.sparkSession
    path = new_folder(spark, "scratch")
    rows.write.mode("errorifexists").parquet(path)
    folder = Folder(spark, path)
    folder.file_system.deleteOnExit(folder.location)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read again."""
    for df in materialized_dfs:
        folder = _materialized_folders.pop(df)
        folder.file_system.delete(folder.location, True)
        folder.file_system.cancelDeleteOnExit(folder.location)


def materialize_iteration(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize an iteration's result, then release the previous one if it was materialized."""
    materialized_df = materialize(rows)
    if previous_df in _materialized_folders:
        release(previous_df)
    return materialized_df


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function whose results are all released when the context exits."""
    materialized_dfs = []

    def checkpoint(rows: DataFrame) -> DataFrame:
        materialized_dfs.append(materialize(rows, spark))
        return materialized_dfs[-1]

    try:
        yield checkpoint
    finally:
        release(*materialized_dfs)


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a single DataFrame and release it when the context exits."""
    with workspace(spark) as checkpoint:
        yield checkpoint(rows)


@functools.cache
def _process_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='reeltally-')}"
