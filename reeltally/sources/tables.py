"""Read and write the rating service's Parquet input tables and job output tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from reeltally import settings
from reeltally.sources.folders import Folder, require_no_overlap, require_replaceable
from reeltally.sources.scratch import materialize, new_folder

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating_raw string, rated_at timestamp",
    "movies": "movie_id bigint, title string, genres string",
    "input_lines": "file_name string, line_no bigint, line_text string",
    "pick_lines": "folder string, file_name string, line_no bigint, line_text string",
    "rating_lists": (
        "movie_id bigint, title string, pairs array<struct<user_id: bigint, rating_raw: string>>"
    ),
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, change_kind string, "
        "rating_raw string, rated_at timestamp, received_at timestamp"
    ),
    "movie_edits": (
        "edit_id bigint, movie_id bigint, change_kind string, title string, genres string, "
        "edited_at timestamp"
    ),
}
SCHEMAS |= {f"rental_{name}": SCHEMAS[name] for name in ("movies", "ratings")}


class InvalidInputError(ValueError):
    """An input is missing, incomplete or malformed, or conflicts with an earlier input."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return read_checked(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def read_checked(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with a schema, raising on missing fields that Spark would fill with nulls."""
    df = spark.read.schema(schema).parquet(path)
    try:
        inferred_df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # Treat a directory with no files as an empty table.
        return df
    if missing := _field_names(df.schema) - _field_names(inferred_df.schema):
        raise InvalidInputError(f"{path} lacks {', '.join(sorted(missing))}")
    return df


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream that picks up new files."""
    if not Folder(spark, f"{data_dir}/{name}.parquet").exists():
        raise FileNotFoundError(f"{data_dir} has no table {name}.parquet")
    reader = spark.readStream.option(
        "maxBytesPerTrigger", settings.BATCH_BYTES.get(spark)
    )
    # The file source treats a plain path as a directory. A brace glob also matches a single file.
    return reader.schema(SCHEMAS[name]).parquet(f"{data_dir}/{{{name}.parquet}}")


def output_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None, label: str
) -> str:
    """Return ``output_dir`` after checking it overlaps no input table, or a new folder if None."""
    if output_dir is None:
        return new_folder(spark, label)
    require_no_overlap(
        spark, output_dir, [f"{data_dir}/{name}.parquet" for name in SCHEMAS]
    )
    return output_dir


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return the stored table."""
    require_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_new(rows: DataFrame, path: str, source_col: str) -> DataFrame:
    """Append the rows that are not already in the table, and return the full table.

    Loads are idempotent, and retrying a failed load completes it. ``source_col`` names a column
    that identifies a delivery, such as a file name or an event id. Only existing rows from the
    same sources are shuffled for the comparison.
    """
    spark, schema = rows.sparkSession, rows.schema
    partitions = [name.partition("batch=")[2] for name in Folder(spark, path).names()]
    batch_ids = [int(value) for value in partitions if value.isdigit()]
    if batch_ids:
        sources = materialize(rows.select(source_col).distinct())
        existing_rows = read_batches(spark, path, schema).join(
            sources, source_col, "left_semi"
        )
        join_conditions = [
            F.col(f"new.{name}").eqNullSafe(F.col(f"known.{name}"))
            for name in rows.columns
        ]
        rows = rows.alias("new").join(
            existing_rows.alias("known"), join_conditions, "left_anti"
        )
    # Write a new partition: appending in place could commit partial files from a killed load.
    append_batch(rows, path, max(batch_ids, default=-1) + 1)
    return read_batches(spark, path, schema)


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch to its own partition, which is overwritten if the batch is replayed."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read all partitions written to a table by ``append_batch``."""
    if not Folder(spark, path).exists():
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path).drop("batch")


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small local DataFrame via Arrow, so it needs no tasks and has a known size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def _field_names(data_type: DataType, prefix: str = "") -> set[str]:
    if isinstance(data_type, ArrayType):
        return _field_names(data_type.elementType, prefix)
    if isinstance(data_type, StructType):
        return set().union(
            *(_field_names(f.dataType, f"{prefix}.{f.name}") for f in data_type.fields)
        )
    return {prefix[1:].lower()}
