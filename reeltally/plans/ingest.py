"""Inspect input files and load them into typed tables.

Each load writes its output table alongside a problems table containing quarantined lines and
invalid ratings. The ``*_folder(s)`` functions are the entry points for raw files. The jobs below
them apply the same logic to deliveries already stored as tables of raw lines.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reeltally.operators import delivery, ratings
from reeltally.sources.folders import require_no_overlap
from reeltally.sources.tables import (
    InvalidInputError,
    append_batch,
    output_folder,
    read_batches,
    read_table,
    replace_table,
    create_local_dataframe,
)
from reeltally.sources.text import read_lines, read_numbered_lines

_LOADED_FILE_SCHEMA = "folder string, file_name string, content string, load_no bigint"


def load_catalogue_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``<output_dir>/catalogue`` with the accepted lines and return the table."""
    replace_table(_problems(lines, "movies"), f"{output_dir}/catalogue_problems")
    return replace_table(delivery.typed_catalogue(lines), f"{output_dir}/catalogue")


def load_rating_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Append accepted lines from new rating files to ``<output_dir>/ratings`` and return the table.

    Files are identified by name. A file already loaded with the same lines is skipped. If two
    different files share a name, the load raises ``InvalidInputError`` and writes nothing.
    """
    lines = lines.withColumn("folder", F.lit(""))
    return _load_ratings(lines, lines.where, output_dir)


def load_catalogue_folder(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Load the catalogue files in a folder, overwriting any previous load.

    Duplicate file names are handled as in ``load_rating_lines``. Rating files are not opened.
    """
    require_no_overlap(spark, output_dir, [input_dir])
    files = _new_files(
        read_lines(spark, [input_dir]).filter(delivery.is_catalogue_file()), known=[]
    )
    lines = read_numbered_lines(spark, [input_dir], _is_in_files(files))
    return load_catalogue_lines(lines.drop("folder"), output_dir)


def load_ratings_folder(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Load the rating files in a folder. Idempotent: reloading the same files adds no rows."""
    require_no_overlap(spark, output_dir, [input_dir])
    read_numbered = partial(read_numbered_lines, spark, [input_dir])
    return _load_ratings(read_lines(spark, [input_dir]), read_numbered, output_dir)


def audit_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the data quality issues in each file in a folder."""
    return delivery.audit(read_lines(spark, [input_dir]))


def read_key_value_folders(spark: SparkSession, input_dirs: Sequence[str]) -> DataFrame:
    """Read tab-separated files from any number of folders into one DataFrame."""
    return delivery.split_key_values(read_lines(spark, input_dirs).drop("file_name"))


def load_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a delivery's catalogue lines to a typed table.

    One row per line with a numeric id: ``file_name``, ``line_no``, ``movie_id``, and the raw
    ``title`` and ``genres``. Duplicate ids are kept; see ``title_per_movie``.
    """
    output_dir = output_folder(spark, data_dir, output_dir, "load")
    return load_catalogue_lines(read_table(spark, data_dir, "input_lines"), output_dir)


def load_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a delivery's rating lines to a typed table.

    One row per line with two numeric ids: ``file_name``, ``line_no``, ``user_id``, ``movie_id``,
    ``rating`` and ``rated_at``. Unparseable ratings and timestamps become null.
    """
    output_dir = output_folder(spark, data_dir, output_dir, "load")
    return load_rating_lines(read_table(spark, data_dir, "input_lines"), output_dir)


def input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in each file of a delivery before it is processed.

    Each line counts once, under the first check it fails: ``n_short``, ``n_headers``,
    ``n_bad_ids`` or ``n_bad_values`` (an empty title or an invalid rating). All other lines count
    as ``n_good``. ``passes_strict`` indicates whether a strict report would accept the file.
    """
    return delivery.audit(read_table(spark, data_dir, "input_lines"))


def scan_routed_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each input line as catalogue or ratings based on its file name."""
    return delivery.with_file_kind(read_table(spark, data_dir, "input_lines"))


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop header lines wherever they appear in a delivery, keeping all other lines."""
    return delivery.drop_headers(read_table(spark, data_dir, "input_lines"))


def scan_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input catalogue as parsed for the report, with ids as raw strings."""
    return delivery.catalogue_fields(read_table(spark, data_dir, "input_lines")).drop(
        "genres"
    )


def scan_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input ratings as parsed for the report, with ids and ratings as raw strings."""
    return delivery.rating_fields(read_table(spark, data_dir, "input_lines")).drop(
        "time_raw"
    )


def scan_key_value_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tab-separated files into keys and values, keeping the source file and line number."""
    return delivery.split_key_values(read_table(spark, data_dir, "pick_lines"))


def union_key_value_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union tab-separated files from several folders into one key-value table.

    One row per line, including blank and duplicate lines: ``folder``, ``line_key`` (the text before
    the first tab) and ``line_value`` (the text after it).
    """
    lines = read_table(spark, data_dir, "pick_lines")
    return delivery.split_key_values(lines.select("folder", "line_text"))


def parse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored rating as a number, using null for invalid values."""
    return ratings.parse_ratings(read_table(spark, data_dir, "ratings"))


def rejected_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write non-numeric ratings to a rejects table so that their senders can be notified.

    Rows are unchanged except for an added ``reason``: 'missing' for null or blank text, otherwise
    'not_a_number'.
    """
    rejects = ratings.rejected_ratings(read_table(spark, data_dir, "ratings"))
    return replace_table(rejects, output_folder(spark, data_dir, output_dir, "rejects"))


def _load_ratings(
    lines: DataFrame, read_numbered: Callable[[Column], DataFrame], output_dir: str
) -> DataFrame:
    """Load one batch. Files are logged last, so the next load overwrites an incomplete batch."""
    spark = lines.sparkSession
    file_log_path = f"{output_dir}/rating_files"
    known = read_batches(spark, file_log_path, _LOADED_FILE_SCHEMA).collect()
    files = _new_files(lines.filter(~delivery.is_catalogue_file()), known)
    new_lines = read_numbered(_is_in_files(files)).drop("folder")
    typed_ratings = delivery.typed_ratings(new_lines)
    if files or not known:
        load_no = max((file.load_no for file in known), default=-1) + 1
        append_batch(
            _problems(new_lines, "ratings"), f"{output_dir}/rating_problems", load_no
        )
        append_batch(typed_ratings, f"{output_dir}/ratings", load_no)
        loaded_files = create_local_dataframe(
            spark, [(*file, load_no) for file in files], _LOADED_FILE_SCHEMA
        )
        append_batch(loaded_files.coalesce(1), file_log_path, load_no)
    return read_batches(spark, f"{output_dir}/ratings", typed_ratings.schema)


def _new_files(lines: DataFrame, known: Sequence[Row]) -> list[Row]:
    """Return the files not yet loaded, deduplicated by name.

    The list collected to the driver is no larger than Spark's own file listing.
    """
    checksums = F.bit_xor(F.xxhash64("line_text")), F.sum(F.hash("line_text"))
    fingerprint = F.concat_ws(":", F.count("*"), *checksums).alias("content")
    fingerprints = {file.file_name: file.content for file in known}
    new_files = []
    for file in sorted(lines.groupBy("folder", "file_name").agg(fingerprint).collect()):
        if file.file_name not in fingerprints:
            fingerprints[file.file_name] = file.content
            new_files.append(file)
        elif fingerprints[file.file_name] != file.content:
            raise InvalidInputError(
                f"two different files are named {file.file_name}: rename the later"
            )
    return new_files


def _is_in_files(files: Sequence[Row]) -> Column:
    paths = [f"{file.folder}/{file.file_name}" for file in files]
    return F.concat_ws("/", "folder", "file_name").isin(paths)


def _problems(lines: DataFrame, file_kind: str) -> DataFrame:
    return delivery.find_problem_lines(lines, numeric_ids=True).filter(
        F.col("file_kind") == file_kind
    )
