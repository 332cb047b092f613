"""Read folders of text files as one row per line, and read and write the report file."""

import itertools
import uuid
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally import settings
from reeltally.sources.folders import Folder, require_replaceable
from reeltally.sources.scratch import materialize

REPORT_FILE = "part-00000.txt"


def read_lines(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read the folders recursively as ``folder, file_name, line_text``, keeping duplicates.

    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return _scan(spark, folders).select(*_line_columns())


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder like ``read_lines``, as a stream that picks up new files."""
    reader = spark.readStream.option(
        "maxBytesPerTrigger", settings.BATCH_BYTES.get(spark)
    )
    return reader.text(folder, recursiveFileLookup=True).select(*_line_columns())


def read_numbered_lines(
    spark: SparkSession, folders: Sequence[str], files: Column | None = None
) -> DataFrame:
    """Read like ``read_lines`` and add ``line_no``, the 1-based line number within each file.

    ``files`` is a predicate on ``folder`` and ``file_name``. Non-matching files are not opened.
    """
    return _add_line_numbers(
        _scan(spark, folders), F.lit(True) if files is None else files
    )


def write_report(fragments: DataFrame, output_dir: str) -> None:
    """Write materialized report fragments to ``REPORT_FILE`` as ``count<TAB>titles`` lines.

    Fragments are streamed to the file in order, so a full line is never buffered in memory. The
    previous report stays in place until the new one is complete. Other visible files are renamed
    with a '_' prefix so that readers skip them. Newlines in titles are replaced with spaces.
    """
    require_replaceable(fragments.sparkSession, output_dir)
    folder = Folder(fragments.sparkSession, output_dir)
    sorted_fragments = fragments.orderBy("n_users", "fragment").select(
        "n_users", "titles"
    )
    folder.publish(REPORT_FILE, _report_pieces(sorted_fragments.toLocalIterator()))
    for name in folder.names():
        if name != REPORT_FILE and not name.startswith(("_", ".")):
            folder.rename(name, f"_leftover-{uuid.uuid4().hex[:8]}-{name}")
    folder.mark("_SUCCESS")


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read a written report back as ``line_no`` and ``line_text``."""
    return _add_line_numbers(_scan(spark, [folder], "\n"), F.lit(True)).select(
        "line_no", "line_text"
    )


def _report_pieces(fragments: Iterable[tuple[int, str]]) -> Iterator[bytes]:
    for n_users, line_fragments in itertools.groupby(
        fragments, key=lambda fragment: fragment[0]
    ):
        prefix = f"{n_users}\t"
        for _, titles in line_fragments:
            yield (prefix + titles.replace("\n", " ")).encode()
            prefix = " "
        yield b"\n"


def _add_line_numbers(raw_lines: DataFrame, files: Column) -> DataFrame:
    """Add 1-based line numbers for each file that matches the ``files`` predicate.

    Large files are still read in parallel and their lines are never sorted: each split's offset
    comes from the line counts of the preceding splits. The files are scanned only once, because
    Spark may split them differently after the cluster scales up or down.
    """
    lines = materialize(
        raw_lines.select(
            *_line_columns(),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
        )
        .filter(files)
        .withColumn("serial", F.monotonically_increasing_id())
    )
    cumulative_window = Window.partitionBy("path").orderBy("split")
    split_offsets = materialize(
        lines.groupBy("path", "split")
        .agg(F.count("*").alias("n_lines"), F.max("serial").alias("last"))
        .select(
            "path",
            "split",
            (F.sum("n_lines").over(cumulative_window) - F.col("last")).alias("shift"),
        )
    )
    return lines.join(split_offsets, ["path", "split"]).select(
        "folder",
        "file_name",
        (F.col("serial") + F.col("shift")).alias("line_no"),
        "line_text",
    )


def _scan(
    spark: SparkSession, folders: Sequence[str], line_sep: str | None = None
) -> DataFrame:
    return spark.read.text(list(folders), lineSep=line_sep, recursiveFileLookup=True)


def _line_columns() -> list[Column]:
    folder = F.regexp_replace("_metadata.file_path", r"/[^/]*\z", "")
    return [
        _decode_uri(folder).alias("folder"),
        _decode_uri(F.col("_metadata.file_name")).alias("file_name"),
        F.make_valid_utf8("value").alias("line_text"),
    ]


def _decode_uri(encoded: Column) -> Column:
    """Decode Spark's percent-encoded file metadata, treating '+' as a literal character."""
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)
