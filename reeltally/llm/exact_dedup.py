"""Incremental exact deduplication of a folder of documents using stateful streaming.

Texts are equal if they are identical after removing all ASCII whitespace. The first stream maps
each new row to a digest and a *locator* (file path and row index). The second stream keeps one
RocksDB state entry per digest, with no TTL, holding the id and locator of its first occurrence.
Any other row with that digest is a *candidate*, and is a duplicate only if its full content matches
the content at the stored locator. A hash collision therefore never merges two texts, and texts with
a unique digest are neither shuffled nor stored.

Source files must not be modified or deleted after they are read, because locators point into them.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally import settings
from reeltally.operators.joins import broadcast_if_small, lookup_join
from reeltally.session import configured
from reeltally.sources.folders import Folder, require_no_overlap
from reeltally.sources.scratch import materialize, temp_folder, workspace
from reeltally.sources.tables import append_batch, read_batches

# Maximum number of locators to broadcast when filtering a scan. Larger sets use a shuffle join.
BROADCAST_LOCATORS = 500_000

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SOURCE_SCHEMA = "doc_id bigint, text string"
_DEDUP_INPUT_SCHEMA = "digest binary, doc_id bigint, n_chars int, locator struct<file: string, row: bigint>"
_DEDUP_OUTPUT_SCHEMA = (
    f"{_DEDUP_INPUT_SCHEMA}, first_id bigint, is_repeat boolean, colliding_text string"
)
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Each run has one stateful batch, so executors only need the state stores of running tasks.
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
}


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as a binary column."""
    return F.unhex(F.sha2(content, 256))


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates a Parquet file or folder of ``doc_id`` and ``text``, with state in ``work_dir``.

    Null, empty and blank texts are treated as equal. Rows are identified by locator, so null ids,
    duplicate ids and duplicate rows are processed like any other row. Other columns are not read.
    """

    spark: SparkSession
    source: str
    work_dir: str
    digest: Callable[[Column], Column] = sha256

    def catch_up(self) -> "ExactDeduplicator":
        """Process the files added since the last run, or resume an interrupted run."""
        require_no_overlap(self.spark, self.work_dir, [self.source])
        reader = self.spark.readStream.schema(_SOURCE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        reader = reader.option(
            "maxBytesPerTrigger", settings.BATCH_BYTES.get(self.spark)
        )
        # A file stream treats a plain path as a directory. A brace glob also matches a single file.
        parent, _, name = self.source.rstrip("/").rpartition("/")
        digest_stream = reader.parquet(f"{parent or '.'}/{{{name}}}").select(
            self.digest(_content()).alias("digest"),
            "doc_id",
            F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
            _locator(),
        )
        staging_dir = f"{self.work_dir}/arrivals"
        self._drain(
            digest_stream,
            "arrivals",
            lambda df, batch_id: append_batch(df, staging_dir, batch_id),
        )
        if Folder(self.spark, staging_dir).exists():
            staged = self.spark.readStream.schema(
                f"{_DEDUP_INPUT_SCHEMA}, batch bigint"
            ).parquet(staging_dir)
            first_seen = F.min(F.struct("batch", "doc_id", "locator")).alias("first")
            state_updates = staged.groupBy("digest").agg(first_seen)
            combined = staged.unionByName(state_updates, allowMissingColumns=True)
            with configured(self.spark, _ROCKSDB_STATE_CONF):
                self._drain(combined, "state", self._decide)
        return self

    def decisions(self) -> DataFrame:
        """Return the immutable deduplication decision recorded for each row at ingestion.

        ``first_id`` is the id of the first row with the same ``digest``, and ``is_repeat`` marks a
        later row with identical content. On a hash collision, ``colliding_text`` holds the content.
        """
        return read_batches(
            self.spark, f"{self.work_dir}/decisions", _DEDUP_OUTPUT_SCHEMA
        )

    def groups(self) -> DataFrame:
        """Return the duplicate group of every row processed so far.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``.
        The text with the most code points is kept. Ties are broken by smallest id (nulls last) and
        then by locator, so exactly one row per group is ``kept``.
        """
        decisions = self.decisions()
        group_keys = ["digest", "colliding_text"]
        sort_key = F.struct(
            -F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "locator"
        )
        canonical = decisions.groupBy(*group_keys).agg(
            F.min(sort_key).alias("keeper"), F.count("*").alias("n")
        )
        is_unique = F.col("n").isNull()
        return lookup_join(decisions, canonical.filter("n > 1"), group_keys).select(
            "doc_id",
            F.when(is_unique, F.col("doc_id"))
            .otherwise(F.col("keeper.doc_id"))
            .alias("keep_id"),
            F.coalesce("n", F.lit(1)).alias("group_size"),
            (is_unique | (F.col("locator") == F.col("keeper.locator"))).alias("kept"),
            "digest",
            "locator",
        )

    def kept_rows(self) -> DataFrame:
        """Return the deduplicated source rows with all their columns."""
        duplicates = materialize(self.groups().filter(~F.col("kept")).select("locator"))
        source_rows = self.spark.read.parquet(self.source).select(
            F.struct("*").alias("row"), _locator()
        )
        duplicates = broadcast_if_small(duplicates, BROADCAST_LOCATORS)
        return source_rows.join(duplicates, "locator", "left_anti").select("row.*")

    def _drain(
        self,
        stream: DataFrame,
        checkpoint_name: str,
        sink: Callable[[DataFrame, int], None],
    ) -> None:
        writer = stream.writeStream.outputMode("update").foreachBatch(sink)
        writer = writer.option(
            "checkpointLocation", f"{self.work_dir}/progress/{checkpoint_name}"
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    def _decide(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the decisions for a micro-batch of new rows and the state entries of their digests."""
        with workspace(self.spark) as store:
            batch_df = store(batch_df)
            state_entries = batch_df.filter("first IS NOT NULL").selectExpr(
                "digest", "first.doc_id AS first_id", "first.locator AS origin"
            )
            new_rows = batch_df.filter("first IS NULL").drop("first", "batch")
            joined = store(lookup_join(new_rows, state_entries, "digest", "inner"))
            candidates = joined.filter("locator != origin")
            locators = store(
                candidates.select("locator")
                .union(candidates.select("origin"))
                .distinct()
            )
            contents = store(self._contents_at(locators))
            originals = contents.toDF("origin", "original")
            pairs = lookup_join(
                lookup_join(candidates, contents, "locator"), originals, "origin"
            )
            is_equal = F.col("content").eqNullSafe(F.col("original"))
            verified = pairs.select(
                *joined.columns,
                is_equal.alias("is_repeat"),
                F.when(~is_equal, F.col("content")).alias("colliding_text"),
            )
            first_seen = joined.filter("locator = origin").withColumn(
                "is_repeat", F.lit(False)
            )
            decisions = verified.unionByName(first_seen, allowMissingColumns=True).drop(
                "origin"
            )
            append_batch(decisions, f"{self.work_dir}/decisions", batch_id)

    def _contents_at(self, locators: DataFrame) -> DataFrame:
        """Read the normalized texts at the given locators, scanning only the referenced files."""
        files = [
            row.file for row in locators.select("locator.file").distinct().collect()
        ]
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files
        ]
        source_rows = (
            self.spark.read.schema(_SOURCE_SCHEMA)
            .parquet(*escaped_paths)
            .select(_locator(), "text")
        )
        locator_hashes = locators.select(F.xxhash64("locator").alias("mark"))
        locator_hashes = broadcast_if_small(locator_hashes, BROADCAST_LOCATORS)
        matched = source_rows.join(
            locator_hashes, F.xxhash64("locator") == F.col("mark"), "left_semi"
        )
        return matched.select("locator", _content().alias("content"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per distinct text, with all its columns, using ``ExactDeduplicator``.

    The stream needs a file source, so the rows are first staged in the shared folder.
    """
    temp_dir = temp_folder(docs.sparkSession, "exact-dedup")
    other_columns = F.struct("*").withField("text", F.lit("")).alias("others")
    docs.select(F.col("doc_id").cast("long"), "text", other_columns).write.parquet(
        f"{temp_dir}/documents"
    )
    deduplicator = ExactDeduplicator(
        docs.sparkSession, f"{temp_dir}/documents", f"{temp_dir}/work"
    )
    full_row = F.col("others").withField("text", F.col("text")).alias("whole")
    return deduplicator.catch_up().kept_rows().select(full_row).select("whole.*")


def _content() -> Column:
    content = F.coalesce("text", F.lit(""))
    for character in _WHITE_SPACE:
        content = F.replace(content, F.lit(character))
    return content


def _locator() -> Column:
    fields = F.col("_metadata.file_path").alias("file"), F.col(
        "_metadata.row_index"
    ).alias("row")
    return F.struct(*fields).alias("locator")
