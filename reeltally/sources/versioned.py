"""Versioned, keyed Parquet tables with incremental upserts and atomic commits."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally import settings
from reeltally.sources.folders import Folder, UnsafeOutputError
from reeltally.sources.tables import create_local_dataframe

_FULL_MARKER = "_FULL"
_CHANGES_MARKER = "_CHANGES"


class VersionedTable:
    """A single-writer table with one row per key, stored as numbered version folders.

    Each version is either a full snapshot or a change set, so the cost of an update scales with
    its own size. A version is committed by its marker file, which is written last. If a writer is
    interrupted, readers see the latest committed version.

    A writer that may retry, such as a stream, supplies its own version number and reads its state
    from ``before`` that version. The retry then overwrites the first attempt.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: str):
        self._spark = spark
        self._path = path
        self._key = key
        self._schema = schema

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._live_versions())

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        versions = self._live_versions()
        return versions[-1] + 1 if versions else 0

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version, or the latest one below ``before`` if given."""
        return self._rows(self._live_versions(before))

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Write ``rows`` as a full snapshot."""
        self._write(
            rows, self.next_version() if version is None else version, _FULL_MARKER
        )

    def upsert(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Write a version that deletes the ``removed`` keys and then upserts ``rows``."""
        version = self.next_version() if version is None else version
        previous_versions = self._live_versions(version)
        changes = rows.withColumn("_removed", F.lit(False))
        if removed is not None:
            deleted_keys = removed.select(*self._key).join(rows, self._key, "left_anti")
            changes = changes.unionByName(
                deleted_keys.withColumn("_removed", F.lit(True)),
                allowMissingColumns=True,
            )
        if 0 < len(previous_versions) <= settings.MAX_CHANGE_SETS.get(self._spark):
            versioned_changes = changes.withColumn(
                "_version", F.lit(version).cast("long")
            )
            self._write(versioned_changes, version, _CHANGES_MARKER)
        else:
            self._write(
                self._apply(self._rows(previous_versions), changes),
                version,
                _FULL_MARKER,
            )

    def superseded(self) -> list[str]:
        """Return the version folders no longer needed by readers or a retry of the last write.

        The table never deletes versions. Cleanup is left to the storage retention policy.
        """
        required_versions = self._live_versions(before=self.next_version() - 1)
        oldest_required = required_versions[0] if required_versions else 0
        return [
            self._folder(version)
            for version in self._numbers()
            if version < oldest_required
        ]

    def _rows(self, versions: list[int]) -> DataFrame:
        if not versions:
            return create_local_dataframe(self._spark, [], self._schema)
        snapshot_path, *change_set_paths = [
            self._folder(version) for version in versions
        ]
        snapshot = self._spark.read.schema(self._schema).parquet(snapshot_path)
        if not change_set_paths:
            return snapshot
        reader = self._spark.read.schema(
            f"{self._schema}, _removed boolean, _version bigint"
        )
        value_cols = [name for name in snapshot.columns if name not in self._key]
        latest_changes = (
            reader.parquet(*change_set_paths)
            .groupBy(*self._key)
            .agg(F.max_by(F.struct(*value_cols, "_removed"), "_version").alias("last"))
            .select(*self._key, "last.*")
        )
        return self._apply(snapshot, latest_changes)

    def _apply(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_rows = rows.join(changes, self._key, "left_anti").select(
            *rows.columns
        )
        return unchanged_rows.unionByName(
            changes.filter(~F.col("_removed")).drop("_removed")
        )

    def _write(self, rows: DataFrame, version: int, marker: str) -> None:
        if version < self.next_version() - 1:
            raise UnsafeOutputError(
                f"{self._path} has already moved on from version {version}"
            )
        rows.write.mode("overwrite").parquet(self._folder(version))
        Folder(self._spark, self._folder(version)).mark(marker)

    def _live_versions(self, before: int | None = None) -> list[int]:
        """Return the latest snapshot version and later committed change sets, oldest first."""
        change_versions = []
        for version in reversed(self._numbers()):
            if before is not None and version >= before:
                continue
            if self._has(version, _FULL_MARKER):
                return [version, *reversed(change_versions)]
            if self._has(version, _CHANGES_MARKER):
                change_versions.append(version)
        if change_versions:
            raise FileNotFoundError(
                f"{self._path} has changes but no full version before them"
            )
        return []

    def _numbers(self) -> list[int]:
        names = Folder(self._spark, self._path).names()
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v[0-9]+", name))

    def _has(self, version: int, marker: str) -> bool:
        return Folder(self._spark, f"{self._folder(version)}/{marker}").exists()

    def _folder(self, version: int) -> str:
        return f"{self._path}/v{version:08d}"
