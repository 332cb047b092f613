"""Keyed Parquet tables for streaming, where a batch accesses only the buckets holding its keys."""

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally import settings
from reeltally.operators.joins import lookup_join
from reeltally.sources.folders import Folder
from reeltally.sources.tables import create_local_dataframe

_MANIFEST = "_buckets.json"

Manifest = list[list[int]]


class BucketedTable:
    """A table with one row per ``key``, hash-bucketed by a subset of the key columns.

    Each version appends its changed rows to their buckets, then commits by writing a manifest that
    lists the versions each bucket needs. Until then, readers see the previous version. A bucket
    that accumulates too many versions is compacted independently of the others.

    A single writer assigns version numbers and reads its state from ``before`` the version it is
    about to write, so retrying the last write overwrites the previous attempt.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: list[str],
        schema: str,
        bucket_by: list[str],
    ):
        self._spark = spark
        self._path = path
        self._key = key
        self._schema = f"{schema}, _removed boolean, _version bigint"
        self._bucket_by = bucket_by

    def read(self) -> DataFrame:
        """Return all rows as of the latest committed version."""
        manifest = self._manifest()
        return self._current(self._stored(manifest, range(len(manifest))))

    def matching(self, lookup_df: DataFrame, before: int) -> DataFrame:
        """Return the rows that match a materialized ``lookup_df`` on the ``bucket_by`` columns."""
        manifest = self._manifest(before)
        if not any(manifest):
            return self._current(self._stored(manifest, []))
        buckets = [
            row[0]
            for row in lookup_df.select(self._bucket(manifest)).distinct().collect()
        ]
        keys = lookup_df.select(*self._bucket_by).distinct()
        changes = self._stored(manifest, buckets)
        return self._current(lookup_join(changes, keys, self._bucket_by, "left_semi"))

    def upsert(
        self, updates: DataFrame, version: int, removed: DataFrame | None = None
    ) -> None:
        """Commit a version that deletes the ``removed`` keys and then upserts ``updates``."""
        manifest = self._manifest(version)
        changes = updates.withColumn("_removed", F.lit(False))
        if removed is not None:
            tombstones = removed.select(*self._key).join(
                updates, self._key, "left_anti"
            )
            tombstones = tombstones.withColumn("_removed", F.lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_version", F.lit(version).cast("long"))

        max_versions = settings.MAX_CHANGE_SETS.get(self._spark)
        if to_compact := [
            bucket
            for bucket, versions in enumerate(manifest)
            if len(versions) > max_versions
        ]:
            changes = self._latest(
                changes.unionByName(self._stored(manifest, to_compact))
            )
            changes = changes.filter(
                ~(F.col("_removed") & self._bucket(manifest).isin(to_compact))
            )
        bucketed = changes.withColumn("bucket", self._bucket(manifest)).hint(
            "rebalance", "bucket"
        )
        writer = bucketed.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("bucket").parquet(self._folder(version))

        folder = Folder(self._spark, self._folder(version))
        for bucket in to_compact:
            manifest[bucket] = []
        for bucket in re.findall(r"\bbucket=([0-9]+)", " ".join(folder.names())):
            manifest[int(bucket)].append(version)
        folder.publish(_MANIFEST, [json.dumps(manifest).encode()])

    def superseded(self) -> list[str]:
        """Return the version folders no longer needed by readers or by a retry of the last write.

        The table never deletes them. Cleanup is left to the storage retention policy.
        """
        all_versions = self._numbers()
        recent_manifests = [
            self._manifest(version + 1) for version in all_versions[-3:]
        ]
        referenced = {
            v
            for manifest in recent_manifests
            for versions in manifest
            for v in versions
        }
        return [
            self._folder(version)
            for version in all_versions[:-3]
            if version not in referenced
        ]

    def _bucket(self, manifest: Manifest) -> Column:
        return F.pmod(F.xxhash64(*self._bucket_by), F.lit(len(manifest)))

    def _stored(self, manifest: Manifest, buckets: Iterable[int]) -> DataFrame:
        paths = [
            f"{self._folder(version)}/bucket={b}"
            for b in buckets
            for version in manifest[b]
        ]
        if not paths:
            return create_local_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _latest(self, changes: DataFrame) -> DataFrame:
        value_columns = [name for name in changes.columns if name not in self._key]
        latest_values = F.max_by(F.struct(*value_columns), "_version").alias("last")
        latest = (
            changes.groupBy(*self._key).agg(latest_values).select(*self._key, "last.*")
        )
        return latest.select(*changes.columns)

    def _current(self, changes: DataFrame) -> DataFrame:
        return (
            self._latest(changes)
            .filter(~F.col("_removed"))
            .drop("_removed", "_version")
        )

    def _manifest(self, before: int | None = None) -> Manifest:
        for version in reversed(self._numbers()):
            folder = Folder(self._spark, self._folder(version))
            if (before is None or version < before) and _MANIFEST in folder.names():
                return json.loads(folder.read(_MANIFEST))
        return [[] for _ in range(settings.STATE_BUCKETS.get(self._spark))]

    def _numbers(self) -> list[int]:
        names = Folder(self._spark, self._path).names()
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v[0-9]+", name))

    def _folder(self, version: int) -> str:
        return f"{self._path}/v{version:08d}"
