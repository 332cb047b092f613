"""Folder operations on any file system Spark is configured for: local, HDFS or an object store."""

import os
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

# Name prefixes of the entries left by a complete or partial Spark write.
_SPARK_OUTPUT = ("part-", "_SUCCESS", "_temporary", ".spark-staging")


class UnsafeOutputError(ValueError):
    """Raised when writing to a folder would destroy or pollute data the job does not own."""


class Folder:
    """A fully qualified path and its Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self.file_system = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self.file_system.makeQualified(location)
        self.path = self.location.toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.location)

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.location)
        ]

    def matches(self) -> list["Folder"]:
        """Expand the path as a glob pattern, as Spark's readers do."""
        entries = self.file_system.globStatus(self.location) or []
        return [Folder(self._spark, entry.getPath().toString()) for entry in entries]

    def holds(self, other: "Folder") -> bool:
        """Return whether ``other`` is this folder or one of its descendants."""
        return other._prefix().startswith(self._prefix())

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        self.file_system.create(self._entry(name).location).close()

    def read(self, name: str) -> bytes:
        """Return the contents of a small file in the folder."""
        with closing(self.file_system.open(self._entry(name).location)) as stream:
            return bytes(stream.readAllBytes())

    def publish(self, name: str, chunks: Iterable[bytes]) -> None:
        """Write a hidden temporary file and rename it to ``name``, replacing any existing file."""
        temp = self._entry(f"_temporary-{name}").location
        target = self._entry(name).location
        with closing(self.file_system.create(temp)) as stream:
            for chunk in chunks:
                stream.write(chunk)
        if not self.file_system.rename(temp, target):
            # Some file systems, including HDFS, need OVERWRITE to rename onto an existing file.
            hadoop = self._spark._jvm.org.apache.hadoop.fs
            options = self._spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                target.toUri(), self.file_system.getConf()
            )
            context.rename(temp, target, options)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in the folder."""
        if not self.file_system.rename(
            self._entry(name).location, self._entry(new_name).location
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def _entry(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def _prefix(self) -> str:
        scheme, _, rest = self.path.partition(":")
        resolved = os.path.realpath(rest) if scheme == "file" else self.path
        return f"{resolved.rstrip('/')}/"


def require_no_overlap(
    spark: SparkSession, output_dir: str, other_dirs: Iterable[str]
) -> None:
    """Raise ``UnsafeOutputError`` if the output equals, contains or is inside any other folder."""
    output = Folder(spark, output_dir)
    for other_dir in other_dirs:
        folder = Folder(spark, other_dir)
        if any(
            output.holds(other) or other.holds(output)
            for other in [folder, *folder.matches()]
        ):
            raise UnsafeOutputError(f"{output_dir} and {other_dir} must not overlap")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``UnsafeOutputError`` if the folder is non-empty and has no previous Spark output."""
    names = Folder(spark, path).names()
    if names and not any(name.startswith(_SPARK_OUTPUT) for name in names):
        raise UnsafeOutputError(
            f"{path} is not empty and does not hold the output of an earlier run"
        )
