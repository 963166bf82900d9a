"""Tables that are replaced as a whole while others read them.

Every version is a folder of its own under the table's path, and counts once Spark has marked it complete.
Readers take the newest complete one, so a write that fails halfway leaves the version before it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

MARKER = "_SUCCESS"
_VERSION = re.compile(r"version-(\d+)")


def _files(spark: SparkSession, path: str):
    """The file system of a path, and how to name files in it."""
    name = spark._jvm.org.apache.hadoop.fs.Path
    return name(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), name


def _listed(spark: SparkSession, path: str) -> tuple[list[int], list[str]]:
    """Numbers of the versions under a path, complete or not, and its other visible files."""
    files, name = _files(spark, path)
    names = [s.getPath().getName() for s in files.listStatus(name(path))] if files.exists(name(path)) else []
    versions = [int(m[1]) for n in names if (m := _VERSION.fullmatch(n))]
    return sorted(versions), [n for n in names if n[0] not in "_." and not _VERSION.fullmatch(n)]


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table, or None if there is none yet. A plain Parquet table at the
    path counts as the version before the first."""
    files, name = _files(spark, path)
    versions, others = _listed(spark, path)
    for number in reversed(versions):
        if files.exists(name(f"{path}/version-{number:010d}/{MARKER}")):
            return spark.read.parquet(f"{path}/version-{number:010d}")
    return spark.read.parquet(*[f"{path}/{n}" for n in others]) if others else None


class SnapshotWriter:
    """Replaces the table at ``path``. Of the versions that a writer has made itself it keeps the last two, as
    readers may still be at the one before; versions of others stay."""

    def __init__(self, path: str) -> None:
        self.path, self.made = path, []

    def write(self, table: DataFrame) -> DataFrame:
        """Add ``table`` as the newest version and return it read back."""
        spark = table.sparkSession
        versions, _ = _listed(spark, self.path)
        folder = f"{self.path}/version-{max(versions, default=0) + 1:010d}"
        table.write.parquet(folder)  # fails if another writer has taken the number
        self.made.append(folder)
        files, name = _files(spark, self.path)
        while len(self.made) > 2:
            files.delete(name(self.made.pop(0)), True)
        return spark.read.parquet(folder)
