"""Producer runs as a stream: each run folder under a root arrives once, when its marker is there.

The offset is the list of finished runs, so a run that finishes late is never skipped, whatever its name or age.
The stream only names the run folders; their lines are read by Spark's own readers. Folders are listed by
pyarrow, which reaches local disks, HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from streamgauge.sources.shards import MARKER


def finished_runs(root: str) -> list[str]:
    """Names of the folders directly under ``root`` that hold a marker; none if there is no such root."""
    files, path = fs.FileSystem.from_uri(root.replace("file:/", "file:///", 1) if root.startswith("file:/") and not root.startswith("file://") else root)
    found = files.get_file_info(fs.FileSelector(path, allow_not_found=True))
    folders = [f for f in found if f.type == fs.FileType.Directory]
    markers = files.get_file_info([f"{f.path}/{MARKER}" for f in folders]) if folders else []
    return sorted(f.base_name for f, m in zip(folders, markers) if m.type == fs.FileType.File)


class _Runs(InputPartition):
    def __init__(self, names: list[str]) -> None:
        super().__init__(0)
        self.names = names


class _RunReader(DataSourceStreamReader):
    def __init__(self, root: str) -> None:
        self.root = root

    def initialOffset(self) -> dict:
        return {"runs": "[]"}

    def latestOffset(self) -> dict:
        return {"runs": json.dumps(finished_runs(self.root))}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        known = set(json.loads(start["runs"]))
        return [_Runs([name for name in json.loads(end["runs"]) if name not in known])]

    def read(self, partition: _Runs) -> Iterator[tuple[str]]:
        return ((name,) for name in partition.names)


class FinishedRuns(DataSource):
    """``spark.readStream.format("finished_runs").load(root)``: column ``run``, the folder's name. A folder that is
    removed and comes back under its old name counts as a new run if a batch ran in between."""

    @classmethod
    def name(cls) -> str:
        return "finished_runs"

    def schema(self) -> str:
        return "run string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _RunReader(self.options["path"])


def finished_run_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every finished run folder under ``root`` once, by name."""
    spark.dataSource.register(FinishedRuns)
    return spark.readStream.format("finished_runs").load(root)
