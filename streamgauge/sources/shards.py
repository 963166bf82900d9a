"""Reading producer shard folders on a real file system (HDFS, object stores, local).

A run folder is read only once its ``_SUCCESS`` marker exists; the marker is left in place.
Spark's file readers hide files starting with '_' or '.', so the marker is checked through the
Hadoop ``FileSystem`` API before the folder is handed to the reader. The streaming reader keeps
the list of runs it has read in its checkpoint, so a rerun reads only new runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MARKER = "_SUCCESS"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def is_committed(spark: SparkSession, run_dir: str) -> bool:
    """True when ``run_dir/_SUCCESS`` exists."""
    fs, p, jvm = _fs_and_path(spark, run_dir)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, MARKER)))


def read_committed_shards(spark: SparkSession, run_dir: str) -> DataFrame:
    """Lines of a committed run folder's ``part-*`` files: path, pos (0-based line number in
    the file) and line; an empty frame while the marker is missing.

    A text scan has no line numbers. Lines are ordered by the start of the file block they
    were read from, then by their order inside the block's task, and numbered per file with
    ``row_number_within`` (per file and block, shifted by the earlier blocks), so a very large
    file is numbered by many tasks. The scan is checkpointed first so that every step sees the
    same order."""
    from streamgauge.config import cut_lineage
    from streamgauge.operators.ordered import row_number_within

    if not is_committed(spark, run_dir):
        return spark.createDataFrame([], "path string, pos long, line string")
    scan = cut_lineage(spark.read.option("pathGlobFilter", "part-*").text(run_dir).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"), F.col("value").alias("line")))
    numbered = row_number_within(scan, ["path"], ["_block", "_seq"], F.col("_block"))
    return numbered.select("path", (F.col("rn") - 1).alias("pos"), "line")


def start_run_ingest(spark: SparkSession, root: str, checkpoint: str, out_path: str, available_now: bool = False,
                     interval: str = "1 minute") -> StreamingQuery:
    """Append the lines (path, line) of every committed run folder under ``root`` to ``out_path``, each run once.

    One query watches all runs, and its checkpoint remembers those it has read. The lines of a batch go to
    a folder of their own (``batch_id=<n>/run=<run>``), which a batch that runs again replaces."""
    from streamgauge.sources.run_stream import finished_run_stream

    def write(batch: DataFrame, number: int) -> None:
        # A few names: the runs that have finished since the last batch.
        folders = [f"{root.rstrip('/')}/{r.run}" for r in batch.collect()]
        if folders:
            path = F.col("_metadata.file_path")
            lines = batch.sparkSession.read.option("pathGlobFilter", "part-*").text(folders)
            (lines.select(path.alias("path"), F.col("value").alias("line"), F.element_at(F.split(path, "/"), -2).alias("run"))
             .write.mode("overwrite").partitionBy("run").parquet(f"{out_path}/batch_id={number}"))

    w = finished_run_stream(spark, root).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)).start()


def ingest_committed_runs(spark: SparkSession, root: str, checkpoint: str, out_path: str) -> None:
    """Read what has been committed under ``root`` since the last call (see ``start_run_ingest``). A folder whose
    marker appears later is read by a later call; folders without a marker are not touched."""
    query = start_run_ingest(spark, root, checkpoint, out_path, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
