"""Parquet tables and JSON topic folders written to shared storage.

Jobs that must leave a table behind (a cleaned collection, a rejects or quarantine table, an
export) write it with ``write_table`` and continue from the written copy, which also cuts the
lineage of long plans. Paths default to a fresh folder under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamgauge.config import shared_work_dir


def write_table(df: DataFrame, path: str | None = None, name: str = "table",
                partition_by: list[str] | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet (a new folder unless ``mode`` says otherwise) and return the
    written table read back."""
    spark = df.sparkSession
    path = path or shared_work_dir(spark, name)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.parquet(path)


def write_json_values(df: DataFrame, path: str, value: str = "value", max_records_per_file: int | None = None) -> str:
    """Write one JSON text per line (a keyless topic twin: one message per line)."""
    w = df.select(value).write.mode("errorifexists")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.text(path)
    return path

