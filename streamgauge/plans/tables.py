"""Reading the pipeline's tables from a folder holding ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamgauge.config import prepare_session


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder. Jobs select their columns right away, so the Parquet scan
    reads only those columns and receives any filters as pushed-down predicates."""
    prepare_session(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
