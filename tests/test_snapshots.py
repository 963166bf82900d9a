"""Tables that are replaced as a whole."""
import os

import pytest
from pyspark.sql import functions as F

from streamgauge.sources.snapshots import SnapshotWriter, read_snapshot


def test_a_failed_write_leaves_the_old_result(spark, scratch):
    path = os.path.join(scratch, "table")
    assert read_snapshot(spark, path) is None
    writer = SnapshotWriter(path)
    writer.write(spark.range(3))
    failing = spark.range(100).repartition(4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        writer.write(failing)
    assert read_snapshot(spark, path).count() == 3
    os.makedirs(f"{path}/version-0000000007/_temporary")  # a writer that was killed
    assert read_snapshot(spark, path).count() == 3
    assert SnapshotWriter(path).write(spark.range(5)).count() == read_snapshot(spark, path).count() == 5


def test_only_own_versions_are_removed(spark, scratch):
    path = os.path.join(scratch, "table")
    SnapshotWriter(path).write(spark.range(1))
    writer = SnapshotWriter(path)
    for n in range(2, 6):
        writer.write(spark.range(n))
    assert sorted(os.listdir(path)) == [f"version-{n:010d}" for n in (1, 4, 5)]


def test_a_plain_table_is_the_first_version(spark, scratch):
    path = os.path.join(scratch, "table")
    spark.range(4).write.parquet(path)
    assert read_snapshot(spark, path).count() == 4
    SnapshotWriter(path).write(spark.range(2))
    assert read_snapshot(spark, path).count() == 2
