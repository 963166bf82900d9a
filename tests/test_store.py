"""The keyed user table: upserts replace a row only with a newer record and are idempotent."""
from datetime import datetime

from streamgauge.plans.store import latest_rows, merge_latest

COLS = "_id string, name string, age int, email string, password string, city string, sent_at timestamp, created_at timestamp"


def store(spark, rows):
    return spark.createDataFrame(rows, COLS)


def t(h, m=0):
    return datetime(2026, 3, 2, h, m)


def test_merge_inserts_replaces_newer_only_and_is_idempotent(spark):
    # made-up documents
    first = store(spark, [
        ("a1", "A", 1, "a@x", "p", "Paris", t(1), t(1, 1)),
        ("b1", "B", 2, "b@x", "p", "Nice", None, t(1, 2)),
        ("n1", None, None, None, None, None, None, t(1, 3)),
    ])
    table = merge_latest(None, latest_rows(first))
    assert {r.email: (r._id, r.versions) for r in table.collect()} == {"a@x": ("a1", 1), "b@x": ("b1", 1)}
    both = first.unionByName(store(spark, [
        ("a0", "A", 1, "a@x", "p", "Lyon", t(0), t(0, 1)),   # older record: must not replace a1
        ("b2", "B", 3, "b@x", "p", "Nice", t(1), t(1, 2)),   # same created_at, has sent_at: newer
        ("c1", "C", 4, "c@x", "p", "Toulon", t(2), t(2, 1)),  # new email
    ]))
    table2 = merge_latest(table, latest_rows(both))
    got = {r.email: (r._id, r.versions) for r in table2.collect()}
    assert got == {"a@x": ("a1", 2), "b@x": ("b2", 2), "c@x": ("c1", 1)}
    again = merge_latest(table2, latest_rows(both))
    assert sorted(again.collect()) == sorted(table2.collect())


def test_written_user_table_is_merged(spark, scratch):
    import os

    import pytest
    from pyspark.sql import functions as F

    from streamgauge.plans.store import latest_user_state

    rows = [("a1", "a", t(1)), ("a2", "a", t(2)), ("b1", "b", t(1))]
    columns = "_id string, email string, created_at timestamp, name string, age int, password string, city string, sent_at timestamp"

    def tables(name, rows):
        df = spark.createDataFrame([(*r, "n", 1, "p", "Nice", None) for r in rows], columns)
        df.write.parquet(os.path.join(scratch, name, "stored_users.parquet"))
        return os.path.join(scratch, name)

    path = os.path.join(scratch, "state")

    def state(folder):
        return sorted((r.email, r._id, r.versions) for r in latest_user_state(spark, folder, path).collect())

    first = tables("first", rows)
    assert state(first) == state(first) == [("a", "a2", 2), ("b", "b1", 1)]
    assert state(tables("more", [("b2", "b", t(3)), ("c1", "c", t(1))])) == [("a", "a2", 2), ("b", "b2", 1), ("c", "c1", 1)]
    spark.range(3).select(F.col("id")).write.mode("overwrite").json(path)  # not a table that can be read
    with pytest.raises(Exception):
        latest_user_state(spark, first, path)
    assert spark.read.json(path).count() == 3
