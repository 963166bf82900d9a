"""Live dashboard buffers against the batch jobs and on made-up topics."""
import json
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from streamgauge.streaming import ticks

T0 = datetime(2026, 3, 2)


def run(q):
    q.awaitTermination()
    assert q.exception() is None


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def in_batches(spark, table, path, by, files):
    """The table as a stream of several batches, roughly in order of time."""
    table.repartitionByRange(files, by).sortWithinPartitions(by).write.parquet(path)
    return spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(path)


def metric(at_ms, offset, throughput):
    value = json.dumps({"count": 1, "min_latency": 0.1, "max_latency": 0.3, "avg_latency": 0.2, "throughput": throughput})
    return None, value.encode(), "metrics", 0, offset, T0 + timedelta(milliseconds=at_ms), 0


def test_state_keeps_few_rows_and_only_of_open_ticks(spark, scratch):
    path, out, ck = (os.path.join(scratch, n) for n in ("requests", "out", "ck"))
    schema = "request_id string, received_at timestamp, content_type string, body string"
    for batch in range(6):
        # made-up requests: 30 in one tick of each minute, all of them logged twice
        made = [(f"r{batch}-{i:02}", T0 + timedelta(minutes=batch, milliseconds=i), "application/json", f"[{i}]") for i in range(30)] * 2
        spark.createDataFrame(made, schema).coalesce(1).write.mode("append").parquet(path)
        query = ticks.start_recent_samples(spark.readStream.schema(schema).parquet(path), out, ck, available_now=True, delay="30 seconds")
        run(query)
    found = ticks.read_recent_samples(spark, out).groupBy("tick_start").agg(F.count("*").alias("n"), F.min(F.col("sample").cast("int")).alias("least"))
    assert [(r.n, r.least) for r in found.collect()] == [(20, 10)] * 6
    state = [s.numRowsTotal for p in query.recentProgress for s in p.stateOperators]
    assert state and state[-1] <= 2 * 22  # at most two open ticks: their rows, a timer and its index
