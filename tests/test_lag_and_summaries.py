"""Lag behind the consumer's own offsets, and latency percentiles from batch summaries."""
import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from streamgauge.operators.metrics import latency_summaries, rolling_percentiles
from streamgauge.plans import store

EPOCH = datetime(1970, 1, 1)


def windows(rows, step=timedelta(minutes=5), span=timedelta(hours=1)):
    """The latencies of each window, in order."""
    found = {}
    for created, sent in rows:
        if sent is not None:
            end = EPOCH + (created - EPOCH) // step * step + step
            while end - span <= created:
                found.setdefault(end, []).append((created - sent) / timedelta(microseconds=1) / 1e6)
                end += step
    return {end: sorted(values) for end, values in found.items()}


def test_percentiles_lie_within_half_a_percent_of_the_ranks(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.1/stored_users.parquet").select("created_at", "sent_at").collect()]
    want, got = windows(rows), store.rolling_hour_latency(spark, f"{data_dir}/sf0.1").collect()
    assert {r.window_end for r in got} == want.keys() and len(got) == len(want)
    for r in got:
        values = want[r.window_end]
        n = len(values)
        k = math.ceil(0.005 * n)
        assert r.timed == n
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            rank = math.ceil(q * n)
            assert values[max(rank - k, 1) - 1] <= value <= values[min(rank + k, n) - 1]


def test_a_summary_stays_small_and_one_batch_can_be_huge(spark):
    created = F.timestamp_micros(F.lit(3_600_000_000))
    rows = spark.range(1_000_000).select(created.alias("created_at"), F.timestamp_micros(F.lit(3_600_000_000) - F.col("id") * 1000).alias("sent_at"))
    summaries = latency_summaries(rows)
    assert summaries.select(F.length("latencies")).first()[0] < 150_000
    got = rolling_percentiles(summaries, "10 minutes", "5 minutes").orderBy("window_end").collect()
    assert [r.window_end for r in got] == [EPOCH + timedelta(minutes=m) for m in (65, 70)]
    assert all(abs(r.p95 - 950) < 5 and r.timed == 1_000_000 for r in got)
    assert rolling_percentiles(latency_summaries(rows.limit(0))).collect() == []
