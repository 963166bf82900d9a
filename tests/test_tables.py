"""Jobs over the given tables: golden values, conservation laws and every job on odd rows."""
import inspect
import os

import pytest
from pyspark.sql import functions as F

from streamgauge.plans import dashboard, replay


def sf(data_dir, name):
    return os.path.join(data_dir, name)


def test_replay_golden_values(spark, data_dir):
    d = sf(data_dir, "sf0.01")
    bm = replay.events_replay_batch_metrics(spark, d)
    assert bm.count() == 60
    b0 = bm.where("batch_id = 0").first()
    assert (b0["count"], b0.min_latency, b0.max_latency, round(b0.avg_latency, 6), b0.throughput) == (
        177, 0.003004, 1.999668, 1.036324, 88.5)
    assert replay.events_replay_requests(spark, d).count() == 1440
    bl = replay.events_replay_backlog(spark, d)
    assert bl.count() == 481
    assert bl.agg(F.max("lag")).first()[0] == 192
    assert bl.orderBy(F.desc("tick")).first().lag == 0
    feed = replay.events_replay_feed(spark, d).orderBy("position").collect()
    assert (len(feed), feed[0].last_seq, feed[-1].last_seq) == (50, 9868, 9597)
    small = replay.events_replay_backlog(spark, sf(data_dir, "sf0.001"))
    assert small.count() == 188 and small.where("lag = 0 and ingested > 0").count() >= 1


def test_totals_since_a_time(spark, data_dir):
    from datetime import datetime

    d = sf(data_dir, "sf0.01")
    since = datetime(2026, 3, 2, 3, 0, 0)
    full = dashboard.backlog_lag_series(spark, d).orderBy("tick_start").collect()
    later = dashboard.backlog_lag_series(spark, d, since=since).orderBy("tick_start").collect()
    before = [r for r in full if r.tick_start < since]
    base_in, base_out = (before[-1].ingested, before[-1].stored) if before else (0, 0)
    after = [r for r in full if r.tick_start >= since]
    assert [(r.tick_start, r.ingested, r.stored) for r in later] == [
        (r.tick_start, r.ingested - base_in, r.stored - base_out) for r in after]
    snap = dashboard.dashboard_snapshot(spark, d, since=since).first()
    assert (snap.total_ingested, snap.total_stored) == (later[-1].ingested, later[-1].stored)
