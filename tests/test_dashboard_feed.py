"""Samples, feed, store messages and forecast against plain Python."""
import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from python_rules import strict, utc_naive
from streamgauge.plans import store

TICK = timedelta(milliseconds=250)


def tick_of(at):
    return at - (at - datetime(1970, 1, 1)) % TICK


def kept_samples(spark, tables):
    """``(tick, number, request id, sample)`` of the last 20 accepted requests with elements in each tick."""
    found = {}
    for r in spark.read.parquet(f"{tables}/gateway_requests.parquet").collect():
        ok, body = strict(r.body)
        if (r.content_type or "").split(";")[0].strip(" \t").lower() == "application/json" and ok and isinstance(body, list) and body:
            found[r.request_id] = (utc_naive(r.received_at), body[-1])
    ticks = defaultdict(list)
    for number, (request, (at, sample)) in enumerate(sorted(found.items(), key=lambda x: (x[1][0], x[0])), 1):
        ticks[tick_of(at)].append((tick_of(at), number, request, sample))
    return [row for tick in sorted(ticks, reverse=True) for row in ticks[tick][-20:]]


def shown(value):
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def test_store_as_messages(spark, data_dir):
    tables = f"{data_dir}/odd"
    got = {r._id: r.value for r in store.encode_store_as_messages(spark, tables).collect()}
    rows = spark.read.parquet(f"{tables}/stored_users.parquet").collect()
    assert len(got) == len(rows) > 0
    for r in rows:
        record = {c: getattr(r, c) for c in ("name", "age", "email", "password", "city", "sent_at", "created_at")}
        record = {c: f"{v:%Y-%m-%d %H:%M:%S.%f}" if isinstance(v, datetime) else v for c, v in record.items() if v is not None}
        assert json.loads(got[r._id]) == record and ": " not in got[r._id].split('"sent_at"')[0].split('"name"')[0]
