"""Decoding, acceptance and formatting jobs against plain-Python statements of the same rules,
row by row over the given tables (including the odd rows)."""
import json
import os

import pyarrow.parquet as pq
import pytest

import python_rules as rules
from streamgauge.plans import metrics_topic, shards, users_topic


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_decode_user_messages(spark, tables):
    got = {(r.partition, r.offset): tuple(rules.utc_naive(x) for x in r[2:])
           for r in users_topic.decode_user_messages(spark, tables).collect()}
    rows = pq.read_table(f"{tables}/user_messages.parquet", columns=["partition", "offset", "value"]).to_pylist()
    assert len(got) == len(rows)
    bad = [(r["value"], got[(r["partition"], r["offset"])], rules.decode(r["value"]))
           for r in rows if got[(r["partition"], r["offset"])] != rules.decode(r["value"])]
    assert not bad, bad[:3]


def _media_ok(ct):
    return ct is not None and ct.split(";")[0].strip(" \t").lower() == "application/json"


def test_shard_lines(spark, tables):
    kept = {(r.path, r.pos): r.n_keys for r in shards.keep_json_objects(spark, tables).collect()}
    for r in pq.read_table(f"{tables}/shard_lines.parquet").to_pylist():
        ok, v = rules.strict(r["line"])
        k = (r["path"], r["pos"])
        if ok and isinstance(v, dict):
            assert kept.get(k) == len(v), r["line"]
        else:
            assert k not in kept, r["line"]


def test_format_gauges(spark, tables):
    got = {(r.partition, r.offset): r.asDict() for r in metrics_topic.format_gauges(spark, tables).collect()}
    for r in pq.read_table(f"{tables}/metric_messages.parquet").to_pylist():
        ok, v = rules.strict(None if r["value"] is None else r["value"].decode())
        o = v if ok and isinstance(v, dict) else {}

        def num(k):
            x = o.get(k)
            return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None

        c = o.get("count")
        c = c if isinstance(c, int) and not isinstance(c, bool) else None
        g = got[(r["partition"], r["offset"])]
        assert g["count_text"] == (None if c is None else f"{c:,}")
        assert g["min_text"] == rules.three_decimals(num("min_latency"))
        assert g["avg_text"] == rules.three_decimals(num("avg_latency"))
        assert g["max_text"] == rules.three_decimals(num("max_latency"))
