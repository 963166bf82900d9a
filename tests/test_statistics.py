"""Approximate and statistical reports checked against exact computations on the tables."""
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

import python_rules as rules
from streamgauge.plans import metrics_topic, users_topic


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def _rank_ok(values_sorted, v, q, slack):
    n = len(values_sorted)
    target = math.ceil(q * n)
    lo = next(i for i, x in enumerate(values_sorted) if x == v) + 1
    hi = max(i for i, x in enumerate(values_sorted) if x == v) + 1
    return lo - slack <= target <= hi + slack


def test_latency_percentiles(spark, tables):
    lat = users_topic.message_latency(spark, tables).select("batch_id", "latency_seconds").collect()
    per_min = defaultdict(list)
    rows = users_topic.message_latency(spark, tables).join(
        spark.read.parquet(f"{tables}/user_messages.parquet").select("partition", "offset", "timestamp"),
        ["partition", "offset"]).select("timestamp", "latency_seconds").collect()
    for r in rows:
        if r.latency_seconds is not None:
            per_min[r.timestamp.replace(second=0, microsecond=0)].append(r.latency_seconds)
    got = users_topic.latency_percentiles_by_minute(spark, tables).collect()
    assert len(got) == len(per_min)
    for g in got:
        vals = sorted(per_min[g.minute])
        assert g.timed == len(vals)
        slack = math.ceil(0.01 * len(vals))
        for q, v in ((0.5, g.p50), (0.95, g.p95), (0.99, g.p99)):
            assert _rank_ok(vals, v, q, slack)
    overall = users_topic.latency_quantiles_overall(spark, tables).first()
    vals = sorted(r.latency_seconds for r in lat if r.latency_seconds is not None)
    assert overall.timed == len(vals)
    for q, v in ((0.5, overall.p50), (0.9, overall.p90), (0.99, overall.p99), (0.999, overall.p999)):
        assert _rank_ok(vals, v, q, math.ceil(0.001 * len(vals)))


def _emails(tables):
    out = []
    for r in pq.read_table(f"{tables}/user_messages.parquet", columns=["timestamp", "value"]).to_pylist():
        ok, v = rules.strict(None if r["value"] is None else r["value"].decode("utf-8", errors="replace"))
        email = rules.text(v.get("email")) if ok and isinstance(v, dict) else None
        out.append((r["timestamp"], email))
    return out


def test_distinct_users_and_heavy_hitters(spark, tables):
    emails = _emails(tables)
    exact = defaultdict(set)
    for ts, e in emails:
        exact[rules.utc_naive(ts).replace(minute=0, second=0, microsecond=0)].add(e)
    approx = {r.hour: r.users_approx for r in users_topic.approx_distinct_users_hourly(spark, tables).collect()}
    exact_rows = {r.hour: r.users for r in users_topic.distinct_users_hourly(spark, tables).collect()}
    for h, s in exact.items():
        n = len(s - {None})
        assert exact_rows[h] == n
        assert abs(approx[h] - n) <= 0.05 * n and (approx[h] == 0) == (n == 0)
    counts = Counter(e for _, e in emails if e is not None)
    n_all = len(emails)
    got = {r.email: r.est_messages for r in users_topic.heavy_hitter_users(spark, tables).collect()}
    assert {e for e, c in counts.items() if c >= 0.01 * n_all} <= set(got)
    for e, c in got.items():
        assert counts[e] >= 0.9 * 0.01 * n_all and abs(c - counts[e]) <= 0.001 * n_all
    top = users_topic.top_users_by_messages(spark, tables).orderBy("rank").collect()
    exp = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [(r.email, r.messages) for r in top] == exp


def _distinct_metrics(tables):
    seen = {}
    for r in pq.read_table(f"{tables}/metric_messages.parquet").to_pylist():
        if r["value"] is None:
            continue
        k = bytes(r["value"])
        if k not in seen or (r["timestamp"], r["offset"]) < (seen[k]["timestamp"], seen[k]["offset"]):
            seen[k] = r
    out = []
    for r in seen.values():
        ok, v = rules.strict(r["value"].decode())
        o = v if ok and isinstance(v, dict) else {}
        out.append((r["offset"], o))
    return out


def _num(o, k):
    x = o.get(k)
    return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None


def test_outliers_and_regression(spark, tables):
    ms = _distinct_metrics(tables)
    cand = [(off, _num(o, "avg_latency")) for off, o in ms if _num(o, "avg_latency") is not None]
    xs = np.array([v for _, v in cand])
    med = float(np.median(xs))
    mad = float(np.median(np.abs(xs - med)))
    exp = {off for off, v in cand if mad and abs(0.6745 * (v - med) / mad) > 3.5}
    got = {r.offset: r.score for r in metrics_topic.latency_outlier_batches(spark, tables).collect()}
    assert set(got) == exp
    for off, v in cand:
        if off in got:
            assert abs(got[off] - 0.6745 * (v - med) / mad) < 1e-9
    pts = [(_num(o, "count"), _num(o, "avg_latency")) for _, o in ms]
    pts = np.array([(x, y) for x, y in pts if x is not None and y is not None])
    fit = metrics_topic.batch_latency_regression(spark, tables).first()
    assert fit.n == len(pts)
    slope, icpt = np.polyfit(pts[:, 0], pts[:, 1], 1)
    pred = icpt + slope * pts[:, 0]
    r2 = 1 - ((pts[:, 1] - pred) ** 2).sum() / ((pts[:, 1] - pts[:, 1].mean()) ** 2).sum()
    assert math.isclose(fit.slope, slope, rel_tol=1e-6, abs_tol=1e-12)
    assert math.isclose(fit.intercept, icpt, rel_tol=1e-6, abs_tol=1e-12)
    assert math.isclose(fit.r2, r2, rel_tol=1e-6, abs_tol=1e-12)
