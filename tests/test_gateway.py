"""Gateway acceptance rules, receipts and splitting on small hand-made requests."""
import json
from datetime import datetime

from pyspark.sql import functions as F

from streamgauge.operators import gateway

T0 = datetime(2026, 3, 2, 0, 0, 0)


def requests(spark, rows):
    return spark.createDataFrame(
        [(f"r{i}", T0, ct, body) for i, (ct, body) in enumerate(rows)],
        "request_id string, received_at timestamp, content_type string, body string")


def test_receipts(spark):
    rows = [
        ("application/json", '[{"name":"a"},{"name":"b"}]'),
        ("Application/JSON; charset=utf-8", '[1,null,"x"]'),
        ("application/json", "[]"),
        ("application/json", '{"name":"a"}'),
        ("application/json", '[{"name":"a"}'),
        ("application/json", "[1] x"),
        ("text/plain", "[1]"),
        (None, "[1]"),
        ("application/json", None),
    ]
    got = {r.request_id: r for r in gateway.receipts(requests(spark, rows)).collect()}
    assert (got["r0"].status, got["r0"]["count"], json.loads(got["r0"].sample)) == (200, 2, {"name": "b"})
    assert (got["r1"].status, got["r1"]["count"], json.loads(got["r1"].sample)) == (200, 3, "x")
    assert (got["r2"].status, got["r2"]["count"], got["r2"].sample) == (200, 0, None)
    assert (got["r3"].status, got["r3"].error) == (400, "Data must be an array.")
    assert got["r4"].status == 400 and got["r4"].error
    assert got["r5"].status == 400
    assert (got["r6"].status, got["r6"].error) == (400, "Data must be an array.")
    assert got["r7"].status == got["r8"].status == 400
    assert all(got[k].message is None and got[k]["count"] is None for k in ("r3", "r4", "r5", "r6", "r7"))


def test_body_limit_gives_413(spark):
    got = gateway.receipts(requests(spark, [("application/json", "[1,2,3]")]), body_limit=5).first()
    assert got.status == 413


def test_explode_round_trip_and_duplicates(spark):
    body = '[{"name":"a","age":1},5,null,"x",[1,2],{}]'
    df = requests(spark, [("application/json", body), ("application/json", "[]")])
    df = df.unionByName(df.limit(1))  # the log repeats a request row
    rows = gateway.explode_accepted(gateway.drop_copies(df)).orderBy("request_id", "pos").collect()
    assert [r.pos for r in rows] == list(range(6))
    assert [json.loads(r.element) for r in rows] == json.loads(body)


def test_only_repeated_requests_are_shuffled(spark):
    ids = [None, None, *map(str, range(3000)), *map(str, range(0, 3000, 7)), *["5"] * 50]
    rows = spark.createDataFrame([(i, f"body of {i}") for i in ids], "request_id string, body string")
    for bits in (1 << 15, 1 << 26):  # nearly full, and nearly empty
        got = [tuple(r) for r in gateway.drop_copies(rows, bits).collect()]
        assert sorted(got, key=str) == sorted([(None, "body of None")] * 2 + [(str(i), f"body of {i}") for i in range(3000)], key=str)
    branches = gateway.drop_copies(rows)._jdf.queryExecution().optimizedPlan().children().mkString("|||").split("|||")
    assert [any("Aggregate" in line and "body" in line for line in b.splitlines()) for b in branches] == [False, True]
