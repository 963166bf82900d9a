"""Strict JSON recognition and record decoding on small hand-made rows."""
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from streamgauge.functions.json import json_kind, strict_json
from streamgauge.operators.decode import decode_users, quarantine

LINES = [
    ('{"name":"a"}', "object"),
    ('{"name":"b","sent_at":"old","x":1}', "object"),
    ("{}", "object"),
    ('{"a":1,"a":2}', "object"),
    (' \t{"a":[1,2]}\n', "object"),
    ('{"name":', None),
    ("{'name':'a'}", None),
    ('{"a":1} x', None),
    ('{"a":1}]', None),
    ('{"a":1}}', None),
    ("1] [2", None),
    ("", None),
    ("   ", None),
    ('{"a":NaN}', None),
    ("NaN", None),
    ('{"a":01}', None),
    ('{"a":1,}', None),
    ("[1]", "array"),
    ("[]", "array"),
    ("5", "number"),
    ('"x"', "string"),
    ("null", "null"),
    ("true", "boolean"),
]


def test_strict_json_kinds(spark):
    df = spark.createDataFrame([(t,) for t, _ in LINES], "t string")
    got = df.select("t", json_kind(F.col("t"), strict_json(F.col("t"))).alias("k")).collect()
    assert [(r.t, r.k) for r in got] == LINES


@pytest.mark.parametrize(("start", "middle", "end", "times", "valid"), [
    ('["', "x", '"]', 21_000_000, True), ("[", "1", "]", 2_000, True), ("", "[]", "", 1, True),
    ("[" * 1_100, "", "]" * 1_100, 1, True), ("[" * 5_000, "", "]" * 5_000, 1, False)])
def test_long_strings_and_deep_nesting(spark, start, middle, end, times, valid):
    text = F.concat(F.lit(start), F.repeat(F.lit(middle), F.col("id").cast("int")), F.lit(end))
    got = spark.range(times, times + 1).select(strict_json(text).isNotNull().alias("ok")).first()
    assert got.ok == valid


def test_duplicate_key_keeps_last(spark):
    df = spark.createDataFrame([('{"a":1,"a":2}',)], "t string")
    v = df.select(F.variant_get(strict_json(F.col("t")), "$.a", "int").alias("a")).first()
    assert v.a == 2


def utc(*a):
    return datetime(*a, tzinfo=timezone.utc).replace(tzinfo=None)


# Each message gives exactly one row; values are made up for the test.
MESSAGES = [
    (b'{"name":"a","age":30,"sent_at":"2024-01-01 00:00:00.250001"}', ("a", 30, utc(2024, 1, 1, 0, 0, 0, 250001), "ok")),
    (b'{"name":"b","age":"30","sent_at":"2024-01-01 00:00:00.5"}', ("b", None, utc(2024, 1, 1, 0, 0, 0, 500000), "ok")),
    (b'{"name":"c","age":30.5}', ("c", None, None, "ok")),
    (b'{"name":7.0,"age":30.0,"city":0.0}', ("7.0", None, None, "ok")),
    (b'{"name":12345678901234567890,"age":3e1}', ("12345678901234567890", None, None, "ok")),
    (b'{"name":"d","sent_at":"soon","age":1}', ("d", 1, None, "ok")),
    (b'{"name":7,"x":1,"sent_at":1704067200}', ("7", None, utc(2024, 1, 1), "ok")),
    (b'{"name":"e","sent_at":"2024-01-01T01:00:00+01:00"}', ("e", None, utc(2024, 1, 1), "ok")),
    (b'{"name":"f","age":3000000000,"sent_at":"2024-01-01"}', ("f", None, None, "ok")),
    (b'{"name":"f",', (None, None, None, "undecodable")),
    (b"{}", (None, None, None, "ok")),
    (b"null", (None, None, None, "undecodable")),
    (b"5", (None, None, None, "undecodable")),
    (b'[{"name":"g"}]', (None, None, None, "undecodable")),
    (b"", (None, None, None, "undecodable")),
    (None, (None, None, None, "undecodable")),
]


def test_decode_users(spark):
    rows = [(0, i, v) for i, (v, _) in enumerate(MESSAGES)]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary")
    got = {r.offset: (r.name, r.age, r.sent_at, r.status) for r in decode_users(df).collect()}
    assert len(got) == len(MESSAGES)
    for i, (_, exp) in enumerate(MESSAGES):
        assert got[i] == exp, (MESSAGES[i][0], got[i])


def test_quarantine_reasons(spark):
    vals = [None, b"", b'{"a":1} x', b"[1]", b"null", b'{"a":1}', b"{}"]
    df = spark.createDataFrame([(0, i, datetime(2026, 3, 2), v) for i, v in enumerate(vals)],
                               "partition int, offset long, timestamp timestamp, value binary")
    got = {r.offset: r.reason for r in quarantine(df).collect()}
    assert got == {0: "null_value", 1: "empty", 2: "invalid_json", 3: "not_object", 4: "not_object"}


@pytest.mark.parametrize("text", ['{"a":"t\tb"}', '{a:1}', '/*c*/{}', '{"a":.5}', '{"a":+1}', '{"a":"\\x"}'])
def test_rejects_non_rfc_syntax(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(strict_json(F.col("t")).isNull().alias("bad")).first().bad
