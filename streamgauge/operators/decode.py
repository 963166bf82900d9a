"""Decoding the ``users`` topic: each message value into the six typed user columns.

The consumer applies one fixed schema: ``name``, ``email``, ``password`` and ``city`` are read as
text (a JSON number gives its digits), ``age`` only from a JSON integer in the 32-bit range,
``sent_at`` from plain UTC text, ISO-8601 text with an offset or a number of epoch seconds. Other
fields are ignored. A value that is null, empty, cut off or not one JSON object gives six nulls.
Everything here is a narrow projection, so decoding never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.functions.json import (
    USER_FIELDS, extra_keys, is_json_integer, is_present, json_kind, member, member_int, member_text,
    utf8_text,
)
from streamgauge.functions.time import micros, replay_batch_end, replay_batch_id, send_time, send_time_from_member
from streamgauge.operators.settle import settle, with_strict_json

def with_json_value(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_text`` (UTF-8 text of the value), ``_parsed`` (strict JSON variant), ``_kind`` and
    ``_obj`` (the variant when the value is one JSON object)."""
    parsed = with_strict_json(df.withColumn("_text", utf8_text(value)), "_text")
    return settle(parsed
                  .withColumn("_kind", json_kind(F.col("_text"), F.col("_parsed")))
                  .withColumn("_obj", F.when(F.col("_kind") == "object", F.col("_parsed"))))


def user_columns(obj: Column) -> list[Column]:
    """The six typed user columns decoded from an object variant (null object gives nulls)."""
    return [
        member_text(obj, "name").alias("name"),
        member_int(obj, "age").alias("age"),
        member_text(obj, "email").alias("email"),
        member_text(obj, "password").alias("password"),
        member_text(obj, "city").alias("city"),
        send_time(obj).alias("sent_at"),
    ]


def decode_users(messages: DataFrame) -> DataFrame:
    """partition, offset, the six user columns and status 'ok' or 'undecodable'."""
    parsed = with_json_value(messages.select("partition", "offset", "value"))
    status = F.when(F.col("_obj").isNotNull(), "ok").otherwise("undecodable")
    return parsed.select("partition", "offset", *user_columns(F.col("_obj")), status.alias("status"))


def send_times(messages: DataFrame) -> DataFrame:
    """partition, offset, timestamp and the decoded ``sent_at`` of each message."""
    parsed = with_json_value(messages.select("partition", "offset", "timestamp", "value"))
    return settle(parsed.select("partition", "offset", "timestamp", send_time(F.col("_obj")).alias("sent_at")))


def replay_latency(messages: DataFrame, interval_us: int = 2_000_000) -> DataFrame:
    """Per message, the replay clock: batch_id (slot of the broker time), created_at (slot end)
    and latency_seconds = created_at - sent_at from whole microseconds (negative kept)."""
    st = send_times(messages)
    b = replay_batch_id(F.col("timestamp"), interval_us)
    return settle(st.withColumn("batch_id", b)
                  .withColumn("created_at", replay_batch_end(F.col("batch_id"), interval_us))
                  .withColumn("latency_seconds",
                              (micros("created_at") - micros("sent_at")) / F.lit(1_000_000.0)))


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot yield a record, with reason null_value, empty, invalid_json or
    not_object: partition, offset, timestamp, value, reason."""
    parsed = with_json_value(messages.select("partition", "offset", "timestamp", "value"))
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(F.length("value") == 0, "empty")
              .when(F.col("_parsed").isNull(), "invalid_json")
              .when(F.col("_kind") != "object", "not_object"))
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("partition", "offset", "timestamp", "value", "reason"))


def field_checks(obj: Column, text: Column) -> dict[str, Column]:
    """Per-message decode health flags of an object (null object gives nulls):
    no_sent_at, bad_age, extra_fields."""
    age = member(obj, "age")
    sent = member(obj, "sent_at")
    return {
        "no_sent_at": obj.isNotNull() & send_time_from_member(sent).isNull(),
        "bad_age": obj.isNotNull() & is_present(age) & ~is_json_integer(age),
        "extra_fields": obj.isNotNull() & (F.size(extra_keys(text, USER_FIELDS)) > 0),
    }


def field_mismatches(obj: Column) -> dict[str, tuple[Column, Column]]:
    """For each declared field: (present, mismatched) flags. Text fields read any value; age
    needs a JSON integer in the 32-bit range; sent_at a decodable send time."""
    out = {}
    for f in USER_FIELDS:
        v = member(obj, f)
        present = F.coalesce(is_present(v), F.lit(False))
        if f == "age":
            bad = present & F.try_variant_get(v, "$", "int").isNull() | (present & ~is_json_integer(v))
        elif f == "sent_at":
            bad = present & send_time_from_member(v).isNull()
        else:
            bad = F.lit(False)
        out[f] = (present, bad)
    return out
