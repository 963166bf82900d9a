"""Jobs over the ``users`` topic: decoding, replayed latency, data quality and traffic reports.

Every job reads the topic table as the Kafka source returns it (key, value, topic, partition,
offset, timestamp, timestampType) and needs no ordering of the whole topic unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamgauge.functions.json import USER_FIELDS, extra_keys, member_text
from streamgauge.functions.time import micros, seconds_between, utc_hour, utc_minute
from streamgauge.operators import decode
from streamgauge.operators.metrics import batch_metric_aggs
from streamgauge.operators.ordered import sessions
from streamgauge.operators.settle import settle
from streamgauge.config import cut_lineage
from streamgauge.plans.tables import read_table
from streamgauge.sources.files import write_table

TOPIC = "user_messages"


def _messages(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, TOPIC).select(*cols)


def decode_user_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded into the six typed user columns, with status ok/undecodable."""
    return decode.decode_users(_messages(spark, tables_dir, "partition", "offset", "value"))


def message_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: replayed batch, its processing time and the end-to-end latency."""
    lat = decode.replay_latency(_messages(spark, tables_dir, "partition", "offset", "timestamp", "value"))
    return lat.select("partition", "offset", "batch_id", "created_at", "sent_at", "latency_seconds")


def replay_batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer's per-batch metrics replayed from the topic with 2-second slots of broker
    time. One partial+final aggregate by batch_id; the latency mean comes from integer micros."""
    lat = decode.replay_latency(_messages(spark, tables_dir, "partition", "offset", "timestamp", "value"))
    lat_us = micros("created_at") - micros("sent_at")
    out = lat.groupBy("batch_id").agg(F.max("created_at").alias("batch_end"), *batch_metric_aggs(lat_us))
    return out.select("batch_id", "batch_end", "count", "min_latency", "max_latency", "avg_latency", "throughput")


def undecodable_message_quarantine(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Messages that cannot yield a record, with the reason, written to a quarantine table kept
    apart from the store (instead of storing rows of nulls); returns the written table."""
    q = decode.quarantine(_messages(spark, tables_dir, "partition", "offset", "timestamp", "value"))
    return write_table(q, path, "message_quarantine")


def decode_quality_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly decode health: undecodable values, missing send times, mistyped ages, extra fields."""
    m = decode.with_json_value(_messages(spark, tables_dir, "timestamp", "value"))
    checks = decode.field_checks(F.col("_obj"), F.col("_text"))
    return (m.groupBy(utc_hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("_obj").isNull()).alias("undecodable"),
                 F.count_if(checks["no_sent_at"]).alias("no_sent_at"),
                 F.count_if(checks["bad_age"]).alias("bad_age"),
                 F.count_if(checks["extra_fields"]).alias("extra_fields")))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields producers send that the fixed record schema drops."""
    m = decode.with_json_value(_messages(spark, tables_dir, "timestamp", "value"))
    fields = (m.where(F.col("_obj").isNotNull())
              .select("timestamp", F.explode(extra_keys(F.col("_text"), USER_FIELDS)).alias("field")))
    return fields.groupBy("field").agg(F.count(F.lit(1)).alias("messages"),
                                       F.min("timestamp").alias("first_seen"),
                                       F.max("timestamp").alias("last_seen"))


def type_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared field: messages carrying it and how many values the schema turns into null.
    One aggregate over the topic, then the six counters are unpivoted into rows."""
    m = decode.with_json_value(_messages(spark, tables_dir, "value"))
    flags = decode.field_mismatches(F.col("_obj"))
    aggs = []
    for f in USER_FIELDS:
        present, bad = flags[f]
        aggs += [F.count_if(present).alias(f"{f}__present"), F.count_if(bad).alias(f"{f}__bad")]
    wide = m.where(F.col("_obj").isNotNull()).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}__present").alias("present"),
                 F.col(f"{f}__bad").alias("mismatched"))
        for f in USER_FIELDS]))
    out = wide.select(rows.alias("r")).select("r.*")
    return out.withColumn("share", F.when(F.col("present") > 0, F.col("mismatched") / F.col("present")))


def late_message_report(spark: SparkSession, tables_dir: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Hourly share of messages that reached the broker more than ``threshold`` after sending."""
    st = decode.send_times(_messages(spark, tables_dir, "partition", "offset", "timestamp", "value"))
    delay = seconds_between("timestamp", "sent_at")
    out = (st.withColumn("delay", delay)
           .groupBy(utc_hour("timestamp").alias("hour"))
           .agg(F.count(F.lit(1)).alias("messages"),
                F.count("delay").alias("timed"),
                F.count_if(F.col("delay") > threshold_seconds).alias("late"),
                F.max("delay").alias("max_delay_seconds")))
    return out.select("hour", "messages", "timed", "late",
                      F.when(F.col("timed") > 0, F.col("late") / F.col("timed")).alias("late_share"),
                      "max_delay_seconds")


def clock_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stamped as sent after the broker received them."""
    st = decode.send_times(_messages(spark, tables_dir, "partition", "offset", "timestamp", "value"))
    return (st.where(micros("sent_at") > micros("timestamp"))
            .select("partition", "offset", "timestamp", "sent_at",
                    seconds_between("sent_at", "timestamp").alias("skew_seconds")))


# Latency buckets of the histogram: (label, lower bound inclusive, upper bound exclusive), seconds.
LATENCY_BUCKETS = (
    ("negative", None, 0.0),
    ("0-0.5", 0.0, 0.5),
    ("0.5-1", 0.5, 1.0),
    ("1-2", 1.0, 2.0),
    ("2-5", 2.0, 5.0),
    ("5-60", 5.0, 60.0),
    ("60-3600", 60.0, 3600.0),
    ("3600+", 3600.0, None),
)


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replayed latency over fixed buckets, including negative and missing latencies; all nine
    buckets are returned, empty ones with zero. One global aggregate of nine counters."""
    lat = decode.replay_latency(_messages(spark, tables_dir, "partition", "offset", "timestamp", "value"))
    x = F.col("latency_seconds")
    conds = []
    for label, lo, hi in LATENCY_BUCKETS:
        c = x.isNotNull()
        if lo is not None:
            c = c & (x >= lo)
        if hi is not None:
            c = c & (x < hi)
        conds.append((label, c))
    conds.append(("none", x.isNull()))
    wide = lat.agg(F.count(F.lit(1)).alias("_all"), *[F.count_if(c).alias(f"b{i}") for i, (_, c) in enumerate(conds)])
    rows = F.explode(F.array(*[F.struct(F.lit(label).alias("bucket"), F.col(f"b{i}").alias("messages"))
                               for i, (label, _) in enumerate(conds)]))
    return (wide.select(rows.alias("r"), "_all").select("r.*", "_all")
            .select("bucket", "messages",
                    F.when(F.col("_all") > 0, F.col("messages") / F.col("_all")).otherwise(F.lit(0.0)).alias("share")))


def latency_percentiles_by_minute(spark: SparkSession, tables_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Approximate p50/p95/p99 of replayed latency per broker minute.

    ``percentile_approx`` keeps a mergeable quantile summary per minute, so a hot minute is
    combined map-side; ``accuracy`` 1,000 bounds the rank error at 0.1% of the minute's count,
    a tenth of the 1% the report allows."""
    lat = decode.replay_latency(_messages(spark, tables_dir, "partition", "offset", "timestamp", "value"))
    return (lat.where(F.col("latency_seconds").isNotNull())
            .groupBy(utc_minute("timestamp").alias("minute"))
            .agg(F.count(F.lit(1)).alias("timed"),
                 F.percentile_approx("latency_seconds", [0.5, 0.95, 0.99], accuracy).alias("_q"))
            .select("minute", "timed", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def latency_quantiles_overall(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and tail quantiles of replayed latency over the whole topic. The rank
    error is at most 1/``accuracy`` of the count (0.01%), a tenth of the 0.1% allowed."""
    lat = decode.replay_latency(_messages(spark, tables_dir, "partition", "offset", "timestamp", "value"))
    q = (lat.where(F.col("latency_seconds").isNotNull())
         .agg(F.count(F.lit(1)).alias("timed"),
              F.percentile_approx("latency_seconds", [0.5, 0.9, 0.99, 0.999], accuracy).alias("_q")))
    return q.select("timed", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99", "p999"])])


def _all_messages(spark: SparkSession, tables_dir: str):
    """Number of messages on the topic as a scalar subquery (a count from Parquet metadata
    and row counts, no decoding)."""
    return read_table(spark, tables_dir, TOPIC).select(F.count(F.lit(1))).scalar()


def _emails(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    m = decode.with_json_value(_messages(spark, tables_dir, "value", *extra))
    return settle(m.select(*extra, member_text(F.col("_obj"), "email").alias("email")))


def distinct_users_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct emails per hour (and all messages)."""
    e = _emails(spark, tables_dir, "timestamp")
    return e.groupBy(utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("email").alias("users"))


def approx_distinct_users_hourly(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct emails per hour with a HyperLogLog++ sketch (relative standard deviation ``rsd``);
    the sketches merge map-side, so no email list is ever shuffled."""
    e = _emails(spark, tables_dir, "timestamp")
    return e.groupBy(utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("email", rsd).cast("bigint").alias("users_approx"))


def top_users_by_messages(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k emails with the most messages (ties by email), with their share of all messages.
    Counts combine map-side, so a hot key such as a canary user stays cheap; the final top-k is
    a bounded ``TakeOrderedAndProject``."""
    e = _emails(spark, tables_dir)
    total = _all_messages(spark, tables_dir)
    counts = e.where(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.desc("messages"), F.asc("email")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("email"))).cast("int"))
    return ranked.select("rank", "email", "messages", (F.col("messages") / total).alias("share"))


def heavy_hitter_users(spark: SparkSession, tables_dir: str, phi: float = 0.01) -> DataFrame:
    """Emails making up at least ``phi`` of all messages, with their counts.

    Counts are exact: per-email partial counts combine map-side before the shuffle, so the cost
    is one aggregate pass and the result is within any allowed error."""
    e = _emails(spark, tables_dir)
    total = _all_messages(spark, tables_dir)
    counts = e.where(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("est_messages"))
    return counts.where(F.col("est_messages") >= F.lit(phi) * total).select("email", "est_messages")


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads published more than once: first copy, number of copies and their time spread."""
    m = _messages(spark, tables_dir, "partition", "offset", "timestamp", "value").where(F.col("value").isNotNull())
    # Payloads are told apart by hash and length, so the shuffle carries no payload.
    g = (m.groupBy(F.sha2("value", 256).alias("_hash"), F.length("value").alias("_length"))
         .agg(F.count(F.lit(1)).alias("copies"),
              F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
              F.max("timestamp").alias("last_timestamp"))
         .where(F.col("copies") >= 2))
    return g.select(F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"),
                    "copies", F.col("_first.timestamp").alias("first_timestamp"), "last_timestamp",
                    seconds_between("last_timestamp", "_first.timestamp").alias("spread_seconds"))


def dedupe_user_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One message per distinct payload (the earliest copy), dropping tombstones."""
    m = _messages(spark, tables_dir, "partition", "offset", "timestamp", "value").where(F.col("value").isNotNull())
    g = m.groupBy("value").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("_first"))
    return g.select(F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"),
                    F.col("_first.timestamp").alias("timestamp"), "value")


def topic_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly message and byte volume per partition."""
    m = _messages(spark, tables_dir, "partition", "offset", "timestamp", "value")
    n = F.coalesce(F.length("value"), F.lit(0)).cast("bigint")
    return (m.groupBy(utc_hour("timestamp").alias("hour"), "partition")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("value").isNull()).alias("tombstones"),
                 F.sum(n).alias("bytes"), F.max(n).alias("max_value_bytes"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")))


def partition_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How evenly keyless messages spread over partitions."""
    m = _messages(spark, tables_dir, "partition", "timestamp")
    per = m.groupBy("partition").agg(F.count(F.lit(1)).alias("messages"),
                                     F.min("timestamp").alias("first_timestamp"),
                                     F.max("timestamp").alias("last_timestamp"))
    w = Window.partitionBy()
    total = F.sum("messages").over(w)
    return per.select("partition", "messages", (F.col("messages") / total).alias("share"),
                      "first_timestamp", "last_timestamp",
                      (F.col("messages") / (total / F.count(F.lit(1)).over(w))).alias("skew"))


def sliding_throughput(spark: SparkSession, tables_dir: str, width_seconds: int = 10, step_seconds: int = 2) -> DataFrame:
    """Arrival rate over windows ``width`` wide sliding every ``step``.

    Messages are first counted per step slot (map-side combined); each slot then feeds the
    width/step windows that cover it, so the expansion is per slot, not per message."""
    step_us, width_us = step_seconds * 1_000_000, width_seconds * 1_000_000
    per_slot = width_seconds // step_seconds
    m = _messages(spark, tables_dir, "timestamp")
    slots = m.groupBy(F.floor(micros("timestamp") / step_us).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    win = (slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(per_slot - 1))).alias("k"))
           .select((F.col("slot") - F.col("k")).alias("wslot"), "n"))
    out = win.groupBy("wslot").agg(F.sum("n").alias("messages"))
    start = F.col("wslot") * step_us
    return out.select(F.timestamp_micros(start).alias("window_start"),
                      F.timestamp_micros(start + width_us).alias("window_end"),
                      "messages", (F.col("messages") / F.lit(float(width_seconds))).alias("rate_per_second"))


def producer_bursts_sessions(spark: SparkSession, tables_dir: str, gap_seconds: float = 30.0) -> DataFrame:
    """Arrival bursts: sessions of broker time separated by quiet gaps longer than ``gap``."""
    m = _messages(spark, tables_dir, "timestamp").select(micros("timestamp").alias("t_us"))
    s = sessions(m, "t_us", int(gap_seconds * 1_000_000))
    dur = (F.col("session_end_us") - F.col("session_start_us")) / F.lit(1e6)
    return s.select(F.timestamp_micros("session_start_us").alias("session_start"),
                    F.timestamp_micros("session_end_us").alias("session_end"),
                    F.col("rows").cast("bigint").alias("messages"), dur.alias("duration_seconds"),
                    (F.col("rows") / F.greatest(dur, F.lit(1.0))).alias("rate"))




def capped_batch_replay(spark: SparkSession, tables_dir: str, cap: int = 100_000,
                        interval_seconds: float = 2.0) -> DataFrame:
    """Replay fixed-interval triggers with at most ``cap`` messages per batch, showing how a
    burst drains as a backlog over later batches."""
    from streamgauge.config import REPLAY_ORIGIN_US
    from streamgauge.operators.metrics import capped_batches

    # Decoding costs more than writing the four decoded columns, and three steps read them.
    msgs = cut_lineage(decode.send_times(_messages(spark, tables_dir, "partition", "offset", "timestamp", "value")))
    return capped_batches(msgs, cap, int(interval_seconds * 1_000_000), REPLAY_ORIGIN_US)


# DuckDB statements of some of the reports above, over the ``user_messages`` table.
TOPIC_VOLUME_BY_HOUR_SQL = """
SELECT make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS hour, "partition",
       count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       coalesce(sum(octet_length(value)), 0) AS bytes, coalesce(max(coalesce(octet_length(value), 0)), 0) AS max_value_bytes,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM user_messages GROUP BY 1, 2
"""
PARTITION_SKEW_SQL = """
WITH p AS (SELECT "partition", count(*) AS messages, min("timestamp") AS first_timestamp,
                  max("timestamp") AS last_timestamp FROM user_messages GROUP BY 1)
SELECT "partition", messages, messages / sum(messages) OVER () AS share, first_timestamp, last_timestamp,
       messages / (sum(messages) OVER () / count(*) OVER ()) AS skew
FROM p
"""
SLIDING_THROUGHPUT_SQL = """
WITH s AS (SELECT epoch_us("timestamp") // 2000000 AS slot, count(*) AS n FROM user_messages GROUP BY 1),
w AS (SELECT slot - k AS wslot, n FROM s CROSS JOIN range(0, 5) AS t(k))
SELECT make_timestamp(wslot * 2000000) AS window_start, make_timestamp(wslot * 2000000 + 10000000) AS window_end,
       sum(n) AS messages, sum(n) / 10.0 AS rate_per_second
FROM w GROUP BY wslot
"""
DUPLICATE_MESSAGE_SQL = """
SELECT arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
       count(*) AS copies, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS spread_seconds
FROM user_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""
DEDUPE_USER_MESSAGES_SQL = """
SELECT "partition", "offset", "timestamp", value FROM user_messages WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") = 1
"""
BURST_SESSIONS_SQL = """
WITH t AS (SELECT "timestamp" AS ts, lag("timestamp") OVER (ORDER BY "timestamp") AS prev FROM user_messages),
s AS (SELECT ts, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 30000000 THEN 1 ELSE 0 END)
                 OVER (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM t)
SELECT min(ts) AS session_start, max(ts) AS session_end, count(*) AS messages,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds,
       count(*) / greatest((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6, 1) AS rate
FROM s GROUP BY sid
"""


# DuckDB statement of the send-time rule: plain UTC text with 0 to 6 fraction digits, ISO-8601
# with an offset, or a number of epoch seconds.
def send_time_sql(json_expr: str) -> str:
    """DuckDB expression of the send-time rule for the ``sent_at`` member of ``json_expr``."""
    ty = f"json_type({json_expr}, '$.sent_at')"
    s = f"({json_expr} ->> '$.sent_at')"
    return rf"""CASE
           WHEN {ty} = 'VARCHAR' AND regexp_full_match({s}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?')
             THEN try_strptime(left({s}, 19), '%Y-%m-%d %H:%M:%S')
                  + to_microseconds(CAST(rpad(coalesce(nullif(regexp_extract({s}, '\.(\d+)$', 1), ''), '0'), 6, '0') AS BIGINT))
           WHEN {ty} = 'VARCHAR'
                AND regexp_full_match({s}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?(Z|[+-]\d{{2}}:\d{{2}})')
             THEN try_strptime(left({s}, 19), '%Y-%m-%dT%H:%M:%S')
                  + to_microseconds(CAST(left(rpad(coalesce(nullif(regexp_extract({s}, 'T[^.]*\.(\d+)', 1), ''), '0'), 9, '0'), 6) AS BIGINT))
                  - CASE WHEN {s} LIKE '%Z' THEN INTERVAL 0 MINUTE
                         ELSE (CASE WHEN substr({s}, -6, 1) = '-' THEN -1 ELSE 1 END)
                              * (to_minutes(CAST(substr({s}, -5, 2) AS INT) * 60 + CAST(substr({s}, -2, 2) AS INT))) END
           WHEN {ty} IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN make_timestamp(CAST(round(CAST({s} AS DOUBLE) * 1000000) AS BIGINT))
         END"""


# DuckDB statements of the topic reports above. ``msgs`` decodes each value as a JSON object
# and its send time (``send_time_sql``).
_SEND_TIMES_CTE = f"""
WITH raw AS (SELECT "partition", "offset", "timestamp", value,
                    CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS t
             FROM user_messages),
obj AS (SELECT *, CASE WHEN t IS NOT NULL AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j FROM raw),
msgs AS (SELECT "partition", "offset", "timestamp", j, j ->> '$.email' AS email_j, {send_time_sql("j")} AS sent_at
         FROM obj)
"""
DECODE_USERS_SQL = _SEND_TIMES_CTE + """
SELECT "partition", "offset", j ->> '$.name' AS name,
       CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.age' AS INTEGER) END AS age,
       j ->> '$.email' AS email, j ->> '$.password' AS password, j ->> '$.city' AS city, sent_at,
       CASE WHEN j IS NULL THEN 'undecodable' ELSE 'ok' END AS status
FROM msgs
"""
MESSAGE_LATENCY_SQL = _SEND_TIMES_CTE + """
SELECT "partition", "offset", batch_id, created_at, sent_at,
       (epoch_us(created_at) - epoch_us(sent_at)) / 1e6 AS latency_seconds
FROM (SELECT *, CAST(floor((epoch_us("timestamp") - 1772409600000000) / 2000000) AS BIGINT) AS batch_id,
             make_timestamp(CAST(1772409600000000 + (floor((epoch_us("timestamp") - 1772409600000000) / 2000000) + 1) * 2000000 AS BIGINT)) AS created_at
      FROM msgs)
"""
CLOCK_SKEW_SQL = _SEND_TIMES_CTE + """
SELECT "partition", "offset", "timestamp", sent_at, (epoch_us(sent_at) - epoch_us("timestamp")) / 1e6 AS skew_seconds
FROM msgs WHERE epoch_us(sent_at) > epoch_us("timestamp")
"""
LATE_MESSAGES_SQL = _SEND_TIMES_CTE + """
SELECT make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS hour, count(*) AS messages,
       count(delay) AS timed, count(*) FILTER (WHERE delay > 60) AS late,
       CASE WHEN count(delay) > 0 THEN count(*) FILTER (WHERE delay > 60) / count(delay) END AS late_share,
       max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us("timestamp") - epoch_us(sent_at)) / 1e6 AS delay FROM msgs) GROUP BY 1
"""
DISTINCT_USERS_SQL = _SEND_TIMES_CTE + """
SELECT make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS hour, count(*) AS messages,
       count(DISTINCT email_j) AS users
FROM msgs GROUP BY 1
"""
_LATENCY_PART = """,
lat AS (SELECT "partition", "offset", "timestamp", sent_at,
               CAST(floor((epoch_us("timestamp") - 1772409600000000) / 2000000) AS BIGINT) AS batch_id,
               make_timestamp(CAST(1772409600000000 + (floor((epoch_us("timestamp") - 1772409600000000) / 2000000) + 1)
                                   * 2000000 AS BIGINT)) AS created_at
        FROM msgs)
"""
REPLAY_BATCH_METRICS_SQL = _SEND_TIMES_CTE.rstrip() + _LATENCY_PART + """
SELECT batch_id, max(created_at) AS batch_end, count(*) AS "count", min(l) / 1e6 AS min_latency,
       max(l) / 1e6 AS max_latency, CAST(sum(l) AS DOUBLE) / count(l) / 1e6 AS avg_latency, count(*) / 2.0 AS throughput
FROM (SELECT batch_id, created_at, epoch_us(created_at) - epoch_us(sent_at) AS l FROM lat) GROUP BY batch_id
"""
LATENCY_HISTOGRAM_SQL = _SEND_TIMES_CTE.rstrip() + _LATENCY_PART + """,
b AS (SELECT CASE WHEN x IS NULL THEN 'none' WHEN x < 0 THEN 'negative' WHEN x < 0.5 THEN '0-0.5'
                  WHEN x < 1 THEN '0.5-1' WHEN x < 2 THEN '1-2' WHEN x < 5 THEN '2-5' WHEN x < 60 THEN '5-60'
                  WHEN x < 3600 THEN '60-3600' ELSE '3600+' END AS bucket
      FROM (SELECT (epoch_us(created_at) - epoch_us(sent_at)) / 1e6 AS x FROM lat)),
names AS (SELECT * FROM (VALUES ('negative'), ('0-0.5'), ('0.5-1'), ('1-2'), ('2-5'), ('5-60'), ('60-3600'),
                                ('3600+'), ('none')) AS v(bucket))
SELECT names.bucket, count(b.bucket) AS messages, count(b.bucket) / (SELECT count(*) FROM b) AS share
FROM names LEFT JOIN b ON b.bucket = names.bucket GROUP BY names.bucket
"""
QUARANTINE_SQL = """
SELECT * FROM (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN octet_length(value) = 0 THEN 'empty'
              WHEN NOT json_valid(decode(value)) OR trim(decode(value), ' ' || chr(9) || chr(10) || chr(13)) = ''
                THEN 'invalid_json'
              WHEN json_type(decode(value)::JSON) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM user_messages)
WHERE reason IS NOT NULL
"""
TOP_USERS_SQL = _SEND_TIMES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY messages DESC, email) AS INT) AS rank, email, messages,
       messages / (SELECT count(*) FROM user_messages) AS share
FROM (SELECT email_j AS email, count(*) AS messages FROM msgs WHERE email_j IS NOT NULL GROUP BY 1)
ORDER BY messages DESC, email LIMIT 20
"""
HEAVY_HITTERS_SQL = _SEND_TIMES_CTE + """
SELECT email_j AS email, count(*) AS est_messages FROM msgs WHERE email_j IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM user_messages)
"""
SCHEMA_DRIFT_SQL = _SEND_TIMES_CTE + """
SELECT field, count(*) AS messages, min(ts) AS first_seen, max(ts) AS last_seen
FROM (SELECT DISTINCT "partition", "offset", "timestamp" AS ts, unnest(json_keys(j)) AS field FROM msgs WHERE j IS NOT NULL)
WHERE field NOT IN ('name', 'age', 'email', 'password', 'city', 'sent_at')
GROUP BY field
"""
DECODE_QUALITY_SQL = _SEND_TIMES_CTE + """
SELECT make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS hour, count(*) AS messages,
       count(*) FILTER (WHERE j IS NULL) AS undecodable,
       count(*) FILTER (WHERE j IS NOT NULL AND sent_at IS NULL) AS no_sent_at,
       count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$.age') NOT IN ('NULL', 'BIGINT', 'UBIGINT')) AS bad_age,
       count(*) FILTER (WHERE j IS NOT NULL AND len(list_filter(json_keys(j),
             lambda k: k NOT IN ('name', 'age', 'email', 'password', 'city', 'sent_at'))) > 0) AS extra_fields
FROM msgs GROUP BY 1
"""
TYPE_MISMATCH_SQL = _SEND_TIMES_CTE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field,
       count(*) FILTER (WHERE json_type(j, '$.{f}') IS NOT NULL AND json_type(j, '$.{f}') <> 'NULL') AS present,
       count(*) FILTER (WHERE json_type(j, '$.{f}') IS NOT NULL AND json_type(j, '$.{f}') <> 'NULL' AND {bad}) AS mismatched,
       CASE WHEN count(*) FILTER (WHERE json_type(j, '$.{f}') IS NOT NULL AND json_type(j, '$.{f}') <> 'NULL') > 0
            THEN count(*) FILTER (WHERE json_type(j, '$.{f}') IS NOT NULL AND json_type(j, '$.{f}') <> 'NULL' AND {bad})
                 / count(*) FILTER (WHERE json_type(j, '$.{f}') IS NOT NULL AND json_type(j, '$.{f}') <> 'NULL') END AS share
FROM msgs WHERE j IS NOT NULL"""
    for f, bad in (
        ("name", "false"),
        ("age", "(json_type(j, '$.age') NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(j ->> '$.age' AS INTEGER) IS NULL)"),
        ("email", "false"), ("password", "false"), ("city", "false"),
        ("sent_at", "sent_at IS NULL"),
    ))
CAPPED_REPLAY_SQL = _SEND_TIMES_CTE.replace("WITH raw AS", "WITH RECURSIVE raw AS", 1).rstrip() + """,
ranked AS (SELECT *, row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS rk,
                  CAST(greatest(0, floor((epoch_us("timestamp") - 1772409600000000) / 2000000)) AS BIGINT) AS avail_b
           FROM msgs),
arr AS (SELECT avail_b AS b, count(*) AS a FROM ranked GROUP BY 1),
slots AS (SELECT s.b, coalesce(arr.a, 0) AS a
          FROM range(0, (SELECT CAST(max(b) + 1 + (sum(a) + 99999) // 100000 AS BIGINT) FROM arr)) AS s(b)
          LEFT JOIN arr USING (b)),
q AS (SELECT b, a, least(a, 100000) AS taken, a - least(a, 100000) AS w FROM slots WHERE b = 0
      UNION ALL
      SELECT s.b, s.a, least(q.w + s.a, 100000), q.w + s.a - least(q.w + s.a, 100000)
      FROM q JOIN slots s ON s.b = q.b + 1),
cum AS (SELECT b, taken, w, sum(taken) OVER (ORDER BY b) AS c FROM q),
batches AS (SELECT b, w AS backlog, c - taken AS lo, c AS hi,
                   make_timestamp(CAST(1772409600000000 + (b + 1) * 2000000 AS BIGINT)) AS batch_end
            FROM cum WHERE taken > 0)
SELECT b AS batch_id, batch_end, count(*) AS "count", CAST(backlog AS BIGINT) AS backlog,
       min(l) / 1e6 AS min_latency, max(l) / 1e6 AS max_latency, CAST(sum(l) AS DOUBLE) / count(l) / 1e6 AS avg_latency
FROM (SELECT bt.b, bt.batch_end, bt.backlog, epoch_us(bt.batch_end) - epoch_us(r.sent_at) AS l
      FROM batches bt JOIN ranked r ON r.rk > bt.lo AND r.rk <= bt.hi)
GROUP BY b, batch_end, backlog
"""
