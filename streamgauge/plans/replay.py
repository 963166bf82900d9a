"""A repeatable replay workload built from a generic ``events`` table.

Each event becomes one wire user record with a shard, a request slot and a send time that
compresses 30 days into 120 seconds, so the default 2-second trigger and 250-millisecond
dashboard tick apply unchanged. The replay then runs the pipeline's metric queries: per-batch
metrics, the dashboard's backlog series and its live feed. Integer division truncates toward
zero and ``%`` keeps the dividend's sign, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamgauge.functions.generate import user_email, user_name
from streamgauge.operators.ordered import running_sum
from streamgauge.plans.tables import read_table

SHARD_ROWS = 250
REQUEST_ROWS = 7
TIME_COMPRESSION = 21_600  # 30 days of event time become 120 s of send time
BATCH_US = 2_000_000
TICK_US = 250_000
FEED_TICK_US = 2_000_000
# The replayed users' cities, in index order.
CITIES = ("Paris", "Nice", "Toulon", "Lyon")


def _sql_div(a: Column, b: int) -> Column:
    """SQL integer division, truncating toward zero."""
    return (F.when(a.isNull(), F.lit(None)).otherwise(
        F.signum(a).cast("bigint") * F.floor(F.abs(a) / F.lit(b)).cast("bigint"))).cast("bigint")


def wire_replay(events: DataFrame) -> DataFrame:
    """One wire user record per event (repeated event ids included)."""
    eid = F.col("event_id")
    uid = F.col("user_id")
    sent_us = _sql_div(F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'2024-01-01 00:00:00', ts)"), TIME_COMPRESSION)
    name = user_name(eid)
    return events.select(
        eid.alias("seq"),
        _sql_div(eid, SHARD_ROWS).alias("shard_id"),
        _sql_div(eid % SHARD_ROWS, REQUEST_ROWS).alias("request_no"),
        name.alias("name"),
        (F.lit(18) + (eid * 37 + uid) % 82).cast("int").alias("age"),
        user_email(name).alias("email"),
        F.md5(eid.cast("string")).alias("password"),
        F.get(F.array(*[F.lit(c) for c in CITIES]), (uid % 4).cast("int")).alias("city"),
        sent_us.alias("sent_us"),
    )


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "events").select("event_id", "ts", "user_id")


def events_wire_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wire_replay(_events(spark, tables_dir))


def replay_requests(replay: DataFrame) -> DataFrame:
    """Requests per (shard_id, request_no): size, arrival (last send time) and last sequence."""
    return replay.groupBy("shard_id", "request_no").agg(
        F.count(F.lit(1)).alias("n"), F.max("sent_us").alias("arrived_us"), F.max("seq").alias("last_seq"))


def events_replay_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_requests(wire_replay(_events(spark, tables_dir)))


def replay_batch_metrics(replay: DataFrame) -> DataFrame:
    """Per 2-second batch of send time: count, latency to the batch's slot end, throughput."""
    b = _sql_div(F.col("sent_us"), BATCH_US)
    lat = F.lit(BATCH_US) - F.col("sent_us") % BATCH_US
    r = replay.select(b.alias("batch_id"), lat.alias("latency_us"))
    return r.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("count"),
        (F.min("latency_us") / F.lit(1e6)).alias("min_latency"),
        (F.max("latency_us") / F.lit(1e6)).alias("max_latency"),
        (F.sum("latency_us").cast("double") / F.count("latency_us") / F.lit(1e6)).alias("avg_latency"),
        (F.count(F.lit(1)) / F.lit(2.0)).alias("throughput"))


def events_replay_batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship metric query: per-batch count, latency and throughput of the replay."""
    return replay_batch_metrics(wire_replay(_events(spark, tables_dir)))


def events_replay_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingested, stored and lag totals per 250 ms tick of the replay."""
    replay = wire_replay(_events(spark, tables_dir))
    req = replay_requests(replay).select(_sql_div(F.col("arrived_us"), TICK_US).alias("tick"),
                                         F.col("n").alias("n_in"), F.lit(0).cast("bigint").alias("n_out"))
    bat = replay_batch_metrics(replay).select(((F.col("batch_id") + 1) * (BATCH_US // TICK_US)).alias("tick"),
                                              F.lit(0).cast("bigint").alias("n_in"), F.col("count").alias("n_out"))
    per_tick = (req.unionByName(bat).where(F.col("tick").isNotNull())
                .groupBy("tick").agg(F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out")))
    hour_ticks = 3_600_000_000 // TICK_US
    run = running_sum(per_tick, ["tick"], F.floor(F.col("tick") / hour_ticks), ["n_in", "n_out"], ["ingested", "stored"])
    return run.select("tick", F.col("ingested").cast("bigint").alias("ingested"),
                      F.col("stored").cast("bigint").alias("stored"),
                      F.greatest(F.lit(0), F.col("ingested") - F.col("stored")).cast("bigint").alias("lag"))


def events_replay_feed(spark: SparkSession, tables_dir: str, keep: int = 20, lines: int = 50) -> DataFrame:
    """The dashboard feed over the replayed requests with a 2-second tick."""
    req = replay_requests(wire_replay(_events(spark, tables_dir)))
    t = req.select(_sql_div(F.col("arrived_us"), FEED_TICK_US).alias("tick"), "last_seq")
    w = Window.partitionBy("tick").orderBy(F.desc("last_seq"))
    recent = t.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= keep).drop("_rn")
    order = [F.desc_nulls_last("tick"), F.asc("last_seq")]
    top = recent.orderBy(*order).limit(lines)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "tick", "last_seq")


# DuckDB statement of the replay queries above, over the ``events`` table.
_REPLAY_CTE = """
WITH replay AS (
  SELECT event_id AS seq, event_id // 250 AS shard_id, (event_id % 250) // 7 AS request_no,
         'User_' || event_id AS name, CAST(18 + (event_id * 37 + user_id) % 82 AS INT) AS age,
         'User_' || event_id || '@example.com' AS email, md5(CAST(event_id AS VARCHAR)) AS password,
         ['Paris', 'Nice', 'Toulon', 'Lyon'][1 + user_id % 4] AS city,
         (epoch_us(ts) - 1704067200000000) // 21600 AS sent_us
  FROM events),
requests AS (
  SELECT shard_id, request_no, count(*) AS n, max(sent_us) AS arrived_us, max(seq) AS last_seq
  FROM replay GROUP BY shard_id, request_no),
batch_metrics AS (
  SELECT batch_id, count(*) AS "count", min(latency_us) / 1e6 AS min_latency, max(latency_us) / 1e6 AS max_latency,
         CAST(sum(latency_us) AS DOUBLE) / count(latency_us) / 1e6 AS avg_latency, count(*) / 2e0 AS throughput
  FROM (SELECT sent_us // 2000000 AS batch_id, 2000000 - sent_us % 2000000 AS latency_us FROM replay)
  GROUP BY batch_id)
"""
WIRE_REPLAY_SQL = _REPLAY_CTE + "SELECT * FROM replay"
REPLAY_REQUESTS_SQL = _REPLAY_CTE + "SELECT * FROM requests"
REPLAY_BATCH_METRICS_SQL = _REPLAY_CTE + "SELECT * FROM batch_metrics"
REPLAY_BACKLOG_SQL = _REPLAY_CTE + """
SELECT tick, ingested, stored, greatest(0, ingested - stored) AS lag
FROM (SELECT tick, CAST(sum(sum(n_in)) OVER (ORDER BY tick) AS BIGINT) AS ingested,
             CAST(sum(sum(n_out)) OVER (ORDER BY tick) AS BIGINT) AS stored
      FROM (SELECT arrived_us // 250000 AS tick, n AS n_in, 0 AS n_out FROM requests
            UNION ALL SELECT (batch_id + 1) * 8, 0, "count" FROM batch_metrics)
      WHERE tick IS NOT NULL GROUP BY tick)
"""
REPLAY_FEED_SQL = _REPLAY_CTE + """
SELECT CAST(row_number() OVER (ORDER BY tick DESC, last_seq) AS INT) AS position, tick, last_seq
FROM (SELECT arrived_us // 2000000 AS tick, last_seq FROM requests
      QUALIFY row_number() OVER (PARTITION BY arrived_us // 2000000 ORDER BY last_seq DESC) <= 20)
ORDER BY tick DESC, last_seq LIMIT 50
"""
