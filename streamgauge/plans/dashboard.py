"""The monitoring dashboard's combined views: totals ingested and stored, backlog lag, lag
episodes, consumer outages, the final snapshot and the hourly conservation audit."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.config import DASHBOARD_TICK, cut_lineage, interval_micros
from streamgauge.functions.time import floor_time, micros, utc_hour
from streamgauge.operators import gateway
from streamgauge.operators.metrics import parse_metric_messages
from streamgauge.operators.ordered import interval_bucket_join, quiet_gaps, running_sum
from streamgauge.plans.tables import read_table


def _since(df: DataFrame, column: str, since: datetime | None) -> DataFrame:
    """Rows at or after ``since`` (all rows when it is None). The filter is on a raw column, so it
    reaches the Parquet scan as a pushed-down predicate."""
    return df if since is None else df.where(F.col(column) >= F.lit(since).cast("timestamp"))


def _accepted(spark: SparkSession, tables_dir: str, since: datetime | None = None) -> DataFrame:
    r = read_table(spark, tables_dir, "gateway_requests").select("request_id", "received_at", "content_type", "body")
    return gateway.accepted_counts(_since(r, "received_at", since))


def _metrics(spark: SparkSession, tables_dir: str, since: datetime | None = None) -> DataFrame:
    m = read_table(spark, tables_dir, "metric_messages").select("partition", "offset", "timestamp", "value")
    return parse_metric_messages(_since(m, "timestamp", since))


def lag_series(spark: SparkSession, tables_dir: str, tick: str = DASHBOARD_TICK,
               since: datetime | None = None) -> DataFrame:
    """Per tick with any event: ingested and stored running totals and lag = max(0, in - out).

    Both event streams are reduced to one row per tick before they meet; the running sums run
    per hour of ticks plus the totals of earlier hours."""
    step = interval_micros(tick)
    ins = _accepted(spark, tables_dir, since).select(
        floor_time("received_at", step).alias("tick_start"), F.col("elements").alias("n_in"),
        F.lit(0).cast("bigint").alias("n_out"))
    outs = _metrics(spark, tables_dir, since).select(
        floor_time("timestamp", step).alias("tick_start"), F.lit(0).cast("bigint").alias("n_in"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("n_out"))
    per_tick = ins.unionByName(outs).groupBy("tick_start").agg(F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out"))
    run = running_sum(per_tick, ["tick_start"], utc_hour("tick_start"), ["n_in", "n_out"], ["ingested", "stored"])
    return run.select("tick_start", F.col("ingested").cast("bigint").alias("ingested"),
                      F.col("stored").cast("bigint").alias("stored"),
                      F.greatest(F.lit(0), F.col("ingested") - F.col("stored")).cast("bigint").alias("lag"))


def backlog_lag_series(spark: SparkSession, tables_dir: str, since: datetime | None = None) -> DataFrame:
    """Per tick: total ingested, total reported stored and the clamped backlog lag. ``since``
    starts the totals at that time, as a dashboard opened then shows them."""
    return lag_series(spark, tables_dir, since=since)


def backlog_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of ticks with lag > 0: start, end (next tick with lag 0), peak and duration.

    Rows are numbered by the running count of lag-0 rows; the positive rows that share a number
    form one episode, and the lag-0 row with the next number ends it. Both steps are a
    distributed running sum and two aggregates, with no window over the whole series. The lag
    series (one row per tick) is checkpointed once, since three steps read it."""
    s = cut_lineage(lag_series(spark, tables_dir)).withColumn("_zero", (F.col("lag") == 0).cast("bigint"))
    z = running_sum(s, ["tick_start"], utc_hour("tick_start"), ["_zero"], ["zc"])
    pos = (z.where(F.col("lag") > 0).groupBy("zc")
           .agg(F.min("tick_start").alias("start_tick"),
                F.max(F.struct("lag", F.negative(micros("tick_start")).alias("_neg"), "tick_start")).alias("_peak")))
    ends = z.where(F.col("lag") == 0).select((F.col("zc") - 1).alias("zc"), F.col("tick_start").alias("end_tick"))
    ep = pos.join(ends, "zc", "left")
    return ep.select("start_tick", "end_tick", F.col("_peak.lag").alias("peak_lag"),
                     F.col("_peak.tick_start").alias("peak_tick"),
                     ((micros("end_tick") - micros("start_tick")) / F.lit(1e6)).alias("duration_seconds"))


def dashboard_snapshot(spark: SparkSession, tables_dir: str, since: datetime | None = None) -> DataFrame:
    """The final monitoring state in one row: totals, lag, latest gauges and their time
    (totals counted from ``since`` when given)."""
    acc = _accepted(spark, tables_dir, since).agg(F.coalesce(F.sum("elements"), F.lit(0)).cast("bigint").alias("total_ingested"),
                                           F.max("received_at").alias("last_in"))
    met = _metrics(spark, tables_dir, since).agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_stored"),
        F.max("timestamp").alias("last_out"),
        F.max_by(F.struct("throughput", "min_latency", "avg_latency", "max_latency"),
                 F.struct("timestamp", "offset")).alias("_g"))
    total_in = acc.select("total_ingested").scalar()
    last_in = acc.select("last_in").scalar()
    return met.select(
        F.greatest(last_in, F.col("last_out")).alias("as_of"),
        total_in.alias("total_ingested"), "total_stored",
        F.greatest(F.lit(0), total_in - F.col("total_stored")).cast("bigint").alias("lag"),
        "_g.throughput", "_g.min_latency", "_g.avg_latency", "_g.max_latency")


def consumer_outage_gaps(spark: SparkSession, tables_dir: str, threshold_seconds: float = 10.0) -> DataFrame:
    """Silences between consecutive metric messages longer than ``threshold``, with the
    requests and records the gateway accepted strictly inside each silence."""
    gap_us = int(threshold_seconds * 1_000_000)
    m = _metrics(spark, tables_dir).select(micros("timestamp").alias("t_us"))
    gaps, _ = quiet_gaps(m, "t_us", gap_us)
    acc = _accepted(spark, tables_dir).select(micros("received_at").alias("r_us"), "elements")
    inside = interval_bucket_join(acc, "r_us", gaps, "gap_start_us", "gap_end_us", gap_us)
    per_gap = inside.groupBy("gap_start_us").agg(F.count(F.lit(1)).alias("requests"),
                                                 F.sum("elements").cast("bigint").alias("records"))
    out = gaps.join(per_gap, "gap_start_us", "left")
    return out.select(F.timestamp_micros("gap_start_us").alias("gap_start"),
                      F.timestamp_micros("gap_end_us").alias("gap_end"),
                      ((F.col("gap_end_us") - F.col("gap_start_us")) / F.lit(1e6)).alias("gap_seconds"),
                      F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
                      F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))


def conservation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts along the path: accepted records, topic messages, stored documents and
    reported stored records, each by its own time. Every source is aggregated per hour before
    the four are combined."""
    zero = F.lit(0).cast("bigint")
    a = (_accepted(spark, tables_dir).groupBy(utc_hour("received_at").alias("hour"))
         .agg(F.sum("elements").cast("bigint").alias("accepted_records"))
         .select("hour", "accepted_records", zero.alias("topic_messages"), zero.alias("stored_documents"),
                 zero.alias("reported_stored")))
    t = (read_table(spark, tables_dir, "user_messages").select("timestamp")
         .groupBy(utc_hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("topic_messages"))
         .select("hour", zero.alias("accepted_records"), "topic_messages", zero.alias("stored_documents"),
                 zero.alias("reported_stored")))
    s = (read_table(spark, tables_dir, "stored_users").select("created_at")
         .groupBy(utc_hour("created_at").alias("hour")).agg(F.count(F.lit(1)).alias("stored_documents"))
         .select("hour", zero.alias("accepted_records"), zero.alias("topic_messages"), "stored_documents",
                 zero.alias("reported_stored")))
    r = (_metrics(spark, tables_dir).where(F.col("count").isNotNull())
         .groupBy(utc_hour("timestamp").alias("hour")).agg(F.sum("count").cast("bigint").alias("reported_stored"))
         .select("hour", zero.alias("accepted_records"), zero.alias("topic_messages"), zero.alias("stored_documents"),
                 "reported_stored"))
    allh = a.unionByName(t).unionByName(s).unionByName(r).groupBy("hour").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("accepted_records", "topic_messages", "stored_documents",
                                                     "reported_stored")])
    nonzero = (F.col("accepted_records") != 0) | (F.col("topic_messages") != 0) | (
        F.col("stored_documents") != 0) | (F.col("reported_stored") != 0)
    return allh.where(nonzero).withColumn("gap", F.col("accepted_records") - F.col("stored_documents"))





# DuckDB statements of the dashboard jobs above, over ``gateway_requests`` and
# ``metric_messages`` (parsed as in the metric jobs, accepted as in the gateway jobs).
def _with_accepted_and_parsed() -> str:
    from streamgauge.plans.gateway import ACCEPTED_PARTS
    from streamgauge.plans.metrics_topic import _PARSED_CTE

    return _PARSED_CTE.rstrip() + ",\n" + ACCEPTED_PARTS


_SERIES_PART = """,
series AS (
  SELECT tick_start, ingested, stored, greatest(0, ingested - stored) AS lag
  FROM (SELECT tick_start, CAST(sum(sum(n_in)) OVER (ORDER BY tick_start) AS BIGINT) AS ingested,
               CAST(sum(sum(n_out)) OVER (ORDER BY tick_start) AS BIGINT) AS stored
        FROM (SELECT make_timestamp((epoch_us(received_at) // 250000) * 250000) AS tick_start, elements AS n_in, 0 AS n_out
              FROM accepted
              UNION ALL
              SELECT make_timestamp((epoch_us("timestamp") // 250000) * 250000), 0, coalesce("count", 0) FROM parsed)
        GROUP BY tick_start))
"""
LAG_SERIES_SQL = _with_accepted_and_parsed().rstrip() + _SERIES_PART + "SELECT * FROM series"
SNAPSHOT_SQL = _with_accepted_and_parsed() + """
SELECT greatest((SELECT max(received_at) FROM accepted), max("timestamp")) AS as_of,
       CAST((SELECT coalesce(sum(elements), 0) FROM accepted) AS BIGINT) AS total_ingested,
       CAST(coalesce(sum("count"), 0) AS BIGINT) AS total_stored,
       CAST(greatest(0, (SELECT coalesce(sum(elements), 0) FROM accepted) - coalesce(sum("count"), 0)) AS BIGINT) AS lag,
       arg_max(throughput, ("timestamp", "offset")) AS throughput,
       arg_max(min_latency, ("timestamp", "offset")) AS min_latency,
       arg_max(avg_latency, ("timestamp", "offset")) AS avg_latency,
       arg_max(max_latency, ("timestamp", "offset")) AS max_latency
FROM parsed
"""
OUTAGE_GAPS_SQL = _with_accepted_and_parsed() + """,
gaps AS (SELECT prev AS gap_start, "timestamp" AS gap_end
         FROM (SELECT "timestamp", lag("timestamp") OVER (ORDER BY "timestamp", "offset") AS prev FROM parsed)
         WHERE epoch_us("timestamp") - epoch_us(prev) > 10000000)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       count(a.request_id) AS requests, CAST(coalesce(sum(a.elements), 0) AS BIGINT) AS records
FROM gaps LEFT JOIN accepted a ON a.received_at > gaps.gap_start AND a.received_at < gaps.gap_end
GROUP BY gap_start, gap_end
"""
EPISODES_SQL = _with_accepted_and_parsed().rstrip() + _SERIES_PART + """,
numbered AS (SELECT *, sum(CASE WHEN lag = 0 THEN 1 ELSE 0 END) OVER (ORDER BY tick_start) AS zc FROM series),
episodes AS (SELECT zc, min(tick_start) AS start_tick, max(lag) AS peak_lag,
                    arg_min(tick_start, (-lag, tick_start)) AS peak_tick
             FROM numbered WHERE lag > 0 GROUP BY zc),
ends AS (SELECT zc - 1 AS zc, tick_start AS end_tick FROM numbered WHERE lag = 0)
SELECT start_tick, end_tick, CAST(peak_lag AS BIGINT) AS peak_lag, peak_tick,
       (epoch_us(end_tick) - epoch_us(start_tick)) / 1e6 AS duration_seconds
FROM episodes LEFT JOIN ends USING (zc)
"""
CONSERVATION_SQL = _with_accepted_and_parsed() + """
SELECT hour, CAST(sum(a) AS BIGINT) AS accepted_records, CAST(sum(t) AS BIGINT) AS topic_messages,
       CAST(sum(s) AS BIGINT) AS stored_documents, CAST(sum(r) AS BIGINT) AS reported_stored,
       CAST(sum(a) - sum(s) AS BIGINT) AS gap
FROM (SELECT make_timestamp((epoch_us(received_at) // 3600000000) * 3600000000) AS hour, elements AS a, 0 AS t, 0 AS s, 0 AS r FROM accepted
      UNION ALL SELECT make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000), 0, 1, 0, 0 FROM user_messages
      UNION ALL SELECT make_timestamp((epoch_us(created_at) // 3600000000) * 3600000000), 0, 0, 1, 0 FROM stored_users
      UNION ALL SELECT make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000), 0, 0, 0, "count" FROM parsed
                WHERE "count" IS NOT NULL)
GROUP BY hour HAVING sum(a) <> 0 OR sum(t) <> 0 OR sum(s) <> 0 OR sum(r) <> 0
"""
