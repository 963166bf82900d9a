"""Streaming monitors over the topics: exact de-duplication, running lag totals, per-minute
partition volume and event-time windows with a watermark.

Stateful operators keep their state in the checkpoint, so a restarted query continues its
counts and never emits a value twice. Aggregates whose result is small (one row, or one row per
minute and partition) are written whole on every trigger with ``complete`` output; read them with
``sources.snapshots.read_snapshot``, which always finds the last complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamgauge.functions.json import member_text
from streamgauge.functions.time import utc_minute
from streamgauge.operators import gateway
from streamgauge.operators.decode import with_json_value
from streamgauge.operators.metrics import parse_metric_messages
from streamgauge.functions.time import send_time
from streamgauge.sources.snapshots import SnapshotWriter


def _trigger(w, available_now: bool, interval: str):
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)


def distinct_payloads(messages: DataFrame) -> DataFrame:
    """Each distinct non-null value once (the first copy seen). State holds the hash and length of
    each value, not the value."""
    return (messages.where(F.col("value").isNotNull())
            .select("value", "partition", "offset", F.sha2("value", 256).alias("_hash"), F.length("value").alias("_length"))
            .dropDuplicates(["_hash", "_length"]).select("value", "partition", "offset"))


def start_dedupe(messages: DataFrame, out_path: str, checkpoint: str, available_now: bool = False,
                 interval: str = "2 seconds") -> StreamingQuery:
    """Append each new distinct payload to ``out_path`` as it arrives."""
    w = (distinct_payloads(messages).writeStream.format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(w, available_now, interval).start()


def lag_events(requests: DataFrame, metric_messages: DataFrame) -> DataFrame:
    """One stream of (n_in, n_out): accepted requests (once per request_id) carrying their
    element counts, and metric messages carrying their integer count."""
    checked = gateway.check_requests(requests.select("request_id", "received_at", "content_type", "body"))
    ins = (checked.where("accepted").select("request_id", "elements").dropDuplicates(["request_id"])
           .select(F.col("elements").alias("n_in"), F.lit(0).cast("bigint").alias("n_out")))
    outs = (parse_metric_messages(metric_messages).where(F.col("count").isNotNull())
            .select(F.lit(0).cast("bigint").alias("n_in"), F.col("count").alias("n_out")))
    return ins.unionByName(outs)


def lag_totals(events: DataFrame) -> DataFrame:
    return events.agg(F.coalesce(F.sum("n_in"), F.lit(0)).cast("bigint").alias("total_ingested"),
                      F.coalesce(F.sum("n_out"), F.lit(0)).cast("bigint").alias("total_stored")).select(
        "total_ingested", "total_stored",
        F.greatest(F.lit(0), F.col("total_ingested") - F.col("total_stored")).cast("bigint").alias("lag"))


def _replace_each_trigger(path: str):
    writer = SnapshotWriter(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        writer.write(batch)
    return write


def start_lag_totals(requests: DataFrame, metric_messages: DataFrame, out_path: str, checkpoint: str,
                     available_now: bool = False, interval: str = "2 seconds") -> StreamingQuery:
    """Keep the running totals and lag in ``out_path``, replaced on every trigger."""
    w = (lag_totals(lag_events(requests, metric_messages)).writeStream.outputMode("complete")
         .foreachBatch(_replace_each_trigger(out_path)).option("checkpointLocation", checkpoint))
    return _trigger(w, available_now, interval).start()


def minute_partition_counts(messages: DataFrame) -> DataFrame:
    """Messages and value bytes per (minute of broker time, partition); late rows still count."""
    return messages.groupBy(utc_minute("timestamp").alias("minute"), "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("bytes"))


def start_minute_partition_counts(messages: DataFrame, out_path: str, checkpoint: str,
                                  available_now: bool = False, interval: str = "2 seconds") -> StreamingQuery:
    w = (minute_partition_counts(messages).writeStream.outputMode("complete")
         .foreachBatch(_replace_each_trigger(out_path)).option("checkpointLocation", checkpoint))
    return _trigger(w, available_now, interval).start()


def event_time_counts(messages: DataFrame, delay: str = "10 minutes", window: str = "1 minute") -> DataFrame:
    """Users per window of send time. The watermark trails the largest send time seen by
    ``delay``; a window is emitted once the watermark passes its end, and records older than the
    watermark are dropped. Records without a send time have no window and are not counted, nor are
    those sent over ``delay`` after the broker got them: one such clock would close all windows."""
    m = with_json_value(messages.select("timestamp", "value"))
    users = m.select("timestamp", send_time(F.col("_obj")).alias("sent_at"), member_text(F.col("_obj"), "email").alias("email"))
    in_time = F.col("sent_at") <= F.col("timestamp") + F.expr(f"interval {delay}")
    return (users.where(in_time).withWatermark("sent_at", delay)
            .groupBy(F.window("sent_at", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"), F.approx_count_distinct("email").alias("users_approx"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "messages", "users_approx"))


def start_event_time_counts(messages: DataFrame, out_path: str, checkpoint: str, delay: str = "10 minutes",
                            available_now: bool = False, interval: str = "2 seconds") -> StreamingQuery:
    w = (event_time_counts(messages, delay).writeStream.format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(w, available_now, interval).start()


def metrics_stream(metric_messages: DataFrame) -> DataFrame:
    """The metrics topic stream parsed into typed batch metrics (a narrow projection)."""
    return parse_metric_messages(metric_messages)


def start_tick_counts(requests: DataFrame, out_path: str, checkpoint: str, tick: str = "250 milliseconds",
                      available_now: bool = False, interval: str = "2 seconds") -> StreamingQuery:
    """Accepted requests and records per arrival tick, appended as partial sums per micro-batch.

    A streaming aggregation would keep state for every tick forever; instead each micro-batch
    appends the sums of its own rows, and readers add the partial sums of a tick (see
    ``read_tick_counts``). Nothing is dropped for arriving late. Requests repeated in the log
    are removed first (state keyed by request_id)."""
    from streamgauge.config import interval_micros
    from streamgauge.functions.time import floor_time

    step = interval_micros(tick)
    checked = gateway.check_requests(requests.select("request_id", "received_at", "content_type", "body"))
    acc = checked.where("accepted").select("request_id", "received_at", "elements").dropDuplicates(["request_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(floor_time("received_at", step).alias("tick_start"))
         .agg(F.count(F.lit(1)).alias("requests"), F.sum("elements").cast("bigint").alias("records"))
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}"))

    w = acc.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def read_tick_counts(spark, out_path: str) -> DataFrame:
    """Tick counts written by ``start_tick_counts``: partial sums added per tick."""
    return (spark.read.parquet(out_path).groupBy("tick_start")
            .agg(F.sum("requests").cast("bigint").alias("requests"), F.sum("records").cast("bigint").alias("records")))
