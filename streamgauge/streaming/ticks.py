"""The dashboard's buffers as streams: the latest rows of each tick, kept in state.

A tick is a short stretch of time, such as 250 milliseconds. For every open tick the state holds only its
latest few rows, and a timer removes them once the watermark has passed the tick, so the state grows
neither with the rows of a tick nor with time. Each batch writes the ticks that it changed to a folder of its
own; readers take the newest version of every tick. While nothing arrives, what was written last stays.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from streamgauge.config import DASHBOARD_TICK, RECENT_SAMPLES_KEEP, TRIGGER_INTERVAL, interval_micros, use_rocksdb_state
from streamgauge.functions.json import as_json
from streamgauge.functions.time import micros
from streamgauge.operators import gateway
from streamgauge.operators.metrics import parse_metric_messages


class LatestRows(StatefulProcessor):
    """Keeps the ``keep`` greatest rows of a tick by its first ``order`` columns. Rows that agree in these are
    copies and count once."""

    def __init__(self, columns: StructType, order: int, keep: int, tick_us: int) -> None:
        self.columns, self.order, self.keep, self.tick_us = columns, order, keep, tick_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.rows = handle.getListState("rows", self.columns)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        names = self.columns.names
        before = [tuple(r) for r in self.rows.get()]
        kept = {r[: self.order]: r for r in before}
        least = list(kept)
        heapq.heapify(least)
        for row in rows:
            row = tuple(row[n] for n in names)
            place = row[: self.order]
            if place not in kept:
                kept[place] = row
                heapq.heappush(least, place)
                if len(least) > self.keep:
                    del kept[heapq.heappop(least)]
        now = [kept[place] for place in sorted(kept)]
        if now != before:
            if not before:  # the first millisecond after the tick
                self.handle.registerTimer(-(-(key[0] + self.tick_us) // 1000))
            self.rows.put(now)
            for row in now:
                yield Row("tick", *names)(key[0], *row)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.rows.clear()
        return iter(())

    def close(self) -> None:
        pass


def latest_per_tick(rows: DataFrame, time_col: str, order: list[str], keep: int, tick: str = DASHBOARD_TICK,
                    delay: str = "1 hour") -> DataFrame:
    """The ``keep`` latest rows by ``order`` (columns without nulls) of each tick of ``time_col``, with ``tick``, its
    start in microseconds. Whenever a tick changes, all of its rows are emitted again. Rows that are
    over ``delay`` behind the latest time seen are dropped."""
    step = interval_micros(tick)
    columns = StructType([rows.schema[c] for c in [*order, *(c for c in rows.columns if c not in (*order, time_col))]])
    ticked = rows.withWatermark(time_col, delay).withColumn("tick", (F.floor(micros(time_col) / step) * step).cast("long"))
    return ticked.groupBy("tick").transformWithState(
        LatestRows(columns, len(order), keep, step), StructType([StructField("tick", LongType()), *columns]), "Update", "eventTime")


def _start(latest: DataFrame, out_path: str, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    use_rocksdb_state(latest.sparkSession)

    def write(batch: DataFrame, number: int) -> None:
        # A batch that runs again replaces what it wrote.
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={number}")

    w = latest.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)).start()


def start_recent_samples(requests: DataFrame, out_path: str, checkpoint: str, available_now: bool = False, keep: int = RECENT_SAMPLES_KEEP,
                         tick: str = DASHBOARD_TICK, delay: str = "1 hour", interval: str = TRIGGER_INTERVAL) -> StreamingQuery:
    """Keep the last ``keep`` record samples of every tick in ``out_path``, one sample for each accepted request."""
    checked = gateway.check_requests(requests.select("request_id", "received_at", "content_type", "body"))
    samples = checked.where(F.col("accepted") & (F.col("elements") > 0)).select(
        "received_at", micros("received_at").alias("received_us"), "request_id", as_json(gateway.last_element()).alias("sample"))
    return _start(latest_per_tick(samples, "received_at", ["received_us", "request_id"], keep, tick, delay),
                  out_path, checkpoint, available_now, interval)


def start_latest_gauges(metric_messages: DataFrame, out_path: str, checkpoint: str, available_now: bool = False,
                        tick: str = DASHBOARD_TICK, delay: str = "1 hour", interval: str = TRIGGER_INTERVAL) -> StreamingQuery:
    """Keep the gauges of the newest metric message of every tick in ``out_path``."""
    gauges = parse_metric_messages(metric_messages).select(
        "timestamp", micros("timestamp").alias("sent_us"), "offset", "throughput", "min_latency", "avg_latency", "max_latency")
    return _start(latest_per_tick(gauges, "timestamp", ["sent_us", "offset"], 1, tick, delay),
                  out_path, checkpoint, available_now, interval)


def _newest(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest version of every tick."""
    written = spark.read.parquet(out_path)
    last = F.max("batch_id").over(Window.partitionBy("tick"))
    return written.withColumn("_last", last).where("batch_id = _last").withColumn("tick_start", F.timestamp_micros("tick"))


def read_recent_samples(spark: SparkSession, out_path: str) -> DataFrame:
    """``(tick_start, received_at, request_id, sample)`` as the stream has left them."""
    return _newest(spark, out_path).select("tick_start", F.timestamp_micros("received_us").alias("received_at"), "request_id", "sample")


def read_latest_gauges(spark: SparkSession, out_path: str) -> DataFrame:
    """``(tick_start, offset, throughput, min_latency, avg_latency, max_latency)`` as the stream has left them."""
    return _newest(spark, out_path).select("tick_start", "offset", "throughput", "min_latency", "avg_latency", "max_latency")


def current_gauges(spark: SparkSession, out_path: str) -> Row | None:
    """What the dashboard shows now: the gauges of the last tick that had any, or None before the first."""
    try:
        return read_latest_gauges(spark, out_path).orderBy(F.desc("tick_start")).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
