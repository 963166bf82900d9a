"""Batch metrics: computing them from a batch of decoded records, and reading them back from the
``metrics`` topic.

A metric describes one non-empty consumer micro-batch: ``count`` of every row (undecodable rows
included), min/max/avg latency over rows with a send time, and ``throughput`` = count divided by
the configured trigger interval. In batch replay the same aggregate runs per ``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamgauge.config import cut_lineage, interval_micros, interval_seconds
from streamgauge.functions.json import json_kind, member_double, member_long, utf8_text
from streamgauge.functions.time import floor_time, micros, seconds_between
from streamgauge.operators.ordered import interval_bucket_join, sorted_positions
from streamgauge.operators.settle import settle, with_strict_json


def latency_us(created_at: Column | str, sent_at: Column | str) -> Column:
    """created_at - sent_at in whole microseconds; null when sent_at is null, negative kept."""
    return micros(created_at) - micros(sent_at)


def batch_metric_aggs(latency_us_col: Column, interval: str = "2 seconds") -> list[Column]:
    """Aggregates of one batch: count, min/max/avg latency (seconds) and nominal throughput.

    The mean is taken from an integer sum of microseconds, so it does not depend on row order."""
    secs = interval_seconds(interval)
    return [
        F.count(F.lit(1)).alias("count"),
        (F.min(latency_us_col) / F.lit(1e6)).alias("min_latency"),
        (F.max(latency_us_col) / F.lit(1e6)).alias("max_latency"),
        (F.sum(latency_us_col).cast("double") / F.count(latency_us_col) / F.lit(1e6)).alias("avg_latency"),
        (F.count(F.lit(1)) / F.lit(secs)).alias("throughput"),
    ]


def with_metric_value(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_obj``: the metric value as a variant when it is one strict JSON object."""
    parsed = with_strict_json(df.withColumn("_text", utf8_text(value)), "_text")
    return settle(parsed.withColumn(
        "_obj", F.when(json_kind(F.col("_text"), F.col("_parsed")) == "object", F.col("_parsed"))))


def metric_columns(obj: Column) -> list[Column]:
    """count (long, from a JSON integer) and the four figures as doubles (any JSON number)."""
    return [
        member_long(obj, "count").alias("count"),
        member_double(obj, "min_latency").alias("min_latency"),
        member_double(obj, "max_latency").alias("max_latency"),
        member_double(obj, "avg_latency").alias("avg_latency"),
        member_double(obj, "throughput").alias("throughput"),
    ]


def parse_metric_messages(messages: DataFrame) -> DataFrame:
    """partition, offset, timestamp and the five typed metric fields of each metric message."""
    m = with_metric_value(messages.select("partition", "offset", "timestamp", "value"))
    return settle(m.select("partition", "offset", "timestamp", *metric_columns(F.col("_obj"))))


def dedupe_metric_messages(messages: DataFrame) -> DataFrame:
    """Keep the earliest message (by timestamp, then offset) among identical value bytes, then
    parse it. Null values are dropped. The earliest copy is found with a partial aggregate,
    so a retried batch repeated many times never gathers in one task."""
    firsts = (messages.where(F.col("value").isNotNull())
              .groupBy("value")
              .agg(F.min(F.struct("timestamp", "offset", "partition")).alias("_first"))
              .select("value", "_first.*"))
    m = with_metric_value(firsts)
    return m.select("offset", "timestamp", *metric_columns(F.col("_obj")))


def capped_batches(messages: DataFrame, cap: int, interval_us: int, origin_us: int) -> DataFrame:
    """Batches of a consumer that fires every ``interval_us`` from ``origin_us`` and takes at most
    ``cap`` of the oldest available messages (partition, offset, timestamp, sent_at) per trigger.

    Trigger b fires at origin + interval * (b + 1); a message is available once its timestamp is
    before that time. The backlog follows W_b = max(0, W_(b-1) + a_b - cap), whose closed form is
    W_b = Y_b - min(0, min_(j<=b) Y_j) with Y_b = sum_(j<=b) (a_j - cap). Y only falls between
    two triggers with arrivals, so its running minimum is known from two values per arrival
    trigger: Y there and Y just before it. The closed form is therefore evaluated on one row per
    trigger with arrivals, and the triggers that only drain the backlog are generated from it
    (ceil(backlog / cap) of them at most). The tables stay as small as the non-empty triggers
    plus messages / cap, however long the time span. Messages are then matched to batches by
    their position in the queue (from a range-partitioned sort, balanced even under bursts),
    with an equi-join on position buckets rather than a sequential simulation.

    Returns batch_id, batch_end, count, backlog and min/max/avg latency (batch_end - sent_at)."""
    spark = messages.sparkSession
    msgs = messages.withColumn(
        "avail_b", F.greatest(F.lit(0), F.floor((micros("timestamp") - origin_us) / interval_us)).cast("bigint"))
    arrivals = msgs.groupBy(F.col("avail_b").alias("b")).agg(F.count(F.lit(1)).alias("a"))
    order = Window.orderBy("b")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    q = (arrivals
         .withColumn("S", F.sum("a").over(upto))
         .withColumn("S_prev", F.coalesce(F.sum("a").over(before), F.lit(0)))
         .withColumn("next_b", F.lead("b").over(order))
         # Y just before this trigger, and at it
         .withColumn("P", F.col("S_prev") - F.col("b") * F.lit(cap))
         .withColumn("Y", F.col("S") - (F.col("b") + 1) * F.lit(cap))
         .withColumn("M_prev", F.least(F.lit(0), F.coalesce(F.min(F.least("P", "Y")).over(before), F.lit(0)), F.col("P")))
         .withColumn("M", F.least(F.col("M_prev"), F.col("Y")))
         .withColumn("W_before", F.col("P") - F.col("M_prev"))
         .withColumn("W", F.col("Y") - F.col("M"))
         .withColumn("taken", F.col("W_before") + F.col("a") - F.col("W")))
    at_arrivals = q.select("b", F.col("W").alias("backlog"), (F.col("S") - F.col("W")).alias("C"), "taken")
    drain_count = F.least(F.ceil(F.col("W") / F.lit(cap)),
                          F.coalesce(F.col("next_b") - F.col("b") - 1, F.ceil(F.col("W") / F.lit(cap))))
    # sequence(1, 0) would count down, so triggers with nothing to drain are dropped first
    drains = (q.where((F.col("W") > 0) & (drain_count >= 1))
              .select("b", "S", "W", F.explode(F.sequence(F.lit(1).cast("bigint"), drain_count.cast("bigint"))).alias("t"))
              .select((F.col("b") + F.col("t")).alias("b"),
                      F.greatest(F.lit(0), F.col("W") - F.col("t") * F.lit(cap)).alias("backlog"),
                      (F.col("S") - F.greatest(F.lit(0), F.col("W") - F.col("t") * F.lit(cap))).alias("C"),
                      F.least(F.lit(cap), F.col("W") - (F.col("t") - 1) * F.lit(cap)).alias("taken")))
    triggers = at_arrivals.unionByName(drains).where(F.col("taken") > 0)
    batches = cut_lineage(triggers.select("b", "backlog", (F.col("C") - F.col("taken")).alias("lo"),
                                          (F.col("C") + 1).alias("hi"), "taken"))
    ranked = sorted_positions(msgs.select("timestamp", "partition", "offset", "sent_at"),
                              ["timestamp", "partition", "offset"], out="rank")
    n_batches, total = batches.agg(F.count(F.lit(1)), F.sum("taken")).first()
    if not n_batches:
        return spark.createDataFrame([], "batch_id long, batch_end timestamp, count long, backlog long, "
                                         "min_latency double, max_latency double, avg_latency double")
    # Position buckets about as wide as an average batch: each position meets about two listed
    # batches, and the listed batches number about twice the batches.
    bucket = max(1, int(total) // int(n_batches))
    matched = interval_bucket_join(ranked.select("rank", "sent_at"), "rank", batches.drop("taken"), "lo", "hi", bucket)
    end_us = F.lit(origin_us) + (F.col("b") + 1) * F.lit(interval_us)
    lat_us = end_us - micros("sent_at")
    return (matched.groupBy("b", "backlog")
            .agg(F.count(F.lit(1)).alias("count"), F.min(lat_us).alias("mn"), F.max(lat_us).alias("mx"),
                 F.sum(lat_us).alias("sm"), F.count(lat_us).alias("nt"))
            .select(F.col("b").alias("batch_id"), F.timestamp_micros(end_us).alias("batch_end"),
                    "count", F.col("backlog").cast("bigint").alias("backlog"),
                    (F.col("mn") / F.lit(1e6)).alias("min_latency"), (F.col("mx") / F.lit(1e6)).alias("max_latency"),
                    (F.col("sm").cast("double") / F.col("nt") / F.lit(1e6)).alias("avg_latency")))


#: Size of a latency summary: ranks are off by about 0.1 %, and up to so many latencies are kept exactly.
SUMMARY_K = 4096


def latency_summaries(stored: DataFrame, k: int = SUMMARY_K) -> DataFrame:
    """One quantile sketch per consumer batch, the documents with one ``created_at``: ``created_at``,
    ``timed`` (documents with a latency) and ``latencies``. A sketch grows no further than ``k`` allows."""
    timed = stored.where("sent_at is not null and created_at is not null").select("created_at", seconds_between("created_at", "sent_at").alias("latency"))
    return timed.groupBy("created_at").agg(F.count("*").alias("timed"), F.kll_sketch_agg_double("latency", k).alias("latencies"))


def rolling_percentiles(summaries: DataFrame, window: str = "1 hour", step: str = "5 minutes",
                        quantiles: tuple[float, ...] = (0.5, 0.95, 0.99)) -> DataFrame:
    """Latency percentiles of the batches in each ``window`` that ends at a multiple of ``step``, from batch
    summaries alone: ``window_end``, ``timed`` and ``p50``, ``p95``, ... Summaries are merged by step first, so
    that overlapping windows merge a few of them each. ``window`` must be a multiple of ``step``."""
    step_us, steps = interval_micros(step), interval_micros(window) // interval_micros(step)
    if steps * step_us != interval_micros(window):
        raise ValueError(f"{window} is not a multiple of {step}")
    merged = [F.sum("timed").alias("timed"), F.kll_merge_agg_double("latencies").alias("latencies")]
    by_step = summaries.groupBy(floor_time("created_at", step_us).alias("step")).agg(*merged)
    ends = F.transform(F.sequence(F.lit(step_us), F.lit(steps * step_us), F.lit(step_us)), lambda us: F.timestamp_micros(micros("step") + us))
    windows = by_step.select(F.explode(ends).alias("window_end"), "timed", "latencies").groupBy("window_end").agg(*merged)
    return windows.select("window_end", "timed", *[F.kll_sketch_get_quantile_double("latencies", F.lit(q)).alias(f"p{q * 100:g}") for q in quantiles])
