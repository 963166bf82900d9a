"""Jobs over the ``metrics`` topic: parsing, de-duplicating retried batches, the dashboard's
gauges and stored-side totals, roll-ups and batch analytics."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamgauge.config import DASHBOARD_TICK, cut_lineage, interval_micros
from streamgauge.functions.json import member_double, member_long
from streamgauge.functions.text import thousands, three_decimals, whole_half_up
from streamgauge.functions.time import floor_time, utc_hour, utc_minute
from streamgauge.operators import metrics
from streamgauge.operators.ordered import running_sum
from streamgauge.operators.stats import exact_median, robust_z
from streamgauge.plans.tables import read_table

TOPIC = "metric_messages"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TOPIC).select("partition", "offset", "timestamp", "value")


def read_metric_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metric message parsed into typed batch metric fields."""
    return metrics.parse_metric_messages(_messages(spark, tables_dir))


def dedupe_metric_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One metric per retried batch (earliest copy of identical bytes), parsed."""
    return metrics.dedupe_metric_messages(_messages(spark, tables_dir))


def format_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each metric message's figures as dashboard text."""
    m = metrics.with_metric_value(_messages(spark, tables_dir))
    o = F.col("_obj")
    return m.select(
        "partition", "offset",
        thousands(member_long(o, "count")).alias("count_text"),
        whole_half_up(member_double(o, "throughput")).alias("throughput_text"),
        three_decimals(member_double(o, "min_latency")).alias("min_text"),
        three_decimals(member_double(o, "avg_latency")).alias("avg_text"),
        three_decimals(member_double(o, "max_latency")).alias("max_text"),
    )


def latest_gauges(spark: SparkSession, tables_dir: str, tick: str = DASHBOARD_TICK) -> DataFrame:
    """Per tick with metrics, the gauges of its newest message (greatest timestamp, then offset).
    ``max_by`` is a partial aggregate, so each tick is reduced map-side."""
    p = read_metric_messages(spark, tables_dir)
    g = p.groupBy(floor_time("timestamp", interval_micros(tick)).alias("tick_start")).agg(
        F.max_by(F.struct("offset", "throughput", "min_latency", "avg_latency", "max_latency"),
                 F.struct("timestamp", "offset")).alias("_g"))
    return g.select("tick_start", "_g.*")


def stored_per_tick(spark: SparkSession, tables_dir: str, tick: str = DASHBOARD_TICK,
                    since: datetime | None = None) -> DataFrame:
    """Records reported stored per tick: count of each message (0 without an integer count),
    retried batches added each time; messages from ``since`` on when given."""
    m = _messages(spark, tables_dir)
    if since is not None:
        m = m.where(F.col("timestamp") >= F.lit(since).cast("timestamp"))
    p = metrics.parse_metric_messages(m)
    return p.groupBy(floor_time("timestamp", interval_micros(tick)).alias("tick_start")).agg(
        F.sum(F.coalesce("count", F.lit(0))).cast("bigint").alias("stored"))


def total_stored_series(spark: SparkSession, tables_dir: str, since: datetime | None = None) -> DataFrame:
    """Running total of records reported stored, one value per tick with metric messages (from
    ``since`` when given)."""
    per_tick = stored_per_tick(spark, tables_dir, since=since)
    out = running_sum(per_tick, ["tick_start"], utc_hour("tick_start"), ["stored"], ["total_stored"])
    return out.select("tick_start", "stored", F.col("total_stored").cast("bigint").alias("total_stored"))


def throughput_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches, records, mean and peak throughput by minute, by hour and overall, in one
    ROLLUP aggregate over the metric messages with an integer count."""
    p = read_metric_messages(spark, tables_dir).where(F.col("count").isNotNull())
    r = (p.withColumn("hour", utc_hour("timestamp")).withColumn("minute", utc_minute("timestamp"))
         .rollup("hour", "minute")
         .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("batches"),
              F.sum("count").cast("bigint").alias("records"),
              F.avg("throughput").alias("mean_throughput"), F.max("throughput").alias("peak_throughput")))
    level = F.when(F.col("_gid") == 0, "minute").when(F.col("_gid") == 1, "hour").otherwise("all")
    period = F.when(F.col("_gid") == 0, F.col("minute")).when(F.col("_gid") == 1, F.col("hour"))
    return r.select(level.alias("level"), period.alias("period_start"), "batches",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    "mean_throughput", "peak_throughput")


def slow_batches_topk(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k batches with the highest reported maximum latency (a bounded top-k)."""
    p = read_metric_messages(spark, tables_dir).where(F.col("max_latency").isNotNull())
    order = [F.desc("max_latency"), F.asc("timestamp"), F.asc("offset")]
    top = p.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "offset", "timestamp", "count", "max_latency", "avg_latency")


def _distinct_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed metrics with one message per distinct value (the earliest copy)."""
    return metrics.dedupe_metric_messages(_messages(spark, tables_dir))


def batch_latency_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line avg_latency = intercept + slope * count over distinct batches.
    One global aggregate of moments; R^2 of a fitted line with intercept is corr^2."""
    m = metrics.with_metric_value(
        read_table(spark, tables_dir, TOPIC).select("value").where(F.col("value").isNotNull()).dropDuplicates(["value"]))
    d = m.select(member_double(F.col("_obj"), "count").alias("x"),
                 member_double(F.col("_obj"), "avg_latency").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = d.agg(F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
                F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
                F.corr("x", "y").alias("r"))
    fit = (F.col("n") >= 2) & (F.col("vx") > 0)
    return agg.select(
        "n",
        F.when(fit, F.col("slope")).alias("slope"),
        F.when(fit, F.col("intercept")).alias("intercept"),
        F.when(fit & (F.col("vy") > 0), F.col("r") * F.col("r")).alias("r2"),
    )


def latency_outlier_batches(spark: SparkSession, tables_dir: str, cutoff: float = 3.5) -> DataFrame:
    """Batches whose average latency has a modified z-score beyond ``cutoff`` (median/MAD).
    The candidates are checkpointed once; the two exact medians each read them a few times."""
    c = _distinct_metrics(spark, tables_dir).where(F.col("avg_latency").isNotNull())
    c = cut_lineage(c.select("offset", "timestamp", "count", "avg_latency"))
    med = exact_median(c, "avg_latency")
    if med is None:
        return c.select("offset", "timestamp", "count", "avg_latency", F.lit(None).cast("double").alias("score")).limit(0)
    mad = exact_median(c.select(F.abs(F.col("avg_latency") - F.lit(med)).alias("d")), "d")
    if not mad:
        return c.select("offset", "timestamp", "count", "avg_latency", F.lit(None).cast("double").alias("score")).limit(0)
    scored = c.withColumn("score", robust_z(F.col("avg_latency"), med, mad))
    return scored.where(F.abs("score") > cutoff)


def batch_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 7) -> DataFrame:
    """Group batches into ``k`` profiles by size, latency and throughput with k-means on
    standardised log features, then name each profile by its centre: the largest batches are
    'backlog_drain', of the others those with the highest maximum latency 'late_data', the rest
    'normal'."""
    d = _distinct_metrics(spark, tables_dir).where(
        F.col("count").isNotNull() & F.col("avg_latency").isNotNull() & F.col("max_latency").isNotNull())
    feats = d.select(
        "offset", "timestamp", "count", "avg_latency", "max_latency", "throughput",
        F.log1p(F.col("count").cast("double")).alias("f_count"),
        F.log1p(F.greatest(F.col("avg_latency"), F.lit(0.0))).alias("f_avg"),
        F.log1p(F.greatest(F.col("max_latency"), F.lit(0.0))).alias("f_max"),
    )
    vec = VectorAssembler(inputCols=["f_count", "f_avg", "f_max"], outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    assigned = model.transform(scaled)
    centres = assigned.groupBy("cluster").agg(F.avg("f_count").alias("c_count"), F.avg("f_max").alias("c_max"))
    w_count = Window.orderBy(F.desc("c_count"))
    w_max = Window.orderBy(F.col("r_count") == 1, F.desc("c_max"))
    named = (centres.withColumn("r_count", F.row_number().over(w_count))
             .withColumn("r_max", F.row_number().over(w_max))
             .select("cluster", F.when(F.col("r_count") == 1, "backlog_drain")
                     .when(F.col("r_max") == 1, "late_data").otherwise("normal").alias("profile")))
    return (assigned.join(named, "cluster")
            .select("offset", "timestamp", "count", "avg_latency", "max_latency", "throughput",
                    F.col("cluster").cast("int").alias("cluster"), "profile"))


# DuckDB statements of the metric jobs above, over the ``metric_messages`` table. ``parsed``
# reads each value as a JSON object: count from an integer, the figures from any number.
_PARSED_CTE = """
WITH m AS (SELECT "partition", "offset", "timestamp", value, decode(value) AS t FROM metric_messages),
o AS (SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j FROM m),
parsed AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN json_type(j, '$.count') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.count') AS BIGINT) END AS "count",
         CASE WHEN json_type(j, '$.min_latency') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(j, '$.min_latency') AS DOUBLE) END AS min_latency,
         CASE WHEN json_type(j, '$.max_latency') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(j, '$.max_latency') AS DOUBLE) END AS max_latency,
         CASE WHEN json_type(j, '$.avg_latency') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(j, '$.avg_latency') AS DOUBLE) END AS avg_latency,
         CASE WHEN json_type(j, '$.throughput') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(j, '$.throughput') AS DOUBLE) END AS throughput
  FROM o)
"""
READ_METRICS_SQL = _PARSED_CTE + """
SELECT "partition", "offset", "timestamp", "count", min_latency, max_latency, avg_latency, throughput FROM parsed
"""
DEDUPE_METRICS_SQL = _PARSED_CTE + """
SELECT "offset", "timestamp", "count", min_latency, max_latency, avg_latency, throughput FROM parsed
WHERE value IS NOT NULL QUALIFY row_number() OVER (PARTITION BY value ORDER BY "timestamp", "offset") = 1
"""
SLOW_BATCHES_SQL = _PARSED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY max_latency DESC, "timestamp", "offset") AS INT) AS rank,
       "offset", "timestamp", "count", max_latency, avg_latency
FROM parsed WHERE max_latency IS NOT NULL ORDER BY max_latency DESC, "timestamp", "offset" LIMIT 10
"""
LATEST_GAUGES_SQL = _PARSED_CTE + """
SELECT make_timestamp((epoch_us("timestamp") // 250000) * 250000) AS tick_start, "offset",
       throughput, min_latency, avg_latency, max_latency
FROM parsed QUALIFY row_number() OVER (PARTITION BY epoch_us("timestamp") // 250000
                                       ORDER BY "timestamp" DESC, "offset" DESC) = 1
"""
TOTAL_STORED_SQL = _PARSED_CTE + """
SELECT tick_start, stored, CAST(sum(stored) OVER (ORDER BY tick_start) AS BIGINT) AS total_stored
FROM (SELECT make_timestamp((epoch_us("timestamp") // 250000) * 250000) AS tick_start,
             CAST(sum(coalesce("count", 0)) AS BIGINT) AS stored
      FROM parsed GROUP BY 1)
"""
THROUGHPUT_ROLLUP_SQL = _PARSED_CTE + """
SELECT CASE grouping(hour, minute) WHEN 0 THEN 'minute' WHEN 1 THEN 'hour' ELSE 'all' END AS level,
       CASE grouping(hour, minute) WHEN 0 THEN minute WHEN 1 THEN hour END AS period_start,
       count(*) AS batches, CAST(coalesce(sum("count"), 0) AS BIGINT) AS records,
       avg(throughput) AS mean_throughput, max(throughput) AS peak_throughput
FROM (SELECT *, make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS hour,
             make_timestamp((epoch_us("timestamp") // 60000000) * 60000000) AS minute
      FROM parsed WHERE "count" IS NOT NULL)
GROUP BY ROLLUP (hour, minute)
"""
REGRESSION_SQL = _PARSED_CTE + """,
d AS (SELECT x, y FROM (
        SELECT CASE WHEN json_type(j, '$.count') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.count') AS DOUBLE) END AS x,
               avg_latency AS y
        FROM (SELECT * FROM parsed p JOIN (SELECT "offset" AS o2, j FROM o) q ON p."offset" = q.o2
              WHERE p.value IS NOT NULL QUALIFY row_number() OVER (PARTITION BY p.value ORDER BY p."timestamp", p."offset") = 1))
      WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) * corr(x, y) END AS r2
FROM d
"""
OUTLIERS_SQL = _PARSED_CTE + """,
c AS (SELECT "offset", "timestamp", "count", avg_latency FROM parsed WHERE value IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY value ORDER BY "timestamp", "offset") = 1),
cand AS (SELECT * FROM c WHERE avg_latency IS NOT NULL),
center AS (SELECT median(avg_latency) AS med FROM cand),
spread AS (SELECT median(abs(avg_latency - (SELECT med FROM center))) AS mad FROM cand)
SELECT "offset", "timestamp", "count", avg_latency,
       0.6745 * (avg_latency - (SELECT med FROM center)) / (SELECT mad FROM spread) AS score
FROM cand
WHERE (SELECT mad FROM spread) > 0
  AND abs(0.6745 * (avg_latency - (SELECT med FROM center)) / (SELECT mad FROM spread)) > 3.5
"""
