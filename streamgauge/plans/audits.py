"""Audits of the path's own logs: what the consumer wrote and how long it took, when shard files were
sent, which records never arrived, and how users' records changed or got lost on the way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamgauge.config import TRIGGER_INTERVAL, cut_lineage, interval_seconds, shared_work_dir
from streamgauge.functions.json import member_text
from streamgauge.functions.time import micros, seconds_between, utc_hour
from streamgauge.operators import shards
from streamgauge.operators.decode import with_json_value
from streamgauge.plans.gateway import explode_requests
from streamgauge.plans.tables import read_table
from streamgauge.sources.files import write_table


def _newest_store_write() -> Column:
    """``rows_written`` of the finished store write with the greatest attempt of a batch."""
    finished_store = (F.col("sink") == "store") & F.col("finished_at").isNotNull()
    return F.max_by("rows_written", F.when(finished_store, F.col("attempt")))


def consumer_batch_timing(spark: SparkSession, tables_dir: str, interval: str = TRIGGER_INTERVAL) -> DataFrame:
    """Per consumer batch, the wall time of its writes next to the trigger interval: a batch that overran
    shows a real throughput below the nominal one."""
    seconds = interval_seconds(interval)
    took = (micros("finished_at") - micros("started_at")) / 1_000_000.0
    batches = read_table(spark, tables_dir, "consumer_writes").groupBy("batch_id").agg(
        F.max("attempt").alias("attempts"), _newest_store_write().alias("records"),
        F.sum(F.when(F.col("sink") == "store", took)).alias("store_seconds"),
        F.sum(F.when(F.col("sink") == "metrics", took)).alias("metric_seconds"))
    writes = F.when(F.coalesce("store_seconds", "metric_seconds").isNotNull(),
                    F.coalesce("store_seconds", F.lit(0.0)) + F.coalesce("metric_seconds", F.lit(0.0)))
    return (batches.withColumn("write_seconds", writes).withColumn("overran", F.col("write_seconds") > seconds)
            .withColumn("nominal_throughput", F.col("records") / F.lit(seconds))
            .withColumn("real_throughput", F.when(F.col("write_seconds").isNotNull(), F.col("records") / F.greatest(F.lit(seconds), "write_seconds"))))


def consumer_commit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer batches not written exactly once to both sinks, with the documents stored in excess."""
    finished = F.col("finished_at").isNotNull()
    stored = finished & (F.col("sink") == "store")
    batches = read_table(spark, tables_dir, "consumer_writes").groupBy("batch_id").agg(
        F.max("attempt").alias("attempts"), F.count_if(stored).alias("store_writes"),
        F.count_if(finished & (F.col("sink") == "metrics")).alias("metric_writes"),
        F.coalesce(F.sum(F.when(stored, F.col("rows_written"))), F.lit(0)).alias("documents"), _newest_store_write().alias("kept"))
    return (batches.where("store_writes != 1 or metric_writes != 1")
            .select("batch_id", "attempts", "store_writes", "metric_writes", (F.col("documents") - F.coalesce("kept", F.lit(0))).alias("surplus_documents")))


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dispatch log; rows that repeat a post are copies."""
    return read_table(spark, tables_dir, "dispatch_posts").dropDuplicates(["post_id"])


def shard_dispatch_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed shard file, the time from its run's marker to its first and last request. Posts are
    reduced to one row per file before they meet the listing."""
    listing = read_table(spark, tables_dir, "shard_files")
    folder = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    committed = listing.where(F.col("path").endswith("/_SUCCESS")).select(folder.alias("folder"), F.col("modified_at").alias("committed_at"))
    files = shards.classify_files(listing.select("path", "length")).where("committed").select("path", folder.alias("folder"))
    sent = _posts(spark, tables_dir).groupBy("path").agg(
        F.count("*").alias("requests"), F.min("posted_at").alias("first_request_at"), F.max("posted_at").alias("last_request_at"))
    return (files.join(committed, "folder").join(sent, "path", "left")
            .select("path", "committed_at", F.coalesce("requests", F.lit(0)).alias("requests"), "first_request_at", "last_request_at",
                    seconds_between("first_request_at", "committed_at").alias("first_lag_seconds"),
                    seconds_between("last_request_at", "committed_at").alias("last_lag_seconds")))


def recover_undelivered_records(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Records of finished runs that no request delivered, written as shard files of a new run folder
    (``run_dir``; its marker comes last) to be sent again.

    Posts and lines meet by file and block of positions, so a large file is spread over tasks."""
    block = 1_000
    lines = shards.committed_lines(read_table(spark, tables_dir, "shard_files").select("path", "length"),
                                   read_table(spark, tables_dir, "shard_lines").select("path", "pos", "line"))
    records = shards.kept_objects(lines).select("path", "pos", "line").withColumn("block", F.floor(F.col("pos") / block))
    posts = _posts(spark, tables_dir).where("first_pos <= last_pos").select(
        "path", "first_pos", "last_pos", (F.coalesce("status", F.lit(0)) == 200).alias("delivered"),
        F.explode(F.sequence(F.floor(F.col("first_pos") / block), F.floor(F.col("last_pos") / block))).alias("block"))
    carried = (records.select("path", "pos", "block").join(posts, ["path", "block"]).where("pos between first_pos and last_pos")
               .groupBy("path", "pos").agg(F.max("delivered").alias("delivered")))
    lost = (records.join(carried, ["path", "pos"], "left").where("delivered is null or not delivered")
            .select("path", "pos", "line", F.when(F.col("delivered").isNull(), "never_sent").otherwise("failed").alias("reason")))
    lost = write_table(lost, None, "undelivered_records")
    # Spark's text writer adds the _SUCCESS marker after all files are in place.
    lost.select("line").write.text(run_dir or shared_work_dir(spark, "recovered_run"))
    return lost


def user_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per version of a user's record, with the period in which it held.

    A user may have very many documents, so they are compared and numbered within each hour; what an hour needs
    to know of the others (their last record, their number of rows and versions, the next version's start)
    comes from one row per user and hour."""
    values = ["name", "age", "password", "city"]
    stored = read_table(spark, tables_dir, "stored_users").where("email is not null").select(
        "email", utc_hour("created_at").alias("hour"), F.struct(*values).alias("record"), "created_at",
        F.struct("created_at", F.coalesce(micros("sent_at"), F.lit(-(2 ** 63))).alias("sent"), "_id").alias("order"))
    by_hour = Window.partitionBy("email").orderBy("hour")
    earlier = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    hours = (stored.groupBy("email", "hour").agg(F.count("*").alias("n"), F.max_by("record", "order").alias("last"))
             .select("email", "hour", F.lag("last").over(by_hour).alias("last_before"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
                     F.sum("n").over(Window.partitionBy("email")).alias("rows")))
    in_hour = Window.partitionBy("email", "hour").orderBy("order")
    changes = (stored.withColumn("place", F.row_number().over(in_hour)).withColumn("before", F.lag("record").over(in_hour))
               .where("place = 1 or not (record <=> before)").join(hours, ["email", "hour"])
               .where("place > 1 or not (record <=> last_before)"))
    starts = cut_lineage(changes.select("email", "hour", (F.col("place") + F.col("rows_before")).alias("place"), "rows", "record", "created_at"))
    start = F.struct("place", "created_at")
    hours = (starts.groupBy("email", "hour").agg(F.count("*").alias("n"), F.min(start).alias("first"))
             .select("email", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("versions_before"), F.lead("first").over(by_hour).alias("first_after")))
    in_hour = Window.partitionBy("email", "hour").orderBy("place")
    numbered = (starts.withColumn("version", F.row_number().over(in_hour)).withColumn("next", F.lead(start).over(in_hour))
                .join(hours, ["email", "hour"]).withColumn("next", F.coalesce("next", "first_after")))
    return numbered.select(
        "email", (F.col("version") + F.col("versions_before")).cast("long").alias("version"), "record.*", F.col("created_at").alias("valid_from"),
        F.col("next.created_at").alias("valid_to"), (F.coalesce("next.place", F.col("rows") + 1) - F.col("place")).cast("long").alias("documents"))


def user_delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose records differ in number between gateway, topic and store. Each source is counted per
    email first; only these counts are brought together."""
    elements = explode_requests(spark, tables_dir)
    messages = read_table(spark, tables_dir, "user_messages").select("value")
    sources = {"accepted": with_json_value(elements.select(F.col("element").cast("binary").alias("value"))).select(member_text(F.col("_obj"), "email").alias("email")),
               "messages": with_json_value(messages).select(member_text(F.col("_obj"), "email").alias("email")),
               "documents": read_table(spark, tables_dir, "stored_users").select("email")}
    counts = None
    for name, emails in sources.items():
        own = emails.where("email is not null").groupBy("email").agg(F.count("*").alias("n")).select(
            "email", *[F.col("n").alias(s) if s == name else F.lit(0).cast("long").alias(s) for s in sources])
        counts = own if counts is None else counts.unionByName(own)
    totals = counts.groupBy("email").agg(*[F.sum(s).alias(s) for s in sources])
    return totals.where("accepted != messages or messages != documents")


# DuckDB statements of the jobs above over the same tables.
BATCH_TIMING_SQL = """
WITH w AS (SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS took FROM consumer_writes),
b AS (SELECT batch_id, max(attempt) AS attempts,
             arg_max(rows_written, attempt) FILTER (WHERE sink = 'store' AND finished_at IS NOT NULL) AS records,
             sum(took) FILTER (WHERE sink = 'store') AS store_seconds, sum(took) FILTER (WHERE sink = 'metrics') AS metric_seconds
      FROM w GROUP BY batch_id),
t AS (SELECT *, CASE WHEN store_seconds IS NOT NULL OR metric_seconds IS NOT NULL
                     THEN coalesce(store_seconds, 0) + coalesce(metric_seconds, 0) END AS write_seconds FROM b)
SELECT *, write_seconds > 2 AS overran, records / 2.0 AS nominal_throughput,
       CASE WHEN write_seconds IS NOT NULL THEN records / greatest(2.0, write_seconds) END AS real_throughput FROM t
"""
COMMIT_AUDIT_SQL = """
WITH s AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY attempt DESC) AS n FROM consumer_writes
           WHERE sink = 'store' AND finished_at IS NOT NULL),
b AS (SELECT batch_id, max(attempt) AS attempts, count(*) FILTER (WHERE sink = 'store' AND finished_at IS NOT NULL) AS store_writes,
             count(*) FILTER (WHERE sink = 'metrics' AND finished_at IS NOT NULL) AS metric_writes FROM consumer_writes GROUP BY batch_id)
SELECT b.*, CAST(coalesce((SELECT sum(rows_written) FROM s WHERE s.batch_id = b.batch_id AND n > 1), 0) AS BIGINT) AS surplus_documents
FROM b WHERE store_writes <> 1 OR metric_writes <> 1
"""
_POSTS_CTE = """
WITH f AS (SELECT *, regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir, regexp_extract(path, '([^/]*)$', 1) AS name FROM shard_files),
data AS (SELECT f.path, m.modified_at AS committed_at FROM f JOIN f m ON m.dir = f.dir AND m.name = '_SUCCESS'
         WHERE f.name LIKE 'part-%' AND f.name NOT LIKE '%.crc'),
posts AS (SELECT DISTINCT * FROM dispatch_posts)
"""
DISPATCH_LAG_SQL = _POSTS_CTE + """
SELECT path, committed_at, count(post_id) AS requests, min(posted_at) AS first_request_at, max(posted_at) AS last_request_at,
       (epoch_us(min(posted_at)) - epoch_us(committed_at)) / 1e6 AS first_lag_seconds,
       (epoch_us(max(posted_at)) - epoch_us(committed_at)) / 1e6 AS last_lag_seconds
FROM data LEFT JOIN posts USING (path) GROUP BY path, committed_at
"""
UNDELIVERED_SQL = _POSTS_CTE + """
SELECT l.path, l.pos, l.line, CASE WHEN count(p.post_id) > 0 THEN 'failed' ELSE 'never_sent' END AS reason
FROM (SELECT DISTINCT * FROM shard_lines) l JOIN data USING (path)
LEFT JOIN posts p ON p.path = l.path AND l.pos BETWEEN p.first_pos AND p.last_pos
WHERE CASE WHEN json_valid(l.line) THEN json_type(l.line::JSON) = 'OBJECT' ELSE false END
GROUP BY l.path, l.pos, l.line HAVING NOT coalesce(bool_or(p.status = 200), false)
"""
CHANGE_HISTORY_SQL = """
WITH r AS (SELECT *, row_number() OVER w AS place, lag((name, age, password, city)) OVER w IS NOT DISTINCT FROM (name, age, password, city)
                     AND row_number() OVER w > 1 AS same
           FROM stored_users WHERE email IS NOT NULL WINDOW w AS (PARTITION BY email ORDER BY created_at, sent_at NULLS FIRST, _id)),
v AS (SELECT *, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY email ORDER BY place) AS version FROM r),
g AS (SELECT email, CAST(version AS BIGINT) AS version, arg_min((name, age, password, city), place) AS x, min(created_at) AS valid_from,
             count(*) AS documents FROM v GROUP BY email, version)
SELECT email, version, x[1] AS name, x[2] AS age, x[3] AS password, x[4] AS city, valid_from,
       lead(valid_from) OVER (PARTITION BY email ORDER BY version) AS valid_to, documents FROM g
"""
