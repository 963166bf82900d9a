"""Jobs over the stored user collection (the consumer's append-only document store)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.functions.time import WIRE_TIMESTAMP_PATTERN, micros, utc_hour
from streamgauge.operators.metrics import latency_summaries, rolling_percentiles
from streamgauge.plans.tables import read_table
from streamgauge.sources.files import write_json_values, write_table
from streamgauge.sources.snapshots import SnapshotWriter, read_snapshot
from streamgauge.config import shared_work_dir

TABLE = "stored_users"
USER_COLS = ("name", "age", "email", "password", "city", "sent_at")


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def _latency() -> F.Column:
    return (micros("created_at") - micros("sent_at")) / F.lit(1e6)


def city_counts_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored users per city, merging case and surrounding white space variants.

    Raw spellings are counted first (combined map-side), so the merge works on one row per
    distinct spelling."""
    raw = _store(spark, tables_dir).select("city").groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    keyed = raw.withColumn("city_key", F.lower(F.btrim("city", F.lit(" \t"))))
    return keyed.groupBy("city_key").agg(
        F.sum("n").cast("bigint").alias("documents"),
        F.count("city").alias("spellings"),
        F.min(F.when(F.col("city").isNotNull(), F.struct(F.negative("n").alias("neg_n"), "city"))).alias("_c"),
    ).select("city_key", "documents", "spellings", F.col("_c.city").alias("canonical"))


def user_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per email: documents and the first and last send and store times. The canary user is one
    very large group; its partial aggregates combine map-side."""
    s = _store(spark, tables_dir).select("email", "sent_at", "created_at").where(F.col("email").isNotNull())
    return s.groupBy("email").agg(
        F.count(F.lit(1)).alias("documents"), F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"), F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"))


def hourly_store_latency(spark: SparkSession, tables_dir: str, late_seconds: float = 60.0) -> DataFrame:
    """Hourly end-to-end latency of stored documents (send time to processing time)."""
    s = _store(spark, tables_dir).select("sent_at", "created_at").withColumn("lat", _latency())
    return s.groupBy(utc_hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("documents"), F.count("lat").alias("timed"),
        F.min("lat").alias("min_latency"),
        ((F.sum(micros("created_at") - micros("sent_at")).cast("double") / F.count("lat")) / F.lit(1e6)).alias("avg_latency"),
        F.max("lat").alias("max_latency"),
        F.count_if(F.col("lat") > late_seconds).alias("late"))


def rolling_hour_latency(spark: SparkSession, tables_dir: str, window: str = "1 hour", step: str = "5 minutes",
                         summaries_path: str | None = None) -> DataFrame:
    """Latency percentiles over the last hour, every five minutes. One small summary per consumer batch is
    written (to ``summaries_path`` or a new folder); the percentiles are read from these alone."""
    summaries = write_table(latency_summaries(_store(spark, tables_dir)), summaries_path, "latency_summaries")
    return rolling_percentiles(summaries, window, step)


def redacted_rows(store: DataFrame) -> DataFrame:
    """Documents without the password column, each with its end-to-end latency."""
    return store.select("_id", "name", "age", "email", "city", "sent_at", "created_at",
                        _latency().alias("latency_seconds"))


def redacted_user_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Export the store without passwords as its own table, and return the written export."""
    return write_table(redacted_rows(_store(spark, tables_dir)), path, "redacted_users")


def deduplicated_rows(store: DataFrame) -> DataFrame:
    """Documents stored twice by retried batches removed: per identical six user fields (null
    equals null) the earliest created_at, then smallest _id, is kept; all-null rows stay.

    A partial ``min`` per group picks the survivor, so the grouping needs no sort of a group
    and a hot group is combined map-side."""
    all_null = F.lit(True)
    for c in USER_COLS:
        all_null = all_null & F.col(c).isNull()
    nulls = store.where(all_null).select("_id", *USER_COLS, "created_at")
    rest = (store.where(~all_null).groupBy(*USER_COLS)
            .agg(F.min(F.struct("created_at", "_id")).alias("_k"))
            .select(F.col("_k._id").alias("_id"), *USER_COLS, F.col("_k.created_at").alias("created_at")))
    return nulls.unionByName(rest)


def dedupe_stored_users(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the cleaned collection as a new table (the input is left as it is) and return it."""
    cleaned = deduplicated_rows(_store(spark, tables_dir))
    return write_table(cleaned, path, "stored_users_deduped")


def latest_rows(store: DataFrame) -> DataFrame:
    """One current row per email: the newest record by (created_at, sent_at, _id) and versions."""
    s = store.where(F.col("email").isNotNull())
    return s.groupBy("email").agg(
        F.max_by(F.struct("_id", "name", "age", "password", "city", "sent_at", "created_at"),
                 F.struct("created_at", F.coalesce(micros("sent_at"), F.lit(-(2 ** 63))).alias("s"), "_id")).alias("_r"),
        F.count(F.lit(1)).alias("versions"),
    ).select("email", "_r._id", "_r.name", "_r.age", "_r.password", "_r.city", "_r.sent_at", "_r.created_at",
             "versions")


def merge_latest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge per-email latest rows into a keyed user table: new emails are inserted and a row is
    replaced only by a newer record. ``versions`` is taken from ``incoming`` where it has the email,
    since that counts the whole store; merging the same input twice changes nothing."""
    if current is None:
        return incoming
    key = F.struct("created_at", F.coalesce(micros("sent_at"), F.lit(-(2 ** 63))).alias("s"), "_id")
    cols = ["_id", "name", "age", "password", "city", "sent_at", "created_at"]
    both = (current.select("email", *cols, "versions", F.lit(None).cast("bigint").alias("versions_in"))
            .unionByName(incoming.select("email", *cols, F.lit(None).cast("bigint").alias("versions"), F.col("versions").alias("versions_in"))))
    return both.groupBy("email").agg(
        F.max_by(F.struct(*cols), key).alias("_r"), F.coalesce(F.max("versions_in"), F.max("versions")).alias("versions"),
    ).select("email", *[f"_r.{c}" for c in cols], "versions")


def latest_user_state(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Upsert the store into one current row per email and write the keyed table. With a ``path``, the table there
    is replaced by a new version; if that fails, readers still find the old one (see ``read_snapshot``)."""
    latest = latest_rows(_store(spark, tables_dir))
    if path is None:
        return write_table(latest, None, "user_state")
    return SnapshotWriter(path).write(merge_latest(read_snapshot(spark, path), latest))


def encoded_messages(store: DataFrame) -> DataFrame:
    """Each document as one compact JSON object (null columns left out), timestamps as
    'yyyy-MM-dd HH:mm:ss.SSSSSS' UTC text with six fraction digits."""
    value = F.to_json(F.struct("name", "age", "email", "password", "city", "sent_at", "created_at"),
                      {"timestampFormat": WIRE_TIMESTAMP_PATTERN, "ignoreNullFields": "true"})
    return store.select("_id", value.alias("value"))


def encode_store_as_messages(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Encode the store as keyless JSON messages, write them as a topic folder, return them."""
    enc = encoded_messages(_store(spark, tables_dir))
    written = write_table(enc, None, "store_messages_staged")
    write_json_values(written, path or shared_work_dir(spark, "store_messages"))
    return written


# DuckDB statements of some of the jobs above, over the ``stored_users`` table.
USER_ACTIVITY_SPAN_SQL = """
SELECT email, count(*) AS documents, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM stored_users WHERE email IS NOT NULL GROUP BY email
"""
HOURLY_STORE_LATENCY_SQL = """
SELECT make_timestamp((epoch_us(created_at) // 3600000000) * 3600000000) AS hour, count(*) AS documents,
       count(lat) AS timed, min(lat) / 1e6 AS min_latency, CAST(sum(lat) AS DOUBLE) / count(lat) / 1e6 AS avg_latency,
       max(lat) / 1e6 AS max_latency, count(*) FILTER (WHERE lat > 60000000) AS late
FROM (SELECT created_at, epoch_us(created_at) - epoch_us(sent_at) AS lat FROM stored_users) GROUP BY 1
"""
REDACTED_EXPORT_SQL = """
SELECT _id, name, age, email, city, sent_at, created_at, (epoch_us(created_at) - epoch_us(sent_at)) / 1e6 AS latency_seconds
FROM stored_users
"""
DEDUPED_USERS_SQL = """
SELECT _id, name, age, email, password, city, sent_at, created_at FROM stored_users
WHERE name IS NULL AND age IS NULL AND email IS NULL AND password IS NULL AND city IS NULL AND sent_at IS NULL
UNION ALL
SELECT _id, name, age, email, password, city, sent_at, created_at FROM stored_users
WHERE NOT (name IS NULL AND age IS NULL AND email IS NULL AND password IS NULL AND city IS NULL AND sent_at IS NULL)
QUALIFY row_number() OVER (PARTITION BY name, age, email, password, city, sent_at ORDER BY created_at, _id) = 1
"""
LATEST_USER_STATE_SQL = """
SELECT email, _id, name, age, password, city, sent_at, created_at, count(*) OVER (PARTITION BY email) AS versions
FROM stored_users WHERE email IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY email ORDER BY created_at DESC, sent_at DESC NULLS LAST, _id DESC) = 1
"""
CITY_COUNTS_SQL = """
WITH raw AS (SELECT city, count(*) AS n FROM stored_users GROUP BY city),
keyed AS (SELECT lower(trim(city, ' ' || chr(9))) AS city_key, city, n FROM raw)
SELECT city_key, sum(n) AS documents, count(city) AS spellings,
       arg_min(city, (-n, city)) FILTER (WHERE city IS NOT NULL) AS canonical
FROM keyed GROUP BY city_key
"""
