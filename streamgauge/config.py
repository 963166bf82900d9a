"""Defaults of the ingestion path and session settings the jobs rely on."""

from __future__ import annotations

import os
import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Workload defaults of the pipeline.
DEFAULT_ROWS = 1_000_000
DEFAULT_SHARDS = 100
REQUEST_SIZE = 500
TRIGGER_INTERVAL = "2 seconds"
BATCH_ROW_LIMIT = 100_000
BODY_LIMIT_BYTES = 52_428_800  # 50 MB request body limit of the gateway
DASHBOARD_TICK = "250 milliseconds"
RECENT_SAMPLES_KEEP = 20
LIVE_FEED_LINES = 50

# The replay clock of the topic tables starts here; batch b ends at origin + 2 s * (b + 1).
REPLAY_ORIGIN = datetime(2026, 3, 2, 0, 0, 0, tzinfo=timezone.utc)
REPLAY_ORIGIN_US = int(REPLAY_ORIGIN.timestamp()) * 1_000_000

_UNIT_US = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}
_UNIT_ALIASES = {"us": "microsecond", "ms": "millisecond", "s": "second", "sec": "second",
                 "m": "minute", "min": "minute", "h": "hour", "d": "day"}


def interval_micros(interval: str | int | float) -> int:
    """Length of an interval such as ``"2 seconds"`` or ``"250 milliseconds"`` in microseconds.

    The unit is honoured, so ``"1 minute"`` is 60 s and ``"500 milliseconds"`` is half a second.
    A bare number is taken as seconds.
    """
    if isinstance(interval, (int, float)):
        return int(round(float(interval) * 1_000_000))
    m = re.fullmatch(r"\s*([0-9]*\.?[0-9]+)\s*([A-Za-z]+)\s*", interval)
    if not m:
        raise ValueError(f"cannot read interval {interval!r}")
    unit = m.group(2).lower()
    unit = _UNIT_ALIASES.get(unit, unit.rstrip("s"))
    if unit not in _UNIT_US:
        raise ValueError(f"unknown unit in interval {interval!r}")
    return int(round(float(m.group(1)) * _UNIT_US[unit]))


def interval_seconds(interval: str | int | float) -> float:
    return interval_micros(interval) / 1_000_000


def prepare_session(spark: SparkSession) -> SparkSession:
    """Session settings the jobs depend on for their semantics.

    * UTC session time zone, so formatted times and hour buckets are UTC.
    * Duplicate JSON keys parse, keeping the last value, as JSON readers usually do.
    * Map builders keep the last duplicate key instead of failing.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    if spark.conf.get("spark.master", "").startswith("local"):
        # Python workers of a local session import this package from where the session does.
        workers = spark.sparkContext.environment
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        if root not in workers.get("PYTHONPATH", "").split(os.pathsep):
            workers["PYTHONPATH"] = os.pathsep.join(filter(None, (root, workers.get("PYTHONPATH"))))
    return spark


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # a session without a local SparkContext (Spark Connect) has none to read
        return None


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for checkpoints and written tables of one job run.

    It lies in the shared folder the cluster names in ``spark.checkpoint.dir``; when that is
    unset, a folder under the SQL warehouse is registered as the checkpoint directory first.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        if base.startswith(("file:", "/")) and not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share; {base} lies on one machine")
    if not _context_checkpoint_dir(spark):
        try:
            spark.sparkContext.setCheckpointDir(base)
        except Exception:  # Spark Connect sessions take the folder from spark.checkpoint.dir
            pass
    return f"{base.rstrip('/')}/streamgauge/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used for small intermediate tables (one row per tick, minute or trigger) that several later
    steps read, and for projections whose computation (JSON decoding) costs more than writing
    them. Executors lost later re-read the checkpoint instead of recomputing the lineage."""
    spark = df.sparkSession
    if not _context_checkpoint_dir(spark):
        shared_work_dir(spark, "checkpoints")
    return df.checkpoint(eager=True)


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state (seen payloads, seen request ids, running aggregates) in RocksDB on
    executor disks, checkpointed to the query's checkpoint folder, instead of executor memory.
    Applies to queries started afterwards; a checkpoint keeps the provider it was created with."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
