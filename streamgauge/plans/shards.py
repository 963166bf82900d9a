"""Jobs over the producer's shard folders: committed reads, line checks and dispatch into
gateway requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.config import REQUEST_SIZE, cut_lineage
from streamgauge.operators import shards
from streamgauge.plans.tables import read_table
from streamgauge.sources.files import write_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shard_files").select("path", "length")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shard_lines").select("path", "pos", "line")


def _new_lines(spark: SparkSession, tables_dir: str, state_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """Lines of committed data files that ``state_dir`` does not know yet, and the paths of these files;
    all of them without a state."""
    files, lines = _files(spark, tables_dir), _lines(spark, tables_dir)
    new = shards.classify_files(files).where("committed").select("path")
    if state_dir is not None:
        try:
            new = new.join(spark.read.parquet(state_dir), "path", "left_anti")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            # nothing read so far
        new = cut_lineage(new)
        lines = lines.join(new, "path", "left_semi")
    return shards.committed_lines(files, lines), new


def read_committed_shard_lines(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Lines of data files in finished run folders only. With ``state_dir``, a folder that remembers the
    files already read, a rerun returns the lines of new files only; they are written before the files
    are remembered, so a failed run is repeated whole."""
    lines, new = _new_lines(spark, tables_dir, state_dir)
    if state_dir is not None:
        lines = write_table(lines, None, "committed_lines")
        new.write.mode("append").parquet(state_dir)
    return lines


def keep_json_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard lines that are exactly one JSON object, with their number of distinct names."""
    return shards.kept_objects(_lines(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Shard lines a dispatcher must skip, with the reason, written to a rejects table."""
    return write_table(shards.rejected_lines(_lines(spark, tables_dir)), path, "shard_line_rejects")


def shard_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data file: committed or not, bytes, lines, kept, invalid and non-object lines.
    Lines are counted per file first; the file listing is then joined to the counts."""
    files = shards.classify_files(_files(spark, tables_dir))
    c = shards.classify_lines(_lines(spark, tables_dir).select("path", "line"))
    per_file = c.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line_kind") == "object").alias("kept"),
        F.count_if(F.col("line_kind") == "invalid_json").alias("invalid_json"),
        F.count_if(F.col("line_kind") == "not_object").alias("not_object"))
    out = files.join(per_file, "path", "left")
    return out.select("path", "committed", F.col("length").alias("bytes"),
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "kept", "invalid_json", "not_object")])


def dispatch_committed_shards(spark: SparkSession, tables_dir: str, size: int = REQUEST_SIZE,
                              clock: datetime | None = None, rejects_path: str | None = None,
                              state_dir: str | None = None) -> DataFrame:
    """Committed shard files into gateway requests: bad lines dropped (and written to a rejects
    table), ``sent_at`` stamped with one clock value, records packed per file into arrays. With
    ``state_dir`` each file is dispatched once across reruns."""
    lines, new = _new_lines(spark, tables_dir, state_dir)
    clock_col = F.lit(clock) if clock is not None else F.current_timestamp()
    # Each line is parsed once; the classified lines feed both the rejects table and the requests.
    c = cut_lineage(shards.classify_lines(lines).select(
        "path", "pos", F.when(F.col("line_kind") != "object", F.col("line")).alias("line"), "line_kind",
        F.when(F.col("line_kind") == "object", shards.stamp_sent_at(F.col("_parsed"), clock_col)).alias("record")))
    write_table(c.where(F.col("line_kind") != "object")
                .select("path", "pos", "line", F.col("line_kind").alias("reason")), rejects_path, "dispatch_rejects")
    records = c.where(F.col("line_kind") == "object").select("path", "pos", "record")
    requests = shards.pack_requests(records, size)
    if state_dir is not None:
        requests = write_table(requests, None, "dispatch_requests")
        new.write.mode("append").parquet(state_dir)
    return requests


# DuckDB statements of the shard jobs above, over ``shard_files`` and ``shard_lines``. A line
# is one JSON value when DuckDB's JSON reader accepts the whole text.
_FILES_CTE = """
WITH f AS (SELECT path, length, regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir,
                  regexp_extract(path, '([^/]*)$', 1) AS name FROM shard_files),
marked AS (SELECT DISTINCT dir FROM f WHERE name = '_SUCCESS'),
data AS (SELECT f.path, f.length, m.dir IS NOT NULL AS committed FROM f LEFT JOIN marked m USING (dir)
         WHERE f.name LIKE 'part-%' AND f.name NOT LIKE '%.crc'),
lines AS (SELECT path, pos, line, CASE WHEN NOT json_valid(line) OR trim(line, ' ' || chr(9) || chr(10) || chr(13)) = ''
                                        THEN 'invalid_json'
                                        WHEN json_type(line::JSON) = 'OBJECT' THEN 'object' ELSE 'not_object' END AS kind
          FROM shard_lines)
"""
COMMITTED_LINES_SQL = _FILES_CTE + """
SELECT l.path, l.pos, l.line FROM lines l JOIN data d USING (path) WHERE d.committed
"""
KEEP_OBJECTS_SQL = _FILES_CTE + """
SELECT path, pos, line, CAST(len(list_distinct(json_keys(line::JSON))) AS INT) AS n_keys FROM lines WHERE kind = 'object'
"""
BAD_LINES_SQL = _FILES_CTE + """
SELECT path, pos, line, kind AS reason FROM lines WHERE kind <> 'object'
"""
REJECT_SUMMARY_SQL = _FILES_CTE + """
SELECT d.path, d.committed, d.length AS bytes, count(l.path) AS lines,
       count(*) FILTER (WHERE l.kind = 'object') AS kept, count(*) FILTER (WHERE l.kind = 'invalid_json') AS invalid_json,
       count(*) FILTER (WHERE l.kind = 'not_object') AS not_object
FROM data d LEFT JOIN lines l USING (path) GROUP BY d.path, d.committed, d.length
"""
