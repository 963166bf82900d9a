"""Producer shard folders: which files are committed, which lines a dispatcher may send, and
how a file's records are packed into gateway requests.

A run folder is committed when it holds ``_SUCCESS``; its data files are the ``part-*`` files
lying directly in it (sidecars ``.part-*.crc``, markers and ``_temporary`` output excluded).
A line is sendable when its whole text, white space aside, is one strict JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.config import REQUEST_SIZE
from streamgauge.functions.json import json_kind, object_keys
from streamgauge.functions.time import wire_timestamp
from streamgauge.operators.ordered import row_number_within
from streamgauge.operators.settle import settle, with_strict_json

MARKER = "_SUCCESS"


def parent_dir(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_data_file(path: Column) -> Column:
    name = file_name(path)
    return name.startswith("part-") & ~name.endswith(".crc")


def classify_files(files: DataFrame) -> DataFrame:
    """The data files of a listing (path, length) with ``committed``: the file lies directly in a
    folder whose marker is listed too. The marker folders are one row per run."""
    marked = (files.where(file_name(F.col("path")) == MARKER)
              .select(parent_dir(F.col("path")).alias("_dir")).distinct()
              .withColumn("committed", F.lit(True)))
    data = files.where(is_data_file(F.col("path"))).withColumn("_dir", parent_dir(F.col("path")))
    return (data.join(marked, "_dir", "left")
            .withColumn("committed", F.coalesce("committed", F.lit(False))).drop("_dir"))


def committed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of committed data files only (a folder contributes all of its lines or none)."""
    committed = classify_files(files.select("path")).where("committed").select("path")
    return lines.join(committed, "path", "left_semi")


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_parsed`` (strict JSON variant) and ``line_kind``: 'object', 'not_object' or
    'invalid_json'."""
    parsed = with_strict_json(lines, line)
    kind = json_kind(F.col(line), F.col("_parsed"))
    return settle(parsed.withColumn(
        "line_kind",
        F.when(F.col("_parsed").isNull(), "invalid_json").when(kind == "object", "object").otherwise("not_object")))


def kept_objects(lines: DataFrame) -> DataFrame:
    """Lines that are exactly one JSON object: path, pos, line and n_keys (distinct names)."""
    c = classify_lines(lines).where(F.col("line_kind") == "object")
    return c.select("path", "pos", "line", F.size(object_keys(F.col("line"))).cast("int").alias("n_keys"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines a dispatcher must skip, with reason 'invalid_json' or 'not_object'."""
    c = classify_lines(lines).where(F.col("line_kind") != "object")
    return c.select("path", "pos", "line", F.col("line_kind").alias("reason"))


def stamp_sent_at(obj: Column, clock: Column) -> Column:
    """The object as compact JSON with ``sent_at`` set to the clock's wire text, replacing any
    earlier value and keeping every other member (a repeated name keeps its last value)."""
    members = F.variant_get(obj, "$", "map<string,variant>")
    others = F.map_filter(members, lambda k, v: k != F.lit("sent_at"))
    stamp = F.parse_json(F.concat(F.lit('"'), wire_timestamp(clock), F.lit('"')))
    return F.to_json(F.map_concat(others, F.create_map(F.lit("sent_at"), stamp)))


def pack_requests(records: DataFrame, size: int = REQUEST_SIZE, pos_bucket: int = 100_000) -> DataFrame:
    """Pack each file's records (path, pos, record) in pos order into arrays of ``size``.

    Positions are numbered per file with ``row_number_within``, so a very large file is
    numbered by many tasks; a request gathers at most ``size`` records."""
    numbered = row_number_within(records, ["path"], ["pos"], F.floor(F.col("pos") / pos_bucket))
    slotted = numbered.withColumn("request_no", ((F.col("rn") - 1) / F.lit(size)).cast("int"))
    g = slotted.groupBy("path", "request_no").agg(
        F.array_sort(F.collect_list(F.struct("pos", "record"))).alias("_recs"))
    return g.select(
        "path", "request_no", F.size("_recs").cast("int").alias("n"),
        F.col("_recs")[0]["pos"].alias("first_pos"), F.element_at("_recs", -1)["pos"].alias("last_pos"),
        F.concat(F.lit("["), F.array_join(F.transform("_recs", lambda r: r["record"]), ","), F.lit("]")).alias("body"),
    )
