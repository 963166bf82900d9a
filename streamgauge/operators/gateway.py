"""The gateway's data rules: which request bodies are accepted, how they split into messages,
the receipt of each request and the ingest event it emits.

A request is accepted when its media type (text before ';', trimmed, any case) is
``application/json``, its body has at most 50 MB of UTF-8 and, white space aside, is exactly one
strict JSON array. The gateway log is shipped at least once: rows repeating a ``request_id`` are
copies and count once. The checks are narrow column expressions, so callers that only need counts
reduce each request to a few small columns *before* the de-duplicating shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.config import BODY_LIMIT_BYTES
from streamgauge.functions.json import as_json, json_kind
from streamgauge.operators.settle import settle, with_strict_json

ARRAY_ERROR = "Data must be an array."
MALFORMED_ERROR = "Malformed JSON body."
TOO_LARGE_ERROR = "Request entity too large."


def media_type_is_json(content_type: Column) -> Column:
    media = F.lower(F.btrim(F.substring_index(content_type, ";", 1), F.lit(" \t")))
    return F.coalesce(media == "application/json", F.lit(False))


def check_requests(requests: DataFrame, body_limit: int = BODY_LIMIT_BYTES) -> DataFrame:
    """Add the gateway's checks to each request row.

    Adds ``is_json_media``, ``body_bytes``, ``within_limit``, ``_parsed`` (the body as a variant
    when it was parsed and is strict JSON), ``body_kind``, ``accepted`` and ``elements``
    (element count of an accepted body). Bodies that are not parsed are never read by a parser.
    """
    df = (requests
          .withColumn("is_json_media", media_type_is_json(F.col("content_type")))
          .withColumn("body_bytes", F.octet_length("body").cast("bigint"))
          .withColumn("within_limit", F.coalesce(F.col("body_bytes") <= body_limit, F.lit(False))))
    parse_me = F.col("is_json_media") & F.col("within_limit")
    df = with_strict_json(df.withColumn("_to_parse", F.when(parse_me, F.col("body"))), "_to_parse").drop("_to_parse")
    df = df.withColumn("body_kind", json_kind(F.col("body"), F.col("_parsed")))
    df = df.withColumn("accepted", parse_me & F.coalesce(F.col("body_kind") == "array", F.lit(False)))
    return settle(df.withColumn(
        "elements",
        F.when(F.col("accepted"), F.size(F.variant_get("_parsed", "$", "array<variant>")).cast("bigint")),
    ))


def last_element() -> Column:
    """The last element of a parsed body as a variant; null if it has none."""
    return F.try_element_at(F.variant_get("_parsed", "$", "array<variant>"), F.lit(-1))


def element_array(df: DataFrame) -> Column:
    """The accepted body as an array of variants."""
    return F.when(F.col("accepted"), F.variant_get("_parsed", "$", "array<variant>"))


def accepted_counts(requests: DataFrame) -> DataFrame:
    """One row per distinct accepted request: request_id, received_at, elements.

    The body is reduced to its element count before copies are removed, so the shuffle that
    removes copies carries a few bytes per request instead of whole bodies."""
    checked = check_requests(requests.select("request_id", "received_at", "content_type", "body"))
    small = checked.where("accepted").select("request_id", "received_at", "elements")
    return small.dropDuplicates(["request_id"])


#: Size of the filter of repeated ids: 8 MB, whatever the number of requests. Each of Spark's bitmaps has 32,768 bits.
FILTER_BITS, BITMAP_BITS = 1 << 26, 1 << 15


def _repeated_id_filter(requests: DataFrame, bits: int) -> DataFrame:
    """``(_map, _bits)``: bitmaps that hold, by hash, every ``request_id`` found on two or more rows."""
    repeated = requests.where("request_id is not null").groupBy("request_id").count().where("count > 1")
    place = F.pmod(F.xxhash64("request_id"), F.lit(bits))
    return (repeated.select(F.floor(place / BITMAP_BITS).alias("_map"), (place % BITMAP_BITS).alias("_place"))
            .groupBy("_map").agg(F.bitmap_construct_agg("_place").alias("_bits")))


def drop_copies(requests: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Each ``request_id`` once. Rows with equal ids must be equal; rows without an id all stay.

    Only rows whose id is in a filter of the repeated ids are shuffled. The filter has a fixed size: the
    more ids are repeated, the more other rows are shuffled as well, but bodies of requests that the
    filter can rule out stay where they are."""
    place = F.pmod(F.xxhash64("request_id"), F.lit(filter_bits))
    marked = (requests.withColumn("_map", F.floor(place / BITMAP_BITS))
              .join(F.broadcast(_repeated_id_filter(requests, filter_bits)), "_map", "left"))
    # A bitmap is a binary value, lowest bit first.
    byte = F.conv(F.hex(F.substring("_bits", (place % BITMAP_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.col("request_id").isNotNull() & F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) > 0, F.lit(False))
    marked = marked.withColumn("_held", held).drop("_map", "_bits")
    return marked.where(~F.col("_held")).drop("_held").unionByName(marked.where("_held").drop("_held").dropDuplicates(["request_id"]))


def explode_accepted(requests: DataFrame) -> DataFrame:
    """One row per top-level element of each accepted request, in array order: request_id,
    received_at, pos, element (compact JSON text). Ids must not repeat (see ``drop_copies``)."""
    checked = check_requests(requests.select("request_id", "received_at", "content_type", "body")).where("accepted")
    return (checked.select("request_id", "received_at", F.posexplode(element_array(checked)).alias("pos", "_el"))
            .select("request_id", "received_at", F.col("pos").cast("int").alias("pos"),
                    as_json(F.col("_el")).alias("element")))


def last_samples(requests: DataFrame) -> DataFrame:
    """One ingest sample per distinct accepted request with at least one element:
    request_id, received_at, sample (the last element as JSON text)."""
    checked = check_requests(requests.select("request_id", "received_at", "content_type", "body"))
    small = (checked.where(F.col("accepted") & (F.col("elements") > 0))
             .select("request_id", "received_at",
                     as_json(last_element()).alias("sample")))
    return small.dropDuplicates(["request_id"])


def receipts(requests: DataFrame, body_limit: int = BODY_LIMIT_BYTES) -> DataFrame:
    """One receipt per distinct request: status, message, count, error and the ingest sample.

    200 'Batch OK' with the element count for an accepted array; 413 for a JSON body over the
    limit; 400 'Data must be an array.' for valid JSON that is not an array or a body that is not
    sent as JSON; 400 with a parse error for malformed JSON."""
    checked = check_requests(requests.select("request_id", "received_at", "content_type", "body"), body_limit)
    return checked.select(*receipt_columns()).dropDuplicates(["request_id"])


def receipt_columns() -> list[Column]:
    """The receipt of a checked request."""
    ok = F.col("accepted")
    status = (F.when(ok, 200)
              .when(~F.col("is_json_media"), 400)
              .when(F.col("body_bytes").isNotNull() & ~F.col("within_limit"), 413)
              .otherwise(400))
    error = (F.when(ok, F.lit(None).cast("string"))
             .when(~F.col("is_json_media"), ARRAY_ERROR)
             .when(F.col("body_bytes").isNotNull() & ~F.col("within_limit"), TOO_LARGE_ERROR)
             .when(F.col("_parsed").isNull(), MALFORMED_ERROR)
             .otherwise(ARRAY_ERROR))
    sample = F.when(ok & (F.col("elements") > 0), as_json(last_element()))
    return [
        F.col("request_id"), F.col("received_at"), status.cast("int").alias("status"),
        F.when(ok, F.lit("Batch OK")).alias("message"),
        F.when(ok, F.col("elements")).cast("bigint").alias("count"),
        error.alias("error"), sample.alias("sample"),
    ]


def answered_requests(requests: DataFrame) -> DataFrame:
    """Receipts with ``messages``: the elements of an accepted request as JSON texts, in order. Each body
    is parsed once for both. Ids must not repeat (see ``drop_copies``)."""
    checked = check_requests(requests.select("request_id", "received_at", "content_type", "body"))
    return checked.select(*receipt_columns(), F.transform(element_array(checked), as_json).alias("messages"))
