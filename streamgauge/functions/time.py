"""Time arithmetic on whole microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamgauge.config import REPLAY_ORIGIN_US
from streamgauge.functions.json import is_json_integer, is_json_number, is_json_string, member

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US

# Wire format of send times: zone-less UTC text with six fraction digits.
WIRE_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Accepted text forms of a send time: plain UTC text with 0 to 6 fraction digits, or ISO-8601
# with an explicit offset ('Z' or +hh:mm).
_PLAIN_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"
_ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 UTC."""
    return F.unix_micros(_col(ts))


def floor_micros(us: Column, step_us: int) -> Column:
    """Round microseconds down to a multiple of ``step_us`` (also for times before 1970)."""
    return us - F.pmod(us, F.lit(step_us))


def floor_time(ts: Column | str, step_us: int) -> Column:
    """A timestamp rounded down to a multiple of ``step_us`` since 1970-01-01 UTC."""
    return F.timestamp_micros(floor_micros(micros(ts), step_us))


def utc_hour(ts: Column | str) -> Column:
    return floor_time(ts, HOUR_US)


def utc_minute(ts: Column | str) -> Column:
    return floor_time(ts, MINUTE_US)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds from whole microseconds."""
    return (micros(later) - micros(earlier)) / F.lit(1_000_000.0)


def epoch_seconds(ts: Column | str) -> Column:
    """A timestamp as fractional seconds since the epoch."""
    return micros(ts) / F.lit(1_000_000.0)


def parse_send_time_text(text: Column) -> Column:
    """Send time from text: 'yyyy-MM-dd HH:mm:ss' with 0 to 6 fraction digits read as UTC,
    or ISO-8601 with an offset; null for anything else."""
    plain = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(_PLAIN_PATTERN))
    iso = F.try_to_timestamp(text, F.lit(_ISO_PATTERN))
    return F.coalesce(plain, iso)


def send_time_from_member(v: Column) -> Column:
    """Send time from a JSON member: text as in ``parse_send_time_text``, or a JSON number of
    epoch seconds; null for an absent member, JSON null or any other value."""
    text = F.when(is_json_string(v), F.try_variant_get(v, "$", "string"))
    exact_us = F.try_multiply(F.try_variant_get(v, "$", "decimal(38,6)"), F.lit(1_000_000)).try_cast("bigint")
    float_us = F.round(F.try_variant_get(v, "$", "double") * F.lit(1_000_000.0)).try_cast("bigint")
    number_us = F.when(is_json_integer(v) | F.coalesce(v.isNotNull() & F.schema_of_variant(v).startswith("DECIMAL"), F.lit(False)),
                       exact_us).when(is_json_number(v), float_us)
    return F.coalesce(parse_send_time_text(text), F.timestamp_micros(number_us))


def send_time(obj: Column) -> Column:
    """Decoded ``sent_at`` of a JSON object variant."""
    return send_time_from_member(member(obj, "sent_at"))


def wire_timestamp(ts: Column | str) -> Column:
    """A timestamp as wire text 'yyyy-MM-dd HH:mm:ss.SSSSSS' in UTC (needs a UTC session)."""
    return F.date_format(_col(ts), WIRE_TIMESTAMP_PATTERN)


def replay_batch_id(ts: Column | str, interval_us: int = 2 * SECOND_US) -> Column:
    """Batch number of a broker time on the replay clock: slots of ``interval_us`` from the origin."""
    return F.floor((micros(ts) - F.lit(REPLAY_ORIGIN_US)) / F.lit(interval_us)).cast("bigint")


def replay_batch_end(batch_id: Column, interval_us: int = 2 * SECOND_US) -> Column:
    """Processing time of a replayed batch: the end of its slot."""
    return F.timestamp_micros(F.lit(REPLAY_ORIGIN_US) + (batch_id + 1) * F.lit(interval_us))
