"""Plain-Python statements of the decoding rules, used as brute-force checks in tests."""
import json
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal


def _reject_constant(x):
    raise ValueError(x)


def strict(text):
    """(True, value) when text is exactly one RFC 8259 JSON value, else (False, None)."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return False, None


_PLAIN = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?$")
_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})$")


def send_time(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        try:
            return datetime(1970, 1, 1) + timedelta(microseconds=round(v * 1_000_000))
        except (OverflowError, ValueError):
            return None
    if isinstance(v, str):
        for rx in (_PLAIN, _ISO):
            m = rx.match(v)
            if not m:
                continue
            y, mo, d, h, mi, s, f = m.groups()[:7]
            try:
                dt = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((f or "0")[:6].ljust(6, "0")))
            except ValueError:
                return None
            if rx is _ISO and m.group(8) != "Z":
                z = m.group(8)
                sign = 1 if z[0] == "+" else -1
                dt -= sign * timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
            return dt
    return None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def age(v):
    if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31:
        return v
    return None


def decode(raw):
    t = None if raw is None else raw.decode("utf-8", errors="replace")
    ok, v = strict(t)
    if not ok or not isinstance(v, dict):
        return (None, None, None, None, None, None, "undecodable")
    return (text(v.get("name")), age(v.get("age")), text(v.get("email")), text(v.get("password")),
            text(v.get("city")), send_time(v.get("sent_at")), "ok")


def three_decimals(x):
    if x is None:
        return None
    q = Decimal(x).copy_abs().quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    return ("-" if x < 0 else "") + f"{q:.3f}"


def utc_naive(v):
    return v.astimezone(timezone.utc).replace(tzinfo=None) if isinstance(v, datetime) and v.tzinfo else v
