"""Strict JSON recognition and typed member access, all as JVM-side column expressions.

Spark's JSON readers are lenient in different ways (single quotes, trailing text after the first
value). ``strict_json`` recognises exactly one RFC 8259 value with the built-in variant parser:

* ``"[" + text + "]"`` must parse as an array holding exactly one element. The variant parser
  already rejects single quotes, ``NaN``, leading zeros, comments and trailing commas, and the
  wrapping rejects blank text, several values and trailing text.
* A ``]`` inside the text could close the wrapping array early (``{"a":1}] x``), after which the
  parser stops reading. Such texts must also parse inside ``{"k": ... }``, where an early ``]``
  fails. A text whose first unmatched closer is ``}`` already fails the array wrapping, so the
  two checks together leave no way to hide trailing text. The second parse only runs for texts
  that contain ``]``.

Duplicate member names keep the last value; ``streamgauge.config.prepare_session`` enables that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fields of a user record, in record order.
USER_FIELDS = ("name", "age", "email", "password", "city", "sent_at")

#: Strings and numbers may be as long as a text can be. Parsing recurses, and much deeper nesting than
#: this would overflow a task's stack and end its executor, so deeper texts count as malformed.
MAX_DEPTH = 1_150
_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1),
            "maxNumLen": str(2**31 - 1), "maxNestingDepth": str(MAX_DEPTH)}

_JSON_WS_HEAD = r"^[ \t\r\n]*(.)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_json(text: Column | str) -> Column:
    """The first JSON value of a text as a variant; null when it is not JSON."""
    return F.from_json(_col(text), "variant", _OPTIONS)


def wrapped_parse(text: Column | str) -> Column:
    """``"[" + text + "]"`` parsed as a variant (null when it is not JSON)."""
    return parsed_json(F.concat(F.lit("["), _col(text), F.lit("]")))


def strict_from_wrapped(text: Column | str, wrapped: Column) -> Column:
    """The strict JSON value of ``text`` given its ``wrapped_parse``: the single element of the
    wrapping array, or null. ``wrapped`` should be a column computed once (see
    ``operators.settle.with_strict_json``), since it is referenced more than once here."""
    text = _col(text)
    first = F.variant_get(wrapped, "$[0]", "variant")
    second = F.variant_get(wrapped, "$[1]", "variant")
    closes_early = F.when(
        F.instr(text, "]") > 0,
        parsed_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNull(),
    ).otherwise(F.lit(False))
    return F.when(first.isNotNull() & second.isNull() & ~closes_early, first)


def strict_json(text: Column | str) -> Column:
    """The text parsed as a variant when it is exactly one strict JSON value, else null.

    As a single expression the parse may be evaluated more than once per row; jobs use
    ``operators.settle.with_strict_json``, which parses once."""
    return strict_from_wrapped(text, wrapped_parse(text))


def json_kind(text: Column | str, parsed: Column) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null' for a strict JSON text whose
    ``strict_json`` is ``parsed``; null when the text is not strict JSON.

    The first character after leading white space decides the kind of a valid text."""
    head = F.regexp_extract(_col(text), _JSON_WS_HEAD, 1)
    return (
        F.when(parsed.isNull(), F.lit(None).cast("string"))
        .when(head == "{", "object")
        .when(head == "[", "array")
        .when(head == '"', "string")
        .when((head == "t") | (head == "f"), "boolean")
        .when(head == "n", "null")
        .otherwise("number")
    )


def member(obj: Column, name: str) -> Column:
    """The variant of a top-level member; SQL null when absent, a variant null for JSON null."""
    return F.variant_get(obj, f"$.{name}", "variant")


def variant_type(v: Column) -> Column:
    """Spark type name of a scalar variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID..."""
    return F.schema_of_variant(v)


def is_present(v: Column) -> Column:
    """Member present with a non-null value."""
    return v.isNotNull() & ~F.is_variant_null(v)


def is_json_integer(v: Column) -> Column:
    """True when the member is a JSON integer literal (no fraction or exponent).

    A variant holds integers as BIGINT while they fit, so a shorter DECIMAL without places is a
    number written with a zero fraction, such as 30.0."""
    t = variant_type(v)
    return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\((19|[23]\d),0\)$"),
                      F.lit(False))


def is_json_number(v: Column) -> Column:
    t = variant_type(v)
    return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                      | t.startswith("DECIMAL"), F.lit(False))


def is_json_string(v: Column) -> Column:
    return F.coalesce(variant_type(v) == "STRING", F.lit(False))


def member_text(obj: Column, name: str) -> Column:
    """A member read as text: strings unquoted, numbers as digits (7.0 stays "7.0"), objects and
    arrays as JSON."""
    text = F.try_variant_get(obj, f"$.{name}", "string")
    zero_fraction = variant_type(member(obj, name)).rlike(r"^DECIMAL\((1[0-8]|\d),0\)$")
    return F.when(zero_fraction, F.concat(text, F.lit(".0"))).otherwise(text)


def member_int(obj: Column, name: str) -> Column:
    """A member read as a 32-bit integer, only from a JSON integer in range."""
    v = member(obj, name)
    return F.when(is_json_integer(v), F.try_variant_get(v, "$", "int"))


def member_long(obj: Column, name: str) -> Column:
    """A member read as a 64-bit integer, only from a JSON integer in range."""
    v = member(obj, name)
    return F.when(is_json_integer(v), F.try_variant_get(v, "$", "bigint"))


def member_double(obj: Column, name: str) -> Column:
    """A member read as a double from any JSON number; null for other types."""
    v = member(obj, name)
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))


def as_json(v: Column) -> Column:
    """Compact JSON text of a variant."""
    return F.to_json(v)


def object_keys(text: Column | str) -> Column:
    """Distinct top-level member names of a JSON object text (a repeated name counts once)."""
    return F.array_distinct(F.json_object_keys(_col(text)))


def extra_keys(text: Column | str, allowed=USER_FIELDS) -> Column:
    """Top-level member names outside ``allowed``, compared exactly."""
    allowed_arr = F.array(*[F.lit(a) for a in allowed])
    return F.array_except(object_keys(text), allowed_arr)


def utf8_text(value: Column | str) -> Column:
    """A binary message value as UTF-8 text (null stays null)."""
    return _col(value).cast("string")
