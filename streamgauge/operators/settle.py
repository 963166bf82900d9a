"""A row-local materialisation point for expensive derived columns.

Catalyst pushes a filter below the projection that computes the columns it tests, inlining
their expressions into the filter. For a JSON parse that means parsing every row twice, and
the inlined copy in the filter is evaluated without common-subexpression elimination (measured
at about 8x the cost of the parse alone). ``settle`` passes the rows through a generator, which
the optimizer does not inline: filters on settled columns stay above it and the parse runs
once per row. Filters on raw columns should be applied before ``settle`` so that they still
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settle(df: DataFrame) -> DataFrame:
    """The same rows and columns, with every column computed exactly once per row."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def with_strict_json(df: DataFrame, text: str, out: str = "_parsed") -> DataFrame:
    """Add ``out``: the strict JSON value of the text column ``text`` (see
    ``functions.json.strict_json``), parsing each text once."""
    from streamgauge.functions.json import strict_from_wrapped, wrapped_parse

    w = settle(df.withColumn("_wrapped", wrapped_parse(text)))
    return w.withColumn(out, strict_from_wrapped(F.col(text), F.col("_wrapped"))).drop("_wrapped")
