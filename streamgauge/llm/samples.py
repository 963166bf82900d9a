"""Bounded samples of labelled rows, to fit models whose size must not grow with the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SHARES = 1 << 30


def bounded_sample(rows: DataFrame, by: str | Column, at_most: int, seed: int = 0) -> DataFrame:
    """About ``at_most`` rows, all if there are no more, chosen by a hash of ``by``: the same rows
    in every run and, for equal keys, in every table. Only the key is read to count the rows."""
    share = at_most / max(rows.select(by).count(), 1)
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), by), F.lit(_SHARES)) < int(share * _SHARES))


def bounded_sample_each(rows: DataFrame, group: str, by: list[str], at_most: int, seed: int = 0) -> DataFrame:
    """About ``at_most`` rows of every value of ``group``, all of those with no more, chosen by a hash
    of ``by``. Rows with a null ``group`` are left out."""
    sizes = rows.groupBy(group).agg(F.count("*").alias("group_rows"))
    chosen = F.pmod(F.xxhash64(F.lit(seed), *by), F.lit(_SHARES)) * F.col("group_rows").cast("double") < F.lit(float(at_most) * _SHARES)
    return rows.join(F.broadcast(sizes), group).where(chosen).drop("group_rows")
