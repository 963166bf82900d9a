"""Exact order statistics without gathering a column into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.operators.ordered import sorted_positions


def exact_median(df: DataFrame, col: str) -> float | None:
    """The exact median of a numeric column (mean of the two middle values for an even count).

    Values are ranked in a distributed sort; equal ones are told apart by their place, so they spread
    over tasks too. Only the mean of the middle ranks reaches the driver."""
    x = df.select(F.col(col).cast("double").alias("x"), F.monotonically_increasing_id().alias("place")).where("x is not null")
    ranked = sorted_positions(x, ["x", "place"], out="position")
    n = ranked.count()
    return ranked.where(F.col("position").isin((n + 1) // 2, n // 2 + 1)).agg(F.avg("x")).first()[0]


def robust_z(x: Column, median: float, mad: float) -> Column:
    """Modified z-score 0.6745 * (x - median) / MAD."""
    return F.lit(0.6745) * (x - F.lit(median)) / F.lit(mad)
