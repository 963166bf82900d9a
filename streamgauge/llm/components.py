"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.config import cut_lineage


def _mark(links: DataFrame) -> tuple:
    """A number that changes when the set of links does."""
    r = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 40))).first()
    return r[0], r[1]


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)``: every node of the links ``(a, b)`` that is not the smallest of its
    component, with that smallest node.

    Links are rewritten in alternating star steps: a node's larger neighbours move to its smallest
    neighbour, then its smaller ones do, until each component is one star. Each step is a minimum
    per node, combined before the shuffle, and a join, so a node with very many neighbours is never
    gathered in one place. The links of each round are checkpointed; the number of rounds grows
    with the logarithm of the longest chain. Self-links, repeated links and nulls are ignored.
    """
    links = cut_lineage(links.where("a is not null and b is not null and a != b")
                        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before, now = None, _mark(links)
    while now != before and now[0]:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = (both.join(least, "node").where(F.col("root") > F.col("node"))
                 .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct())
        large = cut_lineage(large)
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").where(F.col("root") != F.col("least"))
                 .select(F.col("root").alias("node"), F.col("least").alias("root")))
        links = cut_lineage(small.unionByName(least.withColumnRenamed("least", "root")).distinct())
        before, now = now, _mark(links)
    return links
