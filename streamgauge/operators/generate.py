"""The producer job: generate users in a set number of partitions and write them as JSON-lines
shards. One stage, one task per shard, no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.config import DEFAULT_ROWS, DEFAULT_SHARDS
from streamgauge.functions.generate import (
    random_token, uniform, uniform_age, uniform_choice, user_email, user_name,
)


def range_source(spark: SparkSession, rows: int = DEFAULT_ROWS, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Ids 0..rows-1 in ``shards`` partitions."""
    return spark.range(0, rows, 1, shards)


def generate_users(ids: DataFrame, seed: int | None = None) -> DataFrame:
    """name, age, email, password and city from each id (the id itself is not output)."""
    row_id = F.col("id")
    name = user_name(row_id)
    return ids.select(
        name.alias("name"),
        uniform_age(uniform(seed, "age", row_id)).alias("age"),
        user_email(name).alias("email"),
        random_token(seed, row_id).alias("password"),
        uniform_choice(uniform(seed, "city", row_id)).alias("city"),
    )


def write_json_shards(users: DataFrame, path: str) -> None:
    """Replace ``path`` with one JSON-lines ``part-*`` file per partition and a ``_SUCCESS``
    marker written after them (Spark's file commit protocol)."""
    users.write.mode("overwrite").json(path)
