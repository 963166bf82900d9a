"""Readers and writers: tables, shard folders, topics (Kafka or a Parquet folder twin)."""
