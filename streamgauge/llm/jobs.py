"""Jobs ``(spark, tables_dir) -> DataFrame`` that apply each operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.llm import cotraining, decontaminate, languages, pieces, rules, secret_scan, simhash, token_alignment, token_files
from streamgauge.plans.tables import read_table


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints (4-word shingles) lie within 4 bits."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4, distance=4)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and return each document's place and checksum as stored."""
    docs = read_table(spark, tables_dir, "documents")
    return token_files.stored_checksums(*token_files.write_token_files(docs, tokenizer_path("byte_bpe_50k.json")))


def document_piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into SentencePiece ids and back; digests of the ids and decoded texts."""
    return pieces.encoding_digests(read_table(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    model = languages.train(docs, ~languages.held_out())
    return languages.identify(docs, model).select("doc_id", languages.held_out().alias("held_out"), "lang_pred", "score")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn rejection rules from the labelled documents and apply them to all documents."""
    docs = read_table(spark, tables_dir, "documents")
    learned = rules.train(docs, read_table(spark, tables_dir, "labels"))
    return rules.apply_rules(docs, learned).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                   "n_repeat_words", "base_failed", "kept", "rule")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a classifier co-trained on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = cotraining.train(docs, read_table(spark, tables_dir, "labels"))
    return cotraining.score_documents(docs, model).withColumn("kept", cotraining.is_good())


def document_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the passages of all documents that repeat a benchmark item, edited by up to a fifth."""
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in all documents: how many of each basic kind, a digest of their places, and all places."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    basic = [r.kind for r in secret_scan.BASE_RULES]
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in basic]
    places = secret_scan.describe(F.filter("spans", lambda s: s["kind"].isin(basic)))
    return found.select("doc_id", *counts, F.sha2(places, 256).alias("base_sha256"), secret_scan.describe(F.col("spans")).alias("spans"))


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the byte-level and the SentencePiece tokens of all documents; counts, and a digest of the groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = token_alignment.align_tokenizations(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                                                tokenizer_path("piece_bpe_32k.model"), groups=digest)
    return found.withColumnRenamed("groups", "groups_sha256")
