"""From raw documents to token ids: filter, de-duplicate, decontaminate and encode a corpus.

Every stage takes the documents that the one before it kept and returns those it keeps, with the same
columns; the last returns their ids. ``run`` writes each stage's result as Parquet under the cluster's
shared folder and goes on from there, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.llm import cotraining, decontaminate, languages, pieces, simhash
from streamgauge.llm.jobs import tokenizer_path
from streamgauge.plans.tables import read_table
from streamgauge.sources.files import write_table


def _as_id(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns an operator reads, with the whole row in place of its id: what the operator returns
    for a row then carries the row itself, and filtering needs no join."""
    return docs.select(F.struct(*docs.columns).alias("doc_id"), *columns)


def _key() -> Column:
    """What tells documents apart where ids may be null or shared: the id, present ones first, and a digest
    of the text. Rows with equal keys have equal texts, so a stage judges them alike."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))


def _keyed(docs: DataFrame) -> DataFrame:
    """Whole rows beside their keys, so that no name of a column can clash."""
    return docs.select(F.struct("*").alias("row"), _key().alias("key"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier takes for junk."""
    model = cotraining.train(docs, read_table(spark, tables_dir, "labels"))
    return cotraining.score_documents(_as_id(docs, "text", "lang", "source"), model).where(cotraining.is_good()).select("doc_id.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str, min_score: float = 0.1, enough_ngrams: int = 32) -> DataFrame:
    """Drop documents without a letter, and those that resemble none of the corpus's languages. Texts of
    fewer than ``enough_ngrams`` different n-grams may score low in a known language, so they stay."""
    model = languages.train(docs)
    found = languages.identify(_as_id(docs, "text"), model)
    known = (F.col("score") >= min_score) | (F.col("n_ngrams") < enough_ngrams)
    return found.where((F.col("lang_pred") != languages.UNDETERMINED) & known).select("doc_id.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group (4-word shingles, 4 bits), one without
    an id only if the whole group has none. Of rows that repeat both id and text, one stays."""
    groups = simhash.near_duplicate_groups(docs.select(_key().alias("doc_id"), "text"), shingle_words=4, distance=4)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("first_key")).distinct()
    return _keyed(docs).join(first, F.col("key") == F.col("first_key"), "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, edited by up to a fifth. Items of under five words, which
    clean documents may contain as well, only count where they are the whole document."""
    items = read_table(spark, tables_dir, "benchmark")
    if items.count() <= decontaminate.BLOCK_ITEMS:
        return decontaminate.drop_leaks(docs, items)
    leaks = decontaminate.find_leaks(docs.select(_key().alias("doc_id"), "text"), items)
    leaked = leaks.where(decontaminate.is_leak(F.col("n_words"), F.col("doc_words"))).select(F.col("doc_id").alias("leaked_key")).distinct()
    return _keyed(docs).join(leaked, F.col("key") == F.col("leaked_key"), "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and the text they decode to."""
    return pieces.encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the written result of the last."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), name=name.replace(" ", "-").lower())
    return docs
