"""Prepares a corpus for training: from delivered documents to a mix of clean text blocks.

``run(spark, data_dir)`` reads the tables ``documents``, ``labels`` and
``benchmark`` and returns the mix. Each stage takes the documents that the one
before kept, and its result is stored before the next one starts, so a failed run
loses one stage at most. Rows that repeat an id stay or go together, and so do rows
without an id that have the same text. Texts may be null, empty or of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.mixing import block_texts, mix
from fieldbook.llm.near_duplicates import near_duplicate_groups
from fieldbook.llm.phrase_index import build_index, search, words_hit
from fieldbook.llm.quality import score_quality
from fieldbook.llm.secrets import find_secrets, redact
from fieldbook.session import scratch_path, written
from fieldbook.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds ``row_key``: the id, or without one a hash of the text."""
    return docs.withColumn("row_key", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.lit("no id"), "text")))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    return _keyed(docs).join(keys.select("row_key"), "row_key", "left_anti").select(docs.columns)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are likelier of poor than of good quality, as learned from the labelled ones."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"]).withColumnRenamed("doc_id", "row_key")
    return _without(docs, score_quality(_keyed(docs), labels, id_column="row_key").where("score < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document, that of the smallest id, of each group of near-duplicates."""
    groups = near_duplicate_groups(_keyed(docs), id_column="row_key")
    return _without(docs, groups.where("component_id != row_key"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more stands word for word in the benchmark, 13 words or more at a time."""
    found = search(build_index(_keyed(docs), id_column="row_key"), read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    hit = found.select(F.col("id").alias("row_key"), "n_words", words_hit(F.col("spans")).alias("n_hit"))
    return _without(docs, hit.where("n_hit > 0 and 20 * n_hit >= n_words"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces passwords, keys and the like by a mask; all documents stay."""
    others = tuple(c for c in docs.columns if c != "doc_id")
    masked = find_secrets(docs, keep=others).withColumn("text", redact(F.col("text"), F.col("spans")))
    if "n_chars" in others:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deals blocks of the documents' words to output shards, so that each source has its target share.

    Ids may be null or repeated, so each row gets a number of its own, which is stored with its text.
    """
    rows = written(docs.select("doc_id", "source", "text", F.monotonically_increasing_id().alias("row")), "mix-rows")
    return block_texts(rows, mix(rows, key_column="row"), key_column="row")


STAGES = [
    ("quality", drop_poor_texts),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_texts),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
