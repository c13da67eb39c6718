"""The corpus operators over the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm import licenses, mixing, ngram_model, phrase_index, pieces, quality, secrets, token_counts, vector_search
from fieldbook.llm.near_duplicates import near_duplicate_groups
from fieldbook.sources.tables import read_table


def held_out(id_column: str, parts: int, part: int) -> Column:
    """Whether a row belongs to one of ``parts`` equal parts, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == part, F.lit(False))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document by a word trigram model of nine tenths of them.

    A tenth of the documents, chosen by a checksum of the id, is held out.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"]).withColumn(
        "held_out", held_out("doc_id", 10, 0))
    model = ngram_model.train(docs.where("not held_out"))
    scored = ngram_model.score(docs, model, keep=("held_out",))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.words.total).alias("train_tokens"),
                         "base_score", "score", "perplexity")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None,
                          max_tokens: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, to plan budgets and find texts beyond a model's context."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(read_table(spark, data_dir, "documents", ["doc_id", "text"]), file, max_tokens)


def document_piece_ids(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's sentencepiece ids and of the text that they stand for, to compare encoded corpora."""
    file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_texts(read_table(spark, data_dir, "documents", ["doc_id", "text"]), file)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), "differs")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix to target weights takes."""
    return mixing.words_taken(mixing.mix(read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document: known forms, and strings that look random."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
        F.sha2(secrets.describe(F.col("spans"), len(secrets.KNOWN_FORMS)), 256).alias("base_sha256"),
        secrets.describe(F.col("spans")).alias("spans"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and whether that is a twentieth or more.

    ``n_near_items`` also counts items whose words were put in another order.
    """
    index = phrase_index.build_index(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    found = phrase_index.search(index, read_table(spark, data_dir, "benchmark"), window=13, slack=16)
    items = F.array_sort(F.array_distinct(F.transform("items", lambda i: i.cast("string"))))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", phrase_index.words_hit(F.col("spans")).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        F.size(F.array_distinct("near_items")).cast("long").alias("n_near_items"),
    ).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones; the rest is held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"]).withColumn("held_out", held_out("doc_id", 3, 1))
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"]).where(~held_out("doc_id", 3, 1))
    scored = quality.score_quality(docs, labels, keep=("held_out",))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth one."""
    return vector_search.top_products(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]),
                                      F.col("vec_id") % 50 == 0)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents of which three quarters or more of all five-word runs agree."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
