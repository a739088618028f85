"""The operators applied to the tables of a folder; each function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm import language_id, text_quality
from cargolake.llm.license_scan import scan_licenses
from cargolake.llm.line_dedup import without_repeated_lines
from cargolake.llm.packing import pack_documents
from cargolake.llm.rank_queue_bpe import encode_and_decode
from cargolake.llm.simhash import simhash_components
from cargolake.llm.staging import read_columns
from cargolake.llm.token_files import read_token_files, write_token_files
from cargolake.llm.vantage_trees import nearest
from cargolake.session import work_root


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every embedding whose vec_id is divisible by 50."""
    vectors = read_columns(spark, folder, "embeddings", "vec_id", "embedding")
    return nearest(vectors, F.col("vec_id") % 50 == 0, k=5, factor=5.0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line-first cleaning for every document."""
    documents = read_columns(spark, folder, "documents", "doc_id", "text")
    return text_quality.judged(documents).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_components(read_columns(spark, folder, "documents", "doc_id", "text"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of up to 2,048 tokens."""
    documents = read_columns(spark, folder, "documents", "doc_id", "text")
    return pack_documents(documents, tokenizer("word_bpe_49k.json"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents."""
    return scan_licenses(read_columns(spark, folder, "documents", "doc_id", "text"))


def tokenized_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back."""
    files = work_root(spark, "token-files")
    documents = read_columns(spark, folder, "documents", "doc_id", "text")
    write_token_files(documents, files, tokenizer("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, files)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has seen two thirds of the labelled ones."""
    documents = read_columns(spark, folder, "documents", "doc_id", "text", "lang")
    third = F.crc32(F.col("doc_id").cast("string")) % 3
    model = language_id.train(documents.filter(third != 1))
    return documents.select(
        "doc_id",
        F.coalesce(third == 1, F.lit(False)).alias("held_out"),
        language_id.predicted(F.col("text"), model).alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with a multilingual byte-level vocabulary and decoded again."""
    documents = read_columns(spark, folder, "documents", "doc_id", "text")
    return encode_and_decode(documents, tokenizer("byte_bpe_multi_50k.tiktoken"))


def line_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to earlier ones, and the digest of the text that stays."""
    documents = read_columns(spark, folder, "documents", "doc_id", "text")
    kept = without_repeated_lines(documents)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
