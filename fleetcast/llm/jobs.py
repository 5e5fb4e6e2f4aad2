"""The operators of this subpackage on the tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns one row per input row.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import byte_bpe, decontaminate, language_id, line_templates, near_text, near_vectors, repeated_text, secret_scan, sharding, source_audit, token_counts, warc
from fleetcast.session import shared_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document under the multilingual byte-level vocabulary, decoded again."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_documents(_table(spark, data_dir, "documents"), ranks)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, to plan batches and find those over the model's limit."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly shuffled shard and slot of every document, shards of equal row count."""
    shards = sharding.shuffle_into_shards(_table(spark, data_dir, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat ten consecutive words of a benchmark item."""
    return decontaminate.find_passages(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    ).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    )
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.identify(docs, model, keep=("doc_id", "held_out"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts, spans and a digest of the pattern spans."""
    return secret_scan.find_secrets(_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share 85 % of their three-word shingles, grouped under the smallest id."""
    return near_text.near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=85)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to dictionary-compressed WARC files and read back from them."""
    folder = shared_dir(spark, "archives", uuid.uuid4().hex)
    files = warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder, files).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with a cosine of at least 0.95, grouped under the smallest id."""
    return near_vectors.near_duplicates(_table(spark, data_dir, "embeddings"))


def clean_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the boilerplate lines that it shares with others."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte passages of earlier ones."""
    cut = repeated_text.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which."""
    return source_audit.audit_sources(_table(spark, data_dir, "documents"))
