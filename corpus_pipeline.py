"""Turn the raw ``documents`` table into token ids for training.

The stages run in order; each works on the documents that the one before kept.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import byte_bpe, decontaminate, language_id, line_templates, near_text
from fleetcast.session import shared_dir


def _packed(docs: DataFrame) -> DataFrame:
    """Id, text, and all other columns as one, which no column of an operator can clash with."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text"))).alias("others"))


def _unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*(name if name in ("doc_id", "text") else F.col("others").getField(name).alias(name) for name in columns))


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null or no letters, or a tie between languages."""
    model = language_id.train(docs)
    named = language_id.identify(_packed(docs), model, keep=("doc_id", "text", "others"))
    return _unpacked(named.where((F.col("lang_pred") != language_id.UNDETERMINED) & ~F.col("ambiguous")), docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that recur across documents, and documents of nothing else.

    ``n_chars`` is counted again.  Null texts stay, and so do rows without an id.
    """
    cleaned = line_templates.drop_recurring_lines(_packed(docs))
    left = cleaned.where((F.col("dropped_lines") == 0) | (F.length(F.trim("text")) > 0))
    return _unpacked(left, docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Of rows with the same id and text one stays.  Null texts and rows without an id stay.
    """
    groups = near_text.near_duplicates(docs)
    kept = docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id", F.xxhash64("text")).count().where("count > 1").select("doc_id").distinct()
    once = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return once.union(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark; null texts have none."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    marked = decontaminate.find_passages(_packed(docs), benchmark, keep=("doc_id", "text", "others"))
    return _unpacked(marked.where("not contaminated"), docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode_documents(docs, ranks)


STAGES = [
    ("language ID", keep_identified_languages),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to shared storage and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = shared_dir(spark, "corpus", uuid.uuid4().hex)
    for at, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{at}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
