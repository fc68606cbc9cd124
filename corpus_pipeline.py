"""The corpus pipeline: from raw documents to tokens, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
their columns; the last one returns their tokens. Between stages the documents
are written and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardwatch import scratch_root
from wardwatch.llm import bpe, decontaminate, quality, secrets, simhash
from wardwatch.llm.queries import tokenizer_rules


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, on hosts that do."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets taken out of their texts."""
    return secrets.redact_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Document id, language, source and token ids (little-endian unsigned 32-bit integers)."""
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer_rules()).select("row.doc_id", "row.lang", "row.source", "ids")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all documents that every stage keeps."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = scratch_root(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
