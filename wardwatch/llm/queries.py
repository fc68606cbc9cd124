"""The corpus jobs over a folder of input tables, one row per document or conversation."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm import bpe, chat, decontaminate, katz, licenses, passages, periodic, quality, resampling, secrets, sharding, simhash, urls

N_SHARDS = 24
TOKENIZER_FILE = "word_bpe_49k.json"


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_read(spark, folder, "documents"))
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select(F.col("key").alias("doc_id"), fingerprint.alias("fingerprint"), F.col("component").alias("component_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, its host's record included."""
    return quality.judge(_read(spark, folder, "documents"), ["doc_id"]).select("row.doc_id", *quality.MEASURES, "base_failed", "kept", "host_failure_rate")


def tokenizer_rules(folder: str | None = None) -> str:
    """Content of the tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    encoded = bpe.encode(_read(spark, folder, "documents").select("doc_id", "text"), tokenizer_rules())
    return encoded.select(
        "row.doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements found in every document."""
    return licenses.scan(_read(spark, folder, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation formatted for training, described by what can be read back from the output."""
    formatted = chat.format_branches(chat.as_chains(turns)).withColumn("read", chat.read_turns(F.col("formatted")))
    learned = chat.masked_text(F.col("formatted"), F.col("loss_mask"))
    every_turn = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.withColumn("learned", learned).select(
        F.col("tree").alias("conv_id"),
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(every_turn.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document."""
    found = secrets.scan(_read(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(spans, lambda s: s["kind"] != "guess")
    return found.select("row.doc_id", count("assign"), count("access"), count("hex"), F.sha2(_joined_spans(base).cast("binary"), 256).alias("base_sha256"), _joined_spans(spans).alias("spans"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a shuffled corpus of shards with equal row counts."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    text = F.coalesce("row.text", F.lit(""))
    return sharding.shuffle_into_shards(docs, N_SHARDS).select(
        "row.doc_id", sharding.stored_size(F.col("row.text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the share of their shingles there."""
    return decontaminate.leaked_items(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document; one in seven, by its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = katz.score(_read(spark, folder, "documents"), ~held_out)
    doc_id = F.col("key").alias("doc_id")
    held_out = F.coalesce(F.crc32(F.col("key").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return scores.select(doc_id, held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that occur earlier in the corpus are removed."""
    kept = passages.drop_repeats(_read(spark, folder, "documents"))
    return kept.select(
        F.col("key").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def described_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the longest one, and digests of all runs and of what is left without them."""
    found = periodic.with_periodic_runs(docs.select("doc_id", "text"))
    # Longest first, then the earliest, then the shortest period.
    longest = F.get(F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], b["length"] - a["length"]).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"]).cast("int")), 0)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


#: Host, path and verdict of the rules applied to the crawl.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL filter lets each page in."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_read(spark, folder, "pages"), rules, ["page_id"]).select("row.page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def documents_like_the_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the longer documents, drawn to resemble the benchmark texts."""
    drawn = resampling.resample(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), percent=25)
    return drawn.select(F.col("key").alias("doc_id"), "n_features", "weight", "score", "rank")
