"""Quality rules judged per document and per host.

Every document is measured on its own text. Rule failures are then added up per
host (the publisher or domain a document comes from), each host's failure rate
is shrunk towards the corpus rate with a beta prior estimated from all hosts,
and hosts whose shrunk rate is too high lose all their documents.

Words are runs of characters other than the space and the ASCII controls tab to
carriage return. A null text has no words. Only Spark SQL functions run here.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.session import scratch_root

WHITESPACE = " \t\n\u000b\f\r"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SYMBOL_PERCENT = 10
#: Characters per word on average. Compounds make German words long.
WORD_LENGTHS = (3, 12)
#: Scripts written without spaces, where a word is a whole clause.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"
RULES = ("too_short", "too_repetitive", "too_symbolic", "repeats_lines", "odd_words")
MAX_HOST_FAILURE = 0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def measure(texts: DataFrame, text: str) -> DataFrame:
    """Replace the column ``text`` by the five measures of it, ``n_lines`` and ``unspaced``.

    Lines without words don't count. ``unspaced`` is true for long words that
    mostly consist of characters of scripts written without spaces.

    ``n_repeat_words`` counts the words covered by a five-word window that
    occurs at least twice in the text. Windows are compared by 64-bit hash; only
    texts in which some hash repeats are looked at more closely.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: _trimmed(line) != "")
    split = (
        texts.withColumn("_lines", lines)
        .withColumn("_words", F.when(_trimmed(body) == "", F.array().cast("array<string>")).otherwise(F.split(_trimmed(body), r"[\x09-\x0D\x20]+")))
        .withColumn("n_symbols", F.regexp_count(body, F.lit(SYMBOLS)).cast("long"))
        .drop(text)
    )
    words, hashes, ordered, starts = (F.col(c) for c in ("_words", "_hashes", "_ordered", "_starts"))

    def window_hash(word: Column, i: Column) -> Column:
        return F.xxhash64(word, *(F.get(words, i + k) for k in range(1, WINDOW)))

    def same_window(i: Column, window: Column) -> Column:
        return F.coalesce(F.get(ordered, i)["h"] == window["h"], F.lit(False))

    def newly_covered(start: Column, i: Column) -> Column:
        return F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - start, F.lit(WINDOW))).cast("long")

    hashed = split.select(
        *(c for c in split.columns if c not in ("_lines", "_words")),
        F.size("_words").cast("long").alias("n_words"),
        F.array_join("_words", "").alias("_joined"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(words) >= WINDOW, F.transform(F.slice(words, F.lit(1), F.size(words) - (WINDOW - 1)), window_hash)).alias("_hashes"),
    )
    long_words = F.col("word_chars") > WORD_LENGTHS[1] * F.col("n_words")
    hashed = hashed.withColumn("unspaced", F.when(long_words, 2 * F.regexp_count("_joined", F.lit(UNSPACED)) > F.col("word_chars")).otherwise(False)).drop("_joined")
    repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return (
        hashed.withColumn("_ordered", F.when(repeats, F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .drop("_hashes")
        .withColumn(
            "_starts",
            F.sort_array(F.transform(F.filter(ordered, lambda w, i: same_window(i - 1, w) | same_window(i + 1, w)), lambda w: w["i"])),
        )
        .drop("_ordered")
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(F.transform(starts, newly_covered), F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0)).cast("long"))
        .drop("_starts")
    )


def host_rates(measured: DataFrame) -> DataFrame:
    """Documents, failures per rule and shrunk failure rate of each non-null ``host``.

    The beta prior's mean is the corpus failure rate. Its weight comes from how
    much the hosts' own rates vary: hosts that all fail alike get a heavy prior,
    so that a small host is judged by the corpus rather than by a few documents.
    """
    hosts = (
        measured.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            *(F.count_if(rule).alias(f"n_{rule}") for rule in RULES),
            F.count_if("failed").alias("n_failed"),
        )
    )
    overall = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.var_samp(F.col("n_failed") / F.col("n_docs")).alias("spread"),
    ).first()
    mean = overall["mean"] or 0.0
    spread = overall["spread"] or 0.0
    weight = max(1.0, min(1e6, mean * (1 - mean) / spread - 1)) if spread > 0 else 1e6 if mean in (0.0, 1.0) else 1.0
    return hosts.withColumn("host_failure_rate", (F.col("n_failed") + F.lit(mean * weight)) / (F.col("n_docs") + F.lit(weight)))


def judge(docs: DataFrame, carry: list[str], text: str = "text", host: str = "source", max_host_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """One row per document: the struct ``row`` of the ``carry`` columns, the measures and the verdicts.

    ``base_failed`` is true for fewer than ten words or when over a fifth of the
    words lie in repeated windows. A document fails if that is so, if it has more
    than one symbol per ten words, if over a third of its lines repeat earlier
    ones, or if its words are very short or long on average. ``kept`` is false
    for documents that fail and for every document of a host whose shrunk failure
    rate exceeds ``max_host_failure``. A document without a host is judged by its
    text alone.
    Repeated rows are judged one by one; an empty table gives an empty result.

    The measures are stored once in the shared scratch folder, since the host
    rates must be complete before any document can be judged.
    """
    spark = docs.sparkSession
    folder = scratch_root(spark, "quality")
    n_words, n_repeat, word_chars = F.col("n_words"), F.col("n_repeat_words"), F.col("word_chars")
    shortest, longest = WORD_LENGTHS
    measured = measure(docs.select(F.struct(*carry).alias("row"), F.col(host).alias("host"), F.col(text).alias("body")), "body")
    measured = measured.withColumn("too_short", n_words < MIN_WORDS).withColumn("too_repetitive", 100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    measured = (
        measured.withColumn("too_symbolic", 100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * n_words)
        .withColumn("repeats_lines", 3 * F.col("n_dup_lines") > F.col("n_lines"))
        .withColumn("odd_words", (word_chars < shortest * n_words) | ((word_chars > longest * n_words) & ~F.col("unspaced")))
        .withColumn("base_failed", F.col("too_short") | F.col("too_repetitive"))
    )
    measured.withColumn("failed", reduce(or_, map(F.col, RULES))).write.parquet(f"{folder}/measured")
    stored = spark.read.parquet(f"{folder}/measured")
    host_rates(stored).write.parquet(f"{folder}/hosts")
    hosts = spark.read.parquet(f"{folder}/hosts").select("host", "host_failure_rate")
    host_failed = F.coalesce(F.col("host_failure_rate") > max_host_failure, F.lit(False))
    return stored.join(hosts, "host", "left").select(
        "row", *MEASURES, "base_failed", (~F.col("failed") & ~host_failed).alias("kept"), "host_failure_rate"
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns as they came."""
    return judge(docs, docs.columns).where("kept").select("row.*")
