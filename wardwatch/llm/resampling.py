"""Importance resampling: draw documents so that they resemble a target corpus.

Runs of one and two words are hashed into a fixed number of buckets and counted
in the documents and in the target. A bucket's gain is the log of how much more
frequent it is in the target; a document's weight is the mean gain of its
features. Adding Gumbel noise to the weights and taking the highest scores draws
without replacement in proportion to the weights.

The lowest score that is still drawn is found without sorting the corpus. Every
partition reports the median of its remaining keys; the median of these medians,
each weighted by its partition's number of keys, has at least a quarter of all
remaining keys on either side, so every pass discards that share, whatever the
scores look like. Only the winners are sorted, to rank them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.arrow import limit_batches
from wardwatch.llm.hashing import text_blocks, word_spans
from wardwatch.session import scratch_root

BUCKETS = 10_000
MIN_WORDS = 20
SEED = 7
#: Words of digits, small letters and whatever isn't ASCII, once A-Z are lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Longer words are hashed one by one, shorter ones together.
SHORT_WORD = 32
CRC_TABLE = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)


def crc32_onwards(crcs: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each word's bytes appended to what ``crcs`` already cover; zero covers nothing."""
    state, lengths = ~crcs, ends - starts
    order = np.argsort(np.minimum(lengths, SHORT_WORD + 1), kind="stable")
    firsts = np.searchsorted(lengths[order], np.arange(SHORT_WORD + 2), "right") if len(order) else np.zeros(SHORT_WORD + 2, np.int64)
    long = order[int(firsts[SHORT_WORD]) :]
    for i in range(SHORT_WORD):
        words = order[int(firsts[i]) : int(firsts[SHORT_WORD])]
        if not len(words):
            break
        old = state[words]
        state[words] = CRC_TABLE[(old ^ data[starts[words] + i]) & 0xFF] ^ (old >> np.uint32(8))
    crcs_out = ~state
    for word in long.tolist():
        crcs_out[word] = zlib.crc32(data[starts[word] : ends[word]].tobytes(), int(crcs[word]))
    return crcs_out


def features(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word of each text, bucket of each word, bucket of each word with the one before it, and where the latter exist."""
    data = LOWER[data]
    starts, ends, bounds = word_spans(data, offsets, IS_WORD)
    single = crc32_onwards(np.zeros(len(starts), np.uint32), data, starts, ends)
    paired = np.ones(len(starts), bool)
    paired[bounds[:-1][bounds[:-1] < len(starts)]] = False
    second = np.flatnonzero(paired)
    state = ~single[second - 1]
    spaced = ~(CRC_TABLE[(state ^ 0x20) & 0xFF] ^ (state >> np.uint32(8)))
    pairs = np.zeros(len(starts), np.int64)
    pairs[second] = crc32_onwards(spaced, data, starts[second], ends[second]) % buckets
    return bounds, (single % buckets).astype(np.int64), pairs, paired


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task adds up its own texts first."""
    limit_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, offsets, data in text_blocks(batch.column(0)):
                _, single, pairs, paired = features(data, offsets, buckets)
                counts += np.bincount(single, minlength=buckets) + np.bincount(pairs[paired], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in docs.select(text).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more frequent each bucket is in the target, rounded down."""
    n, corpus_total, target_total = len(corpus), float(corpus.sum()), float(target.sum())
    gains = [math.floor(1000 * math.log((t + 1.0) * (corpus_total + n) / ((s + 1.0) * (target_total + n)))) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array(gains, np.int64)


def _weighed(gains: np.ndarray):
    """Words, features and mean gain of each text."""

    @F.arrow_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((3, 0), np.int64)]
        for _, offsets, data in text_blocks(texts):
            bounds, single, pairs, paired = features(data, offsets, len(gains))
            worth = np.concatenate([[0], np.cumsum(gains[single] + np.where(paired, gains[pairs], 0))])
            n_words = np.diff(bounds)
            n_features = np.maximum(2 * n_words - 1, 0)
            parts.append(np.stack([n_words, n_features, (worth[bounds[1:]] - worth[bounds[:-1]]) // np.maximum(n_features, 1)]))
        return pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(parts, axis=1))), names=["n_words", "n_features", "weight"])

    return weigh


def gumbel_noise(key: Column, seed: int = SEED) -> Column:
    """Thousandths of Gumbel noise that depends on the seed and key alone, rounded down."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


# Highest score first, then the smallest key, then the row stored first.
ORDER = ("rest", "key", "place")


def _median(keys: np.ndarray) -> list[int | None]:
    """Number of the keys (columns in the order of their rows) and the middle one."""
    if not keys.shape[1]:
        return [0, None, None, None]
    return [keys.shape[1], *keys[:, np.lexsort(keys[::-1])[(keys.shape[1] - 1) // 2]].tolist()]


def _before(keys: np.ndarray, pivot: tuple[int, ...]) -> np.ndarray:
    """Which keys come no later than the pivot."""
    a, b, c = keys
    return (a < pivot[0]) | ((a == pivot[0]) & ((b < pivot[1]) | ((b == pivot[1]) & (c <= pivot[2]))))


def _partition_medians(low: tuple[int, ...] | None, pivot: tuple[int, ...] | None, high: tuple[int, ...] | None):
    """Numbers and medians of a partition's keys after ``low`` up to ``pivot``, and after that up to ``high``."""

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros((3, 0), np.int64)]
        for batch in batches:
            keys = np.stack([np.asarray(batch.column(i)) for i in range(3)])
            inside = np.ones(keys.shape[1], bool)
            if low:
                inside &= ~_before(keys, low)
            if high:
                inside &= _before(keys, high)
            held.append(keys[:, inside])
        keys = np.concatenate(held, axis=1)
        early = _before(keys, pivot) if pivot else np.zeros(keys.shape[1], bool)
        sides = [_median(keys[:, early]), _median(keys[:, ~early])]
        yield pa.RecordBatch.from_pylist([dict(zip(("late", "n", *ORDER), (i, *side))) for i, side in enumerate(sides) if side[0]], pa.schema([(c, pa.int64()) for c in ("late", "n", *ORDER)]))

    return medians


def cutoff(keys: DataFrame, wanted: int) -> tuple[int, int, int] | None:
    """The ``wanted``-th key in order; None if none is wanted. ``keys`` has the numbers ``rest``, ``key`` and ``place``.

    Each pass returns one or two medians per partition to the driver. The
    weighted median of them splits the remaining keys; the side without the
    wanted one is discarded.
    """
    if wanted < 1:
        return None
    low = pivot = high = None
    schema = ", ".join(f"{c} bigint" for c in ("late", "n", *ORDER))
    while True:
        remaining = keys.select(*ORDER)
        if low:
            remaining = remaining.where(F.col("rest") >= low[0])
        if high:
            remaining = remaining.where(F.col("rest") <= high[0])
        sides: list[list[tuple]] = [[], []]
        for late, n, *key in remaining.mapInArrow(_partition_medians(low, pivot, high), schema).collect():
            sides[late].append((tuple(key), n))
        early = sum(n for _, n in sides[0])
        if wanted <= early:
            medians, high = sorted(sides[0]), pivot
        else:
            medians, low, wanted = sorted(sides[1]), pivot or low, wanted - early
        total, seen = sum(n for _, n in medians), 0
        if total == 1:
            return medians[0][0]
        for pivot, n in medians:
            seen += n
            if 2 * seen >= total:
                break


def resample(docs: DataFrame, target: DataFrame, percent: int, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """``key``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with ``min_words`` words, ``percent`` per cent are drawn
    and ranked from 1, highest score first, ties by the smaller key. The others
    have a null ``rank``. ``target`` holds the texts to resemble in the column ``text``.

    Null and empty texts have no features and weight zero. A document with a
    null key has no score and is never drawn. Repeated rows count and are drawn
    one by one; an empty table gives an empty result, and with an empty target
    rare words weigh most.
    """
    spark = docs.sparkSession
    folder = scratch_root(spark, "resampling")
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, "text", buckets))
    weighed = docs.select(F.col(key).alias("key"), _weighed(gains)(F.col(text)).alias("w")).select("key", "w.*")
    weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("key"))).withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores").withColumn("rest", -F.col("score"))

    eligible = (F.col("n_words") >= min_words) & F.col("key").isNotNull()
    last = cutoff(scores.where(eligible), scores.where(eligible).count() * percent // 100)
    wins = eligible & (F.struct(*ORDER) <= F.struct(*(F.lit(v).cast("long") for v in last))) if last else F.lit(False)

    # Rows are numbered within the ranges that sorting deals them into; the ranges before add to that.
    scores.where(wins).orderBy(*ORDER).withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/winners")
    winners = spark.read.parquet(f"{folder}/winners").withColumn("range", F.shiftright("at", 33))
    before, offsets = 0, []
    for row in winners.groupBy("range").count().orderBy("range").collect():
        offsets.append((row["range"], before))
        before += row["count"]
    offsets = F.broadcast(spark.createDataFrame(offsets, "range bigint, before bigint"))
    rank = F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("before") + 1
    columns = ["key", "n_words", "n_features", "weight", "score"]
    drawn = winners.join(offsets, "range").select(*columns, rank.alias("rank"))
    return drawn.unionAll(scores.where(~F.coalesce(wins, F.lit(False))).select(*columns, F.lit(None).cast("long").alias("rank")))
