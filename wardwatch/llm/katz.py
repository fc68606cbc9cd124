"""Scoring texts with a Katz backoff model of word pairs.

A pair seen in training has its Good-Turing discounted count as probability. A
pair not seen gets what the discounts freed under its first word, spread over
the words not seen after it in proportion to the single-word model. The backoff
weight of each first word is computed so that all probabilities after it,
unknown words included, add up to one.

Counting and scoring share one shuffle. Every occurrence of a pair goes to the
partition of its second word, where the counts of the word and of the pair are
complete, in packed blocks of a few bytes per word. Very frequent second words
are split over partitions by the first word; their counts are known beforehand.
Only what depends on sums over all partitions (discounts, backoff weights) is
joined in afterwards.

Tokens are the words of the text, ASCII letters lower-cased, and one end mark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.arrow import limit_batches
from wardwatch.llm.hashing import prefix_sums, span_hashes, text_blocks, word_spans
from wardwatch.session import scratch_root

LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_WORD = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
END, START = np.uint64(1), np.uint64(2)
#: Counts up to this one are discounted.
MOST_DISCOUNTED = 5
PART_TOKENS = 4_000_000
#: So many tokens of a part are counted at a time.
SLICE_TOKENS = 400_000
#: A word with a larger share of all tokens is split; so at most this many are.
MOST_SPLIT_WORDS = 400

FOUND = "kind string, word bigint, place bigint, key bigint, tokens bigint, known bigint, unseen bigint, base double, seen double, " + ", ".join(
    f"n{r} bigint" for r in range(1, MOST_DISCOUNTED + 2)
)
FOUND_SCHEMA = pa.schema([
    ("kind", pa.string()), ("word", pa.int64()), ("place", pa.int64()), ("key", pa.int64()), ("tokens", pa.int64()), ("known", pa.int64()), ("unseen", pa.int64()),
    ("base", pa.float64()), ("seen", pa.float64()), *((f"n{r}", pa.int64()) for r in range(1, MOST_DISCOUNTED + 2)),
])


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and the row of each."""
    words, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, offsets, data in text_blocks(texts):
        data = LOWER[data]
        starts, ends, first_word = word_spans(data, offsets, IS_WORD)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))
        tokens = np.full(len(starts) + len(offsets) - 1, END)
        tokens[np.arange(len(starts)) + row] = span_hashes(prefix_sums(data), starts, ends)
        words.append(tokens)
        rows.append(first + np.repeat(np.arange(len(offsets) - 1), np.diff(first_word) + 1))
    return np.concatenate(words), np.concatenate(rows)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = np.unique(token_hashes(batch.column(0))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes. Numbers are stored byte by byte of equal weight, so small ones take little room."""
    head = np.array([len(arrays), *(x for a in arrays for x in (len(a), a.itemsize))], np.int64).tobytes()
    planes = [a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes() for a in arrays]
    raw = head + b"".join(planes)
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(raw, asbytes=True)


def unpack(data: bytes) -> list[np.ndarray]:
    raw = pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)
    n = int.from_bytes(raw[:8], "little")
    sizes = np.frombuffer(raw, np.int64, 2 * n, 8).reshape(n, 2)
    at, arrays = 8 + 16 * n, []
    for length, width in sizes.tolist():
        planes = np.frombuffer(raw, np.uint8, length * width, at).reshape(width, length)
        arrays.append(np.ascontiguousarray(planes.T).view(f"u{width}").ravel())
        at += length * width
    return arrays


def _deal_pairs(n_parts: int, split_words: np.ndarray):
    """Every pair of a batch of texts, packed by the part that counts it."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            second, row = token_hashes(batch.column("text"))
            if not len(second):
                continue
            first = np.concatenate([[START], second[:-1]])
            first[first == END] = START
            by = np.where(np.isin(second, split_words), second ^ (first * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(7)), second)
            part = ((by >> np.uint64(20)) % np.uint64(n_parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            place = np.asarray(batch.column("place"))
            has_key = np.asarray(batch.column("key").is_valid())
            key = np.asarray(batch.column("key").fill_null(0))
            trained = np.asarray(batch.column("trained"))
            names, cuts = np.unique(part[order], return_index=True)
            for name, at in zip(names.tolist(), np.split(order, cuts[1:])):
                seconds, second_at = np.unique(second[at], return_inverse=True)
                at, counts = at[np.argsort(second_at, kind="stable")], np.bincount(second_at)
                firsts, first_at = np.unique(first[at], return_inverse=True)
                rows, row_at = np.unique(row[at], return_inverse=True)
                packed = pack(
                    seconds, counts.astype(np.uint32), firsts, first_at.astype(np.uint32), row_at.astype(np.uint32),
                    place[rows].view(np.uint64), key[rows].view(np.uint64), (has_key[rows] + 2 * trained[rows]).astype(np.uint8),
                )
                yield pa.RecordBatch.from_arrays([pa.array([name], pa.int32()), pa.array([packed], pa.binary())], names=["part", "packed"])

    return deal


def _merged(codes: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One numbering of the distinct values of all blocks, and each code in it."""
    distinct, new = np.unique(np.concatenate(values), return_inverse=True)
    starts = np.cumsum([0, *map(len, values)])
    return distinct, np.concatenate([new[start:][code] for start, code in zip(starts, codes)])


def _rows(kind: str, n: int, **columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([kind] * n, pa.string()) if f.name == "kind" else pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in FOUND_SCHEMA],
        schema=FOUND_SCHEMA,
    )


def count_slice(blocks: list[list[np.ndarray]], split_counts: dict[int, int], sums: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """What a range of second words tells about first words, missing pairs and counts; ``sums`` per text grow."""
    seconds, second = _merged([np.repeat(np.arange(len(b[1])), b[1]) for b in blocks], [b[0] for b in blocks])
    firsts, first = _merged([b[3] for b in blocks], [b[2] for b in blocks])
    starts = np.cumsum([0, *(len(b[5]) for b in blocks)])
    text = np.concatenate([start + b[4].astype(np.int64) for start, b in zip(starts, blocks)])
    place, flags = (np.concatenate([b[i] for b in blocks]) for i in (5, 7))
    trained = (flags >= 2)[text]

    count = np.bincount(second[trained], minlength=len(seconds))
    for word, n in split_counts.items():
        at = np.searchsorted(seconds, np.uint64(word))
        if at < len(seconds) and seconds[at] == word:
            count[at] = n
    pairs, pair = np.unique(second * len(firsts) + first, return_inverse=True)
    times = np.bincount(pair[trained], minlength=len(pairs))

    log_count = np.log10(count + 1.0)[second]
    seen = times[pair]
    exact = np.where(seen > MOST_DISCOUNTED, np.log10(np.maximum(seen, 1)), np.where(seen == 0, log_count, 0.0))
    weights = {"tokens": None, "known": count[second] > 0, "unseen": seen == 0, "base": log_count, "seen": exact}
    for name, weight in (weights | {f"n{r}": seen == r for r in range(1, MOST_DISCOUNTED + 1)}).items():
        sums[name] = sums.get(name, 0) + np.bincount(text, weight, len(place))

    pair_second, pair_first = np.divmod(pairs, len(firsts))
    used = times > 0
    after = lambda weights: np.bincount(pair_first[used], weights[used], len(firsts)).astype(np.int64)
    open_mass = after(count[pair_second] + 1)
    here = open_mass > 0
    yield _rows("first", int(here.sum()), word=firsts[here].view(np.int64), tokens=open_mass[here], **{f"n{r}": after(times == r)[here] for r in range(1, MOST_DISCOUNTED + 1)})
    missing = seen == 0
    wanted, n = np.unique(text[missing] * len(firsts) + first[missing], return_counts=True)
    yield _rows("unseen", len(n), word=firsts[wanted % len(firsts)].view(np.int64), place=place[wanted // len(firsts)].view(np.int64), unseen=n)
    yield _rows("pairs", 1, **{f"n{r}": [int((times == r).sum())] for r in range(1, MOST_DISCOUNTED + 2)})


def count_part(blocks: list[list[np.ndarray]], split_counts: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """Everything one part knows, counted slice by slice; a slice is a range of second words.

    Blocks hold their tokens in the order of the second word, so a slice of the
    words is a slice of the tokens too.
    """
    n_slices = sum(len(b[3]) for b in blocks) // SLICE_TOKENS + 1
    edges = [int(i * (1 << 64) / n_slices) for i in range(1, n_slices)]
    cuts = [[0, *np.searchsorted(b[0], np.array(edges, np.uint64)).tolist(), len(b[0])] for b in blocks]
    tokens_before = [np.concatenate([[0], np.cumsum(b[1])]) for b in blocks]
    sums: dict[str, np.ndarray] = {}
    for i in range(n_slices):
        words = [slice(c[i], c[i + 1]) for c in cuts]
        tokens = [slice(int(t[w.start]), int(t[w.stop])) for t, w in zip(tokens_before, words)]
        if any(t.stop > t.start for t in tokens):
            yield from count_slice([[b[0][w], b[1][w], b[2], b[3][t], b[4][t], *b[5:]] for b, w, t in zip(blocks, words, tokens)], split_counts, sums)
    place, key, flags = (np.concatenate([b[i] for b in blocks]) for i in (5, 6, 7))
    whole = {name: total if name in ("base", "seen") else total.astype(np.int64) for name, total in sums.items()}
    yield _rows("text", len(place), place=place.view(np.int64), key=pa.array(key.view(np.int64), mask=flags % 2 == 0), **whole)


def _count_parts(split_counts: dict[int, int]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, blocks = None, []
        for batch in batches:
            for part, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                if part != name and blocks:
                    yield from count_part(blocks, split_counts)
                    blocks = []
                name = part
                blocks.append(unpack(packed.as_py()))
        if blocks:
            yield from count_part(blocks, split_counts)

    return count


def discounts(seen: list[int]) -> list[float]:
    """Good-Turing factors for counts 1 to ``MOST_DISCOUNTED``, from how many pairs have each count.

    Where a small corpus gives no usable estimate, half a count is taken off.
    """
    k = MOST_DISCOUNTED
    out = []
    for r in range(1, k + 1):
        factor = 0.0
        if seen[0] and seen[r - 1] and (common := (k + 1) * seen[k] / seen[0]) < 1:
            factor = ((r + 1) * seen[r] / (r * seen[r - 1]) - common) / (1 - common)
        out.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return out


def score(docs: DataFrame, trained: Column, key: str = "doc_id", text: str = "text", part_tokens: int = PART_TOKENS) -> DataFrame:
    """``key``, ``held_out``, token counts and log10 probabilities of every text.

    The model learns from the rows where ``trained`` is true. ``base_score`` is
    that of single words with one added to each count, ``score`` that of the
    backoff model. A null text is an end mark alone. Rows are scored one by one,
    so repeated rows and null keys keep their own results.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    folder = scratch_root(spark, "katz")
    trained = F.coalesce(trained, F.lit(True))
    docs = docs.select(F.monotonically_increasing_id().alias("place"), F.col(key).cast("long").alias("key"), trained.alias("trained"), F.col(text).alias("text"))

    docs.where("trained").select("text").mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    split = {row.word % 2**64: row.n for row in words.where(F.col("n") > total / MOST_SPLIT_WORDS).collect()}

    n_parts = total // part_tokens + 1
    dealt = docs.mapInArrow(_deal_pairs(n_parts, np.array(list(split), np.uint64)), "part int, packed binary")
    counted = dealt.repartition(n_parts, "part").sortWithinPartitions("part").mapInArrow(_count_parts(split), FOUND)
    counted.write.parquet(f"{folder}/pairs")
    found = spark.read.schema(FOUND).parquet(f"{folder}/pairs")

    ranks = range(1, MOST_DISCOUNTED + 1)
    seen = found.where("kind = 'pairs'").agg(*(F.coalesce(F.sum(f"n{r}"), F.lit(0)) for r in range(1, MOST_DISCOUNTED + 2))).first()
    factors = discounts(list(seen))
    mass = total + distinct + 1

    # One count is set aside under every first word, so that unseen words keep some room under any.
    freed = sum((F.sum(f"n{r}") * F.lit(r * (1 - d)) for r, d in zip(ranks, factors)), F.lit(1.0))
    weights = found.where("kind = 'first'").groupBy("word").agg(F.log10(freed / (1 - F.sum("tokens") / mass)).alias("weight"))
    unseen = found.where("kind = 'unseen'").select("word", "place", "unseen").join(weights, "word", "left")
    backoff = unseen.groupBy("place").agg(F.sum(F.col("unseen") * F.coalesce("weight", F.lit(0.0))).alias("backoff"))

    sums = found.where("kind = 'text'").groupBy("place", "key").agg(*(F.sum(c).alias(c) for c in ("tokens", "known", "unseen", "base", "seen", *(f"n{r}" for r in ranks))))
    discounted = sum((F.col(f"n{r}") * F.lit(math.log10(r * d)) for r, d in zip(ranks, factors)), F.lit(0.0))
    pair_score = F.col("seen") + discounted - F.col("base") - F.col("unseen") * math.log10(mass) + F.coalesce("backoff", F.lit(0.0))
    return sums.join(backoff, "place", "left").select(
        "key", F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("tokens") * math.log10(mass)).alias("base_score"), pair_score.alias("score"),
    )
