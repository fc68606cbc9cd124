"""Stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period: words one period apart are
equal. It holds at least two periods and twelve words, and no neighbouring word
continues it. Menus, boilerplate and looping model output give long runs.

Every word of a run occurs again one period away, so a word that occurs only
once in a segment of text, or only far from its equals, lies in no run and
splits the segment. Splitting goes on until nothing more splits, which leaves
little of ordinary prose. The segments that survive are scanned lag by lag: a run
of period q holds a word at some multiple of q from the segment's start that
equals the word q later, so a scan of all lags compares about n log n words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.arrow import limit_batches
from wardwatch.llm.hashing import BLOCK_BYTES, prefix_sums, scramble, span_hashes, text_blocks, word_spans

MIN_WORDS = 12
#: Words are whatever stands between spaces and the ASCII controls tab to carriage return.
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
#: Word pairs compared at once.
PAIRS = 1 << 18
#: A text can be made to lose only one word in each round of splitting; the scan takes what is left then.
MAX_ROUNDS = 200
#: Two primes just below 2^32, and a base for each.
PRIMES = (np.uint64(4294967291), np.uint64(4294967279))
BASES = (2718281829, 3141592653)
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; long texts are taken in pieces of whole words."""
    hashes, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK_BYTES, "right")))
        sums = prefix_sums(data[starts[i] : ends[j - 1]])
        hashes[i:j] = span_hashes(sums, starts[i:j] - starts[i], ends[i:j] - starts[i])
        i = j
    return hashes


def surviving_segments(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the segments that may hold runs.

    ``bounds`` are the first words of the texts and the end of the last one.
    """
    n = len(words)
    texts = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    order = np.argsort(scramble(words + scramble(texts)), kind="stable")
    same = (words[order[1:]] == words[order[:-1]]) & (texts[order[1:]] == texts[order[:-1]])
    far = 2 * n + 2
    before, after = np.full(n, far), np.full(n, far)
    gaps = (order[1:] - order[:-1])[same]
    before[order[1:][same]] = gaps
    after[order[:-1][same]] = gaps

    starts, ends, done = bounds[:-1], bounds[1:], []
    for _ in range(MAX_ROUNDS):
        long = ends - starts >= MIN_WORDS
        starts, ends = starts[long], ends[long]
        if not len(starts):
            break
        sizes = ends - starts
        first = np.concatenate([[0], np.cumsum(sizes)])
        place = np.arange(first[-1]) + np.repeat(starts - first[:-1], sizes)
        start, end, half = (np.repeat(x, sizes) for x in (starts, ends, sizes // 2))
        again = ((before[place] <= half) & (place - before[place] >= start)) | ((after[place] <= half) & (place + after[place] < end))
        split = np.add.reduceat(~again, first[:-1]) > 0
        done.append((starts[~split], ends[~split]))
        again &= np.repeat(split, sizes)
        inner = again[1:] & again[:-1] & (start[1:] == start[:-1])
        opens, closes = again.copy(), again.copy()
        opens[1:] &= ~inner
        closes[:-1] &= ~inner
        starts, ends = place[opens], place[closes] + 1
    done.append((starts, ends))
    starts, ends = (np.concatenate(x) for x in zip(*done))
    return starts, ends


class _Equality:
    """Tells whether two stretches of words are equal, by polynomial hashes modulo two primes."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        for prime, base in zip(PRIMES, BASES):
            powers = np.ones(len(words) + 1, np.uint64)
            known, step = 1, np.uint64(base)
            while known < len(powers):
                more = min(known, len(powers) - known)
                powers[known : known + more] = powers[:more] * step % prime
                known, step = known + more, step * step % prime
            sums = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(words % prime * powers[:-1] % prime, out=sums[1:])
            self.sums.append(sums)
            self.powers.append(powers)

    def __call__(self, at: np.ndarray, lag: np.ndarray, length: np.ndarray) -> np.ndarray:
        """True where the ``length`` words from ``at`` equal those ``lag`` words later."""
        equal = np.ones(len(at), bool)
        for prime, sums, powers in zip(PRIMES, self.sums, self.powers):
            here, there = sums[at + length] - sums[at], sums[at + lag + length] - sums[at + lag]
            equal &= here % prime * powers[lag] % prime == there % prime
        return equal


def _reach(fits, most: np.ndarray) -> np.ndarray:
    """The largest number up to ``most`` that fits, for each element; zero always does."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        good = fits(middle)
        low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
    return low


def _pairs(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Start and end of the segment, lag, and first word of every pair to compare."""
    halves = (ends - starts) // 2
    lags_before = np.concatenate([[0], np.cumsum(halves)])
    row = 0
    while row < lags_before[-1]:
        # Lags are numbered through all segments; short lags have most pairs.
        numbers = np.arange(row, min(row + PAIRS // 8, lags_before[-1]))
        segment = np.searchsorted(lags_before, numbers, "right") - 1
        lag = numbers - lags_before[segment] + 1
        counts = (ends[segment] - starts[segment] - 1) // lag
        total = np.cumsum(counts)
        take = max(1, int(np.searchsorted(total, PAIRS, "right")))
        segment, lag, counts, total = segment[:take], lag[:take], counts[:take], total[:take]
        step = np.arange(total[-1]) - np.repeat(total - counts, counts)
        segment, lag = np.repeat(segment, counts), np.repeat(lag, counts)
        yield starts[segment], ends[segment], lag, starts[segment] + step * lag
        row += take


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and periods of all runs, ordered by start and period.

    ``words`` are hashes of the words of several texts, ``bounds`` the first
    word of each text and the end of the last one.
    """
    starts, ends = surviving_segments(words, bounds)
    found = [np.zeros((3, 0), np.int64)]
    equal = _Equality(words) if len(starts) else None
    for start, end, lag, at in _pairs(starts, ends):
        match = words[at] == words[at + lag]
        start, end, lag, at = start[match], end[match], lag[match], at[match]
        # Of several such pairs in one run, only the first is followed up.
        inner = at - lag >= start
        inner[inner] = equal((at - lag)[inner], lag[inner], lag[inner])
        start, end, lag, at = start[~inner], end[~inner], lag[~inner], at[~inner]
        # The run has as many such pairs in a row as it is longer than its lag: half of them on one side of this one.
        half = (np.maximum(MIN_WORDS - lag, lag) + 1) // 2
        near = at + lag + half <= end
        near[near] = equal(at[near], lag[near], half[near])
        behind = ~near & (at - half >= start)
        near[behind] = equal((at - half)[behind], lag[behind], half[behind])
        start, end, lag, at = start[near], end[near], lag[near], at[near]
        back = _reach(lambda k: equal(at - k, lag, k), np.minimum(lag, at - start))
        ahead = _reach(lambda k: equal(at, lag, k), end - lag - at)
        first, last = at - back, at + ahead + lag
        long = last - first >= np.maximum(MIN_WORDS, 2 * lag)
        found.append(np.stack([first[long], last[long], lag[long]]))
    first, last, lag = np.concatenate(found, axis=1)
    # The same stretch also repeats at multiples of its period.
    order = np.lexsort((lag, last, first))
    first, last, lag = first[order], last[order], lag[order]
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (last[1:] != last[:-1])
    first, last, lag = first[new], last[new], lag[new]
    order = np.lexsort((lag, first))
    return first[order], last[order], lag[order]


def _collapse(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of the texts' words that aren't dropped, joined by single spaces."""
    kept = np.flatnonzero(~dropped)
    text = np.searchsorted(bounds, kept, "right") - 1
    edges = np.zeros(len(data) + 2, np.int8)
    edges[starts[kept]] += 1
    edges[ends[kept]] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    # A word that another one follows has white space behind it in its text.
    spaces = ends[kept[:-1][text[1:] == text[:-1]]]
    inside[spaces] = True
    data = data.copy()
    data[spaces] = 0x20
    sizes = np.concatenate([[0], np.cumsum(inside[:-1])])
    return sizes[offsets], data[inside[:-1]]


def _describe(texts: pa.Array) -> Iterator[pa.StructArray]:
    """Number of words, runs and collapsed text of each text, block by block."""
    for _, offsets, data in text_blocks(texts):
        starts, ends, bounds = word_spans(data, offsets, IS_WORD)
        first, last, period = find_runs(word_hashes(data, starts, ends), bounds)
        depth = np.zeros(len(starts) + 1, np.int64)
        np.add.at(depth, first + period, 1)
        np.add.at(depth, last, -1)
        kept_offsets, kept = _collapse(data, offsets, starts, ends, bounds, np.cumsum(depth)[:-1] > 0)
        text = np.searchsorted(bounds, first, "right") - 1
        runs = pa.StructArray.from_arrays([pa.array(first - bounds[text]), pa.array(last - first), pa.array(period)], names=["start", "length", "period"])
        run_offsets = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
        collapsed = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(kept_offsets.astype(np.int64)), pa.py_buffer(kept))
        columns = [pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(run_offsets), runs), collapsed.cast(pa.string())]
        yield pa.StructArray.from_arrays(columns, names=["n_words", "runs", "collapsed"])


def with_periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` packed in the struct ``row``, with ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists start (word number from 0), length and period of every run,
    by start and period. ``collapsed`` has each run's first period only: a word
    is dropped if it lies in any run behind that run's first period. The words
    left are joined by single spaces.

    Null and empty texts have no words and an empty ``collapsed``. Repeated
    rows are scanned one by one; an empty table gives an empty result.
    """
    limit_batches(docs.sparkSession)

    @F.arrow_udf(f"n_words bigint, runs {RUNS}, collapsed string")
    def described(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(_describe(texts)))

    return docs.select(F.struct("*").alias("row"), described(F.col(text)).alias("described")).select("row", "described.*")
