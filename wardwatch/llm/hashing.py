"""Hashes of many spans of a text block at once, with numpy.

A block is the UTF-8 text of consecutive rows. The hash of a span is a
polynomial in one random 64-bit number per byte, so the sums up to each byte
give the hash of any span in constant time. Equal spans have equal hashes
wherever they stand; different ones collide about as often as random 64-bit
numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)

_powers = {MULTIPLIER: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; those of a usual block are kept."""
    if len(_powers[base]) >= n:
        return _powers[base][:n]
    factors = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
    factors[0] = 1
    powers = np.cumprod(factors)
    if n <= BLOCK_BYTES + 1:
        _powers[base] = powers
    return powers[:n]


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits; no two numbers give the same."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers_of(MULTIPLIER, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return scramble((sums[ends] - sums[starts]) * _powers_of(INVERSE, len(sums))[starts])


def text_blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, offsets and bytes of each block of whole rows.

    A block holds at most ``most`` bytes, or a single longer text. Null texts
    are empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a block, and the first word of each row.

    ``is_word`` tells for each byte value whether it belongs to words. No word
    runs from one row into the next.
    """
    inside = is_word[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return starts, ends, np.searchsorted(starts, offsets)
