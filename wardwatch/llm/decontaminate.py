"""Finding benchmark items inside training documents.

An item counts as leaked when a document holds at least 80 % of its five-word
shingles. The search is MinHash for containment: of each item, only the few
shingles with the smallest hashes are looked up in the documents. How few
depends on the item's size, so items are put into size classes: an item of n
shingles can lack at most a fifth of them, so one more than that many must
include a shingle that the document holds, and no leak is missed. Whatever the
look-up finds is verified by counting the item's shingles in the document.

Words are runs of ASCII letters, digits and characters beyond ASCII, with ASCII
letters lower-cased, so punctuation and spacing don't hide a leak.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.arrow import limit_batches
from wardwatch.llm.hashing import prefix_sums, scramble, span_hashes, text_blocks, word_spans
from wardwatch.llm.licenses import WORD_BYTES

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Characters of benchmark text that are searched for in one pass over the documents.
BLOCK_CHARS = 32 << 20

FOLD = np.frombuffer(WORD_BYTES, np.uint8)
IS_WORD = np.arange(256) != 32
FILTER_BITS = 22


def _shingles(words: list[bytes], width: int) -> set[bytes]:
    return {b" ".join(words[i : i + width]) for i in range(len(words) - width + 1)}


def _words(text: bytes) -> list[bytes]:
    return [word for word in text.translate(WORD_BYTES).split(b" ") if word]


def _shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words, given the words' hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for i in range(1, width):
        total = total * np.uint64(0x100000001B3) + words[i : n + i]
    return scramble(total)


def lookups_needed(n_shingles: int, containment: float) -> int:
    """How many smallest-hash shingles of an item must be looked up, by its size class.

    Classes end at powers of two; the largest size in the class decides.
    """
    largest = (1 << n_shingles.bit_length()) - 1
    return min(n_shingles, math.floor((1 - containment) * largest + 1e-9) + 1)


@dataclass
class Index:
    """Items to search for: the looked-up hashes by shingle width, and each item's shingles."""

    item_ids: list[int]
    shingles: list[set[bytes]]
    lookups: dict[int, tuple[np.ndarray, np.ndarray]]  # width: sorted hashes, the item of each
    containment: float

    @classmethod
    def build(cls, items: list[tuple[int, str]], containment: float) -> Index:
        ids, shingles, found = [], [], {}
        for item_id, text in items:
            words = _words(text.encode())
            if not words:
                continue
            width = min(SHINGLE_WORDS, len(words))
            data = np.frombuffer(b" ".join(words), np.uint8)
            starts, ends, _ = word_spans(data, np.array([0, len(data)]), IS_WORD)
            hashes = np.unique(_shingle_hashes(span_hashes(prefix_sums(data), starts, ends), width))
            chosen = hashes[: lookups_needed(len(hashes), containment)]
            found.setdefault(width, []).append((chosen, np.full(len(chosen), len(ids))))
            ids.append(item_id)
            shingles.append(_shingles(words, width))
        lookups = {}
        for width, parts in found.items():
            hashes, owners = (np.concatenate(p) for p in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            lookups[width] = hashes[order], owners[order]
        return cls(ids, shingles, lookups, containment)

    def candidates(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """Rows of a text block with items that share a looked-up shingle."""
        data = FOLD[data]
        starts, ends, first_word = word_spans(data, offsets, IS_WORD)
        words = span_hashes(prefix_sums(data), starts, ends)
        for width, (hashes, owners) in self.lookups.items():
            shingles = _shingle_hashes(words, width)
            maybe = np.zeros(1 << FILTER_BITS, bool)
            maybe[hashes >> np.uint64(64 - FILTER_BITS)] = True
            at = np.flatnonzero(maybe[shingles >> np.uint64(64 - FILTER_BITS)])
            left, right = (np.searchsorted(hashes, shingles[at], side) for side in ("left", "right"))
            hit = right > left
            at, left, right = at[hit], left[hit], right[hit]
            rows = np.searchsorted(first_word, at, "right") - 1
            inside = at + width <= first_word[rows + 1]
            yield from {(int(row), int(item)) for row, a, b in zip(rows[inside], left[inside], right[inside]) for item in owners[a:b]}

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """The leaked items of each text, with the share of their shingles that it holds."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, offsets, data in text_blocks(texts):
            words, held = None, {}
            for row, item in sorted(self.candidates(data, offsets)):
                if words is None or words[0] != row:
                    words, held = (row, _words(data[offsets[row] : offsets[row + 1]].tobytes())), {}
                width = min(SHINGLE_WORDS, len(next(iter(self.shingles[item])).split(b" ")))
                if width not in held:
                    held[width] = _shingles(words[1], width)
                share = len(self.shingles[item] & held[width]) / len(self.shingles[item])
                if share >= self.containment:
                    found[first + row].append({"item_id": self.item_ids[item], "containment": share})
        return found


LEAK = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))


def _leaks(text: Column, index) -> Column:
    @F.arrow_udf("array<struct<item_id: bigint, containment: double>>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(index.value.search(texts), LEAK)

    return search(text)


def _indexes(benchmark: DataFrame, containment: float) -> list:
    """The benchmark as broadcast indexes, each over a bounded amount of text."""
    spark = benchmark.sparkSession
    limit_batches(spark)
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = total // BLOCK_CHARS + 1
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        yield spark.sparkContext.broadcast(Index.build([tuple(row) for row in part.collect()], containment))


def leaked_items(docs: DataFrame, benchmark: DataFrame, containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` of every benchmark item found in a document.

    Items without words are never found, documents without words hold nothing,
    and repeated rows on either side give repeated results. A benchmark too
    large for one index is searched block by block, each against all documents.
    """
    found = None
    for index in _indexes(benchmark, containment):
        leaks = docs.select("doc_id", F.explode(_leaks(F.col("text"), index)).alias("leak")).select("doc_id", "leak.*")
        found = leaks if found is None else found.unionAll(leaks)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = MIN_CONTAINMENT) -> DataFrame:
    """The documents in which no benchmark item is found, with their columns as they came."""
    for index in _indexes(benchmark, containment):
        docs = docs.where(F.size(_leaks(F.col("text"), index)) == 0)
    return docs
