"""Removing passages that occur earlier in the corpus, byte by byte.

Every byte that lies in a string of 100 bytes which also starts earlier is
removed: in a document of smaller id, or earlier in the same one.

Each 100-byte string has an anchor: the 32 bytes in it with the smallest hash,
the first of equals. Equal strings have equal anchors, so it is enough to
compare the surroundings of equal anchors. A first pass over the texts finds
which anchors occur more than once, and which of them in different surroundings,
and notes them in bit filters of fixed size. A second pass sends the places of
repeated anchors to the partition of the anchor, with a hash of what surrounds
them; the bytes themselves go along only where surroundings differ. There a
run-length index over the distinct surroundings streams out all long matches,
and the earliest place of each string is kept.

An anchor with very many surroundings, such as a common short line, would fill
one partition. Its strings are compared by the hash of all their 100 bytes
instead and go to the partition of that hash, only the earliest of each block of
texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.arrow import limit_batches
from wardwatch.llm.hashing import prefix_sums, scramble, span_hashes, text_blocks
from wardwatch.llm.katz import pack, unpack
from wardwatch.llm.runindex import RunIndex
from wardwatch.session import scratch_root

LENGTH = 100
ANCHOR = 32
#: log2 of the bits of each anchor filter: 8 MB. If very many anchors repeat, more surroundings are compared, with the same result.
FILTER_BITS = 26
PART_BYTES = 16 << 20
INDEX_BYTES = 1 << 19
#: An anchor with more surroundings than this, about four indexes full, has its strings dealt out one by one.
MOST_SURROUNDINGS = 4 * INDEX_BYTES // (2 * LENGTH - ANCHOR)
#: Arrays in a packed block of single strings; a block of surroundings has more.
STRING_ARRAYS = 6
SPAN = "key bigint, digest bigint, start bigint, end bigint"


def anchored_stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each anchor of a text block, start and end of the strings it anchors, and their row."""
    n = len(data) - LENGTH + 1
    empty = np.zeros(0, np.int64)
    if n <= 0:
        return empty.view(np.uint64), empty, empty, empty
    sums = prefix_sums(data)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(sums, at, at + ANCHOR)
    smallest = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width, most = 1, LENGTH - ANCHOR + 1
    while 2 * width <= most:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    anchor = (np.minimum(smallest[:n], smallest[most - width :][:n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    whole = np.arange(n) + LENGTH <= offsets[row + 1]
    anchor, row, start = anchor[whole], row[whole], np.flatnonzero(whole)
    if not len(start):
        return empty.view(np.uint64), empty, empty, empty
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])))
    last = np.append(new[1:], len(start)) - 1
    # Anchors have small hashes; scrambled again, they spread evenly over parts and filter bits.
    return scramble(hashes[anchor[new]]), start[new], start[last] + LENGTH, row[new]


def _parted(hashes: np.ndarray, part_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places of the hashes that belong to each part; a part is a range of hashes."""
    part = (hashes >> np.uint64(64 - part_bits)).astype(np.int32) if part_bits else np.zeros(len(hashes), np.int32)
    order = np.argsort(part, kind="stable")
    names, cuts = np.unique(part[order], return_index=True)
    yield from zip(names.tolist(), np.split(order, cuts[1:]) if len(names) else [])


def _packed(name: int, *arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([name], pa.int32()), pa.array([pack(*arrays)], pa.binary())], names=["part", "packed"])


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[list[np.ndarray]]]]:
    name, blocks = None, []
    for batch in batches:
        for part, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            if part != name and blocks:
                yield name, blocks
                blocks = []
            name = part
            blocks.append(unpack(packed.as_py()))
    if blocks:
        yield name, blocks


def _deal_anchors(part_bits: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((2, 0), np.uint64)]
            for _, offsets, data in text_blocks(batch.column(0)):
                hashes, start, end, _ = anchored_stretches(data, offsets)
                found.append(np.stack([hashes, span_hashes(prefix_sums(data), start, end)]))
            hashes, content = np.concatenate(found, axis=1)
            content, one, n = np.unique(content, return_index=True, return_counts=True)
            hashes = hashes[one]
            for part, at in _parted(hashes, part_bits):
                yield _packed(part, hashes[at], content[at], np.minimum(n[at], 2).astype(np.uint8))

    return deal


def _repeated_anchors(part_bits: int, most: int):
    """Both filters' bits for one part's range of hashes: anchors that occur twice, and in different surroundings.

    Anchors with over ``most`` surroundings are listed too.
    """

    def filter_bits(part: int, hashes: np.ndarray) -> bytes:
        bits = np.zeros(1 << (FILTER_BITS - part_bits), bool)
        bits[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64) - (part << (FILTER_BITS - part_bits))] = True
        return np.packbits(bits).tobytes()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, blocks in _by_part(batches):
            hashes, content, n = (np.concatenate([b[i] for b in blocks]) for i in range(3))
            _, one = np.unique(content, return_index=True)
            anchors, at = np.unique(hashes, return_inverse=True)
            twice = filter_bits(part, anchors[np.bincount(at, n) > 1])
            surroundings = np.bincount(at[one])
            varied = filter_bits(part, anchors[surroundings > 1])
            common = anchors[surroundings > most].tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), *(pa.array([x], pa.binary()) for x in (twice, varied, common))], names=["part", "twice", "varied", "common"]
            )

    return find


def _is_set(bits: bytes, hashes: np.ndarray) -> np.ndarray:
    bit = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (np.frombuffer(bits, np.uint8)[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(bool)


def _places(key: np.ndarray, digest: np.ndarray, text: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Numbers in the order of the corpus: by text (its key, then its digest), then by start."""
    by_text = np.lexsort((digest, key))
    changed = np.append(0, (np.diff(key[by_text]) != 0) | (np.diff(digest[by_text]) != 0))
    number = np.empty(len(key), np.int64)
    number[by_text] = np.cumsum(changed)
    return (number[text] << 32) + start


def _starts_earlier(strings: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether each string, given by its hash, also stands at an earlier place."""
    names, which = np.unique(strings, return_inverse=True)
    earliest = np.full(len(names), np.iinfo(np.int64).max)
    np.minimum.at(earliest, which, place)
    return place > earliest[which]


def _deal_strings(part_bits: int, sums: np.ndarray, offsets: np.ndarray, key: np.ndarray, digest: np.ndarray, start: np.ndarray, end: np.ndarray, row: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The strings in some stretches of a text block: the earliest of equal ones by the part of its hash, the others as spans."""
    n = end - start - LENGTH + 1
    at = np.repeat(start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    text = np.repeat(row, n)
    strings, begin = span_hashes(sums, at, at + LENGTH), at - offsets[text]
    repeated = _starts_earlier(strings, _places(key, digest, text, begin))

    def packed(part: int, strings: np.ndarray, text: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
        rows, row_at = np.unique(text, return_inverse=True)
        return _packed(part, strings, row_at.astype(np.uint32), begin.astype(np.uint64), stop.astype(np.uint64), key[rows].view(np.uint64), digest[rows].view(np.uint64))

    later = np.flatnonzero(repeated)
    if len(later):
        first = np.flatnonzero(np.append(True, np.diff(at[later]) != 1) | np.append(True, np.diff(text[later]) != 0))
        last = np.append(first[1:], len(later)) - 1
        part = int(strings[later[0]] >> np.uint64(64 - part_bits)) if part_bits else 0
        yield packed(part, strings[:0], text[later[first]], begin[later[first]], begin[later[last]] + LENGTH)
    _, one = np.unique(strings[~repeated], return_index=True)
    one = np.flatnonzero(~repeated)[one]
    for part, chosen in _parted(strings[one], part_bits):
        chosen = one[chosen]
        yield packed(part, strings[chosen], text[chosen], begin[chosen], begin[chosen] + LENGTH)


def earlier_strings(blocks: list[list[np.ndarray]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, start and end of the strings dealt to one part that start earlier elsewhere, and of the spans found before."""
    blocks = [[b[0], b[1].astype(np.int64), *(a.view(np.int64) for a in b[2:])] for b in blocks]
    for _, text, start, end, key, digest in (b for b in blocks if not len(b[0])):
        yield key[text], digest[text], start, end
    blocks = [b for b in blocks if len(b[0])]
    if blocks:
        first_text = np.cumsum([0, *(len(b[4]) for b in blocks)])
        text = np.concatenate([n + b[1] for n, b in zip(first_text, blocks)])
        strings, start, end, key, digest = (np.concatenate([b[i] for b in blocks]) for i in (0, 2, 3, 4, 5))
        later = _starts_earlier(strings, _places(key, digest, text, start))
        yield key[text[later]], digest[text[later]], start[later], end[later]


def _deal_stretches(part_bits: int, filters):
    """The surroundings of repeated anchors; within a block of texts, equal ones are sent once with all their places."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice, varied, common = filters.value
        for batch in batches:
            key = np.asarray(batch.column("key").fill_null(np.iinfo(np.int64).max))
            digest = np.asarray(batch.column("digest"))
            for first, offsets, data in text_blocks(batch.column("text")):
                hashes, start, end, row = anchored_stretches(data, offsets)
                here = np.flatnonzero(_is_set(twice, hashes))
                if not len(here):
                    continue
                hashes, start, end, row = hashes[here], start[here], end[here], row[here]
                sums = prefix_sums(data)
                split = np.isin(hashes, common)
                if split.any():
                    rows = slice(first, first + len(offsets) - 1)
                    yield from _deal_strings(part_bits, sums, offsets, key[rows], digest[rows], start[split], end[split], row[split])
                    hashes, start, end, row = hashes[~split], start[~split], end[~split], row[~split]
                content = span_hashes(sums, start, end)
                for part, at in _parted(hashes, part_bits):
                    _, one, which = np.unique(content[at], return_index=True, return_inverse=True)
                    one = at[one]
                    length = end[one] - start[one]
                    sent = np.where(_is_set(varied, hashes[one]), length, 0)
                    within = np.arange(sent.sum()) - np.repeat(np.cumsum(sent) - sent, sent)
                    rows, row_at = np.unique(row[at], return_inverse=True)
                    yield _packed(
                        part, hashes[one], content[one], length.astype(np.uint32), data[np.repeat(start[one], sent) + within],
                        which.astype(np.uint32), row_at.astype(np.uint32), (start[at] - offsets[row[at]]).astype(np.uint64),
                        key[first + rows].view(np.uint64), digest[first + rows].view(np.uint64), (sent > 0).astype(np.uint8),
                    )

    return deal


def earlier_spans(blocks: list[list[np.ndarray]]) -> tuple[np.ndarray, ...]:
    """Text (key and digest), start and end of what starts earlier elsewhere, among one part's surroundings."""
    anchor, content, length, data = (np.concatenate([b[i] for b in blocks]) for i in range(4))
    sent = length * np.concatenate([b[9] for b in blocks])
    first_byte = np.cumsum(sent, dtype=np.int64) - sent
    n_contents, n_texts = (np.cumsum([0, *(len(b[i]) for b in blocks)]) for i in (0, 7))
    which = np.concatenate([n + b[4].astype(np.int64) for n, b in zip(n_contents, blocks)])
    text = np.concatenate([n + b[5].astype(np.int64) for n, b in zip(n_texts, blocks)])
    start = np.concatenate([b[6] for b in blocks]).astype(np.int64)
    key, digest = (np.concatenate([b[i] for b in blocks]).view(np.int64) for i in (7, 8))

    place = _places(key, digest, text, start)

    # Equal surroundings from different batches become one; its earliest place counts.
    _, one, same = np.unique(content, return_index=True, return_inverse=True)
    which = same[which]
    earliest = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(earliest, which, place)
    anchor, length, first_byte = anchor[one], length[one].astype(np.int64), first_byte[one]

    later = place > earliest[which]
    spans = [(text[later], start[later], start[later] + length[which[later]])]
    holder = np.empty(len(one), np.int64)
    holder[which[~later]] = text[~later]

    # What is left: strings inside the earliest of some surroundings that other surroundings hold earlier.
    order = np.argsort(anchor, kind="stable")
    groups = np.flatnonzero(np.append(True, np.diff(anchor[order]) != 0)) if len(order) else order
    sizes = np.diff(np.append(groups, len(order)))
    order = order[np.repeat(sizes > 1, sizes)]
    groups = np.flatnonzero(np.append(True, np.diff(anchor[order]) != 0)) if len(order) else order
    filled = np.cumsum(length[order])
    at = 0
    while at < len(order):
        full = np.searchsorted(filled, (filled[at - 1] if at else 0) + INDEX_BYTES, "right")
        cut = np.searchsorted(groups, full, "right") - 1
        stop = int(groups[cut]) if groups[cut] > at else int(groups[cut + 1]) if cut + 1 < len(groups) else len(order)
        stop = len(order) if full >= len(order) else stop
        chosen = order[at:stop]
        at = stop
        size = length[chosen]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        name = RunIndex.build(data[np.repeat(first_byte[chosen], size) + within], size).classes(LENGTH)
        here = np.repeat(earliest[chosen], size) + within
        best = np.full(len(name), np.iinfo(np.int64).max)
        np.minimum.at(best, name, here)
        repeated = np.flatnonzero(best[name] < here)
        owner = np.repeat(chosen, size)[repeated]
        begins = np.append(True, (np.diff(repeated) != 1) | (np.diff(owner) != 0)) if len(repeated) else np.zeros(0, bool)
        begin = np.flatnonzero(begins)
        last = np.append(begin[1:], len(repeated)) - 1 if len(begin) else begin
        begin_at = (here[repeated[begin]] & 0xFFFFFFFF).astype(np.int64)
        spans.append((holder[owner[begin]], begin_at, begin_at + repeated[last] - repeated[begin] + LENGTH))
    text, start, end = (np.concatenate(x) for x in zip(*spans))
    return key[text], digest[text], start, end


def _find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, blocks in _by_part(batches):
        strings = [b for b in blocks if len(b) == STRING_ARRAYS]
        stretches = [b for b in blocks if len(b) != STRING_ARRAYS]
        for key, *rest in chain(earlier_strings(strings), [earlier_spans(stretches)] if stretches else []):
            yield pa.RecordBatch.from_arrays([pa.array(key, mask=key == np.iinfo(np.int64).max), *map(pa.array, rest)], names=["key", "digest", "start", "end"])


KEPT = "n_bytes bigint, kept binary, removed array<struct<start: bigint, end: bigint>>"


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text, and the maximal stretches taken out."""
    out = []
    for text, found in zip(texts, spans):
        data, removed = (text.as_py() or "").encode(), []
        for span in sorted((s["start"], s["end"]) for s in found.as_py() or ()):
            if removed and span[0] <= removed[-1]["end"]:
                removed[-1]["end"] = max(removed[-1]["end"], span[1])
            else:
                removed.append({"start": span[0], "end": span[1]})
        edges = [0, *(x for s in removed for x in (s["start"], s["end"])), len(data)]
        out.append({"n_bytes": len(data), "kept": b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), "removed": removed})
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("kept", pa.binary()), ("removed", pa.list_(span))]))


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", part_bytes: int = PART_BYTES, most_surroundings: int = MOST_SURROUNDINGS) -> DataFrame:
    """``key``, ``n_bytes``, ``kept`` (what is left, as bytes) and ``removed`` (stretches) of every document.

    Documents are ordered by key, null last. Rows with the same key and text
    are one document and all get its result; rows that share a key but not a
    text are ordered by a hash of it. Null texts are empty, and texts under 100
    bytes are kept whole.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    folder = scratch_root(spark, "passages")
    body = F.coalesce(F.col(text), F.lit(""))
    docs = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(body).alias("digest"), body.alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = min(20, (total // part_bytes).bit_length())
    n_parts = 1 << part_bits

    anchors = docs.select("text").mapInArrow(_deal_anchors(part_bits), "part int, packed binary")
    repeated = anchors.repartition(n_parts, "part").sortWithinPartitions("part").mapInArrow(
        _repeated_anchors(part_bits, most_surroundings), "part int, twice binary, varied binary, common binary"
    )
    twice, varied = (bytearray(1 << (FILTER_BITS - 3)) for _ in range(2))
    size, common = len(twice) >> part_bits, []
    for row in repeated.collect():
        twice[row.part * size : (row.part + 1) * size] = row.twice
        varied[row.part * size : (row.part + 1) * size] = row.varied
        common.append(bytes(row.common))
    filters = spark.sparkContext.broadcast((bytes(twice), bytes(varied), np.frombuffer(b"".join(common), np.uint64)))

    stretches = docs.mapInArrow(_deal_stretches(part_bits, filters), "part int, packed binary")
    spans = stretches.repartition(n_parts, "part").sortWithinPartitions("part").mapInArrow(_find_spans, SPAN)
    spans.write.parquet(f"{folder}/spans")
    spans = spark.read.parquet(f"{folder}/spans").distinct().groupBy("key", "digest").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    spans = spans.select(F.col("key").alias("k"), F.col("digest").alias("d"), "spans")
    joined = docs.join(spans, F.col("key").eqNullSafe(F.col("k")) & (F.col("digest") == F.col("d")), "left")
    return joined.select("key", F.arrow_udf(_cut, KEPT)("text", "spans").alias("cut")).select("key", "cut.*")
