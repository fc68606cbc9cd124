"""SimHash near-duplicates, found with BK-trees.

A document's 64-bit fingerprint takes, for each bit, the majority over the
hashes of its word shingles. Documents whose fingerprints differ in few bits
are near-duplicates, and groups are the connected components of those links.

Two fingerprints that differ in at most ``r`` bits agree in one of ``r + 1``
blocks of bits, so fingerprints are dealt out by the value of each block, and a
BK-tree over those that share a value finds the links among them. A value that
very many fingerprints share is split over several trees, and each tree is sent
to the tasks that search it. Copies with one fingerprint count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.arrow import limit_batches
from wardwatch.operators.components import connected_components
from wardwatch.session import scratch_root

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BITS = 64
TREE_FINGERPRINTS = 4096
LEAF = 24

# For each byte value, its eight bits from the lowest on.
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """XXH64 of every run of ``width`` words, lower-cased and joined by spaces; of all words if there are fewer."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined, width = b" ".join(words), min(width, len(words))
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[: len(words) - width].tolist()]
    stops = (ends[width - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """Each bit that is set in over half the hashes; zero for none."""
    lanes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    seen = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(2 * seen.ravel() > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def with_fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(shingle_hashes(t.as_py() or "", width)) for t in texts], pa.int64())

    return fingerprints(text)


def tree_links(points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups of ``points`` linked within ``radius`` bits: places, and the first place of each one's group.

    The points form a BK-tree: each node's children are keyed by their distance
    to it. All points search the tree together; from a node at distance d a
    search follows only the edges from d - radius to d + radius. Small subtrees
    are compared directly. Signed points are read as unsigned, since bits are
    counted in the absolute value of a signed number.
    """
    points = points.view(np.uint64)
    group = np.arange(len(points))

    def unite(places: np.ndarray) -> None:
        names = np.unique(group[places])
        if len(names) > 1:
            group[np.isin(group, names[1:])] = names[0]

    open_nodes = [(group.copy(), group.copy())]
    while open_nodes:
        tree, searches = open_nodes.pop()
        if len(tree) <= LEAF:
            near = np.bitwise_count(points[tree][:, None] ^ points[searches]) <= radius
            for at in np.flatnonzero(near.sum(axis=1) > 1):
                unite(np.append(searches[near[at]], tree[at]))
            continue
        node, rest = tree[0], tree[1:]
        distance = np.bitwise_count(points[searches] ^ points[node])
        unite(np.append(searches[distance <= radius], node))
        edges = np.bitwise_count(points[rest] ^ points[node])
        for edge in np.unique(edges):
            follow = searches[np.abs(distance.astype(np.int16) - int(edge)) <= radius]
            if len(follow):
                open_nodes.append((rest[edges == edge], follow))
    return np.arange(len(points)), group


def _search_trees(radius: int):
    """Links from a partition sorted by tree; one tree is held at a time."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        found: list[np.ndarray] = []
        name = None

        def close_tree() -> None:
            points = np.unique(np.concatenate(held))
            places, group = tree_links(points, radius)
            linked = group != places
            if linked.any():
                found.append(np.stack([points[places[linked]], points[group[linked]]]))
            held.clear()

        def links() -> pa.RecordBatch:
            both = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], names=["high", "low"])

        for batch in batches:
            trees, points = (np.asarray(batch.column(i)) for i in (0, 1))
            cuts = [0, *(np.flatnonzero(trees[1:] != trees[:-1]) + 1).tolist(), len(trees)]
            for start, stop in zip(cuts, cuts[1:]):
                if stop > start:
                    if held and trees[start] != name:
                        close_tree()
                    name = trees[start]
                    held.append(points[start:stop])
            yield links()
        if held:
            close_tree()
        yield links()

    return search


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, tree_size: int = TREE_FINGERPRINTS) -> DataFrame:
    """Links (``high``, ``low``) that connect all distinct ``fingerprint`` values within ``max_bits`` of each other.

    Not every near pair is listed: of the fingerprints that one tree connects,
    each is linked to the first. A value shared by more than ``tree_size``
    fingerprints is split over several trees, and every two of them are searched
    together, so no link is lost and no task holds more than two trees.
    """
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    blocks = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    dealt = fingerprints.select("fingerprint", F.explode(F.array(*blocks)).alias("b")).select("fingerprint", "b.*")
    shared = dealt.groupBy("block", "value").agg(F.count("*").alias("n")).where("n > 1")
    trees = F.ceil(F.col("n") / tree_size).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("trees")).cast("int")
    searched = (
        dealt.join(shared, ["block", "value"])
        .withColumn("trees", trees)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
        .select(F.xxhash64("block", "value", F.least("own", "other"), F.greatest("own", "other")).alias("tree"), "fingerprint")
    )
    return searched.repartition("tree").sortWithinPartitions("tree").mapInArrow(_search_trees(max_bits), "high bigint, low bigint")


def _store_groups(docs: DataFrame, folder: str, key: str, text: str, carry: list[str], shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The stored documents with fingerprints, and the first document of each fingerprint's group.

    The first document is that of the smallest key, null keys last; of repeated
    rows, the one stored first.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    docs.select(
        F.struct(*carry).alias("row"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("place"), with_fingerprint(F.col(text), shingle_words).alias("fingerprint")
    ).write.parquet(f"{folder}/fingerprints")
    rows = spark.read.parquet(f"{folder}/fingerprints")
    order = F.struct(F.col("key").isNull().alias("unnamed"), "key", "place")
    rows.groupBy("fingerprint").agg(F.min(order).alias("first")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    linked = connected_components(fingerprint_links(distinct, max_bits), folder)
    members = distinct.join(linked, F.col("fingerprint") == F.col("node"))
    firsts = members.groupBy("component").agg(F.min("first").alias("first_of_all"))
    members.join(firsts, "component").select("fingerprint", "first_of_all").write.parquet(f"{folder}/linked")
    linked = spark.read.parquet(f"{folder}/linked")
    distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("first_of_all", "first").alias("first")).write.parquet(f"{folder}/groups")
    return rows, spark.read.parquet(f"{folder}/groups")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``key``, ``fingerprint`` and ``component`` of every document.

    ``component`` is the smallest key reachable over links, the document's own
    included. Texts without words have fingerprint zero and are linked like any
    others, null texts too. A document with a null key belongs to its component
    but names it only if all keys there are null.
    """
    rows, groups = _store_groups(docs, scratch_root(docs.sparkSession, "simhash"), key, text, [key], shingle_words, max_bits)
    return rows.join(groups, "fingerprint").select("key", "fingerprint", F.col("first.key").alias("component"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents, with only the first of each group of near-duplicates left.

    Each task looks its texts up among its share of the kept places, so texts
    are dealt out once, at any size, but neither sorted nor held.
    """
    rows, groups = _store_groups(docs, scratch_root(docs.sparkSession, "simhash"), "doc_id", "text", docs.columns, shingle_words, max_bits)
    kept = groups.select("first.place").distinct()
    return rows.join(kept.hint("shuffle_hash"), "place", "left_semi").select("row.*")
