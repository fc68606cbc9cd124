"""Importance resampling against a plain version of the same draw."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.odd_documents import ODD_TEXTS, documents, prose
from wardwatch.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_draw(docs, target, percent):
    corpus = Counter(b for _, text in docs for b in plain_features(text)[1])
    wanted = Counter(b for text in target for b in plain_features(text)[1])
    all_corpus, all_wanted = sum(corpus.values()), sum(wanted.values())
    rows = []
    for key, text in docs:
        n_words, buckets = plain_features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (all_corpus + 10_000) / ((corpus[b] + 1) * (all_wanted + 10_000)))) for b in buckets]
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        rows.append((key, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words))
    long = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i for i, r in enumerate(long[: len(long) * percent // 100], 1)}
    return {(*r[:4], ranks.get(r[0])) for r in rows}


@pytest.mark.parametrize("percent", [0, 25, 100])
def test_draw_matches_a_plain_version(spark, percent):
    texts = [*ODD_TEXTS, "x" * 40 + " " + "y" * 33 + " Z" * 30, *(prose(i % 150, 10 + i % 50) for i in range(300))]
    target = [prose(i, 40) for i in range(20)]
    docs = documents(spark, texts).repartition(5)
    rows = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent).collect()
    assert len(rows) == len(texts)
    assert {(r.key, r.n_features, r.weight, r.score, r.rank) for r in rows} == plain_draw(list(enumerate(texts, 1)), target, percent)


def test_null_keys_and_repeated_rows(spark):
    docs = documents(spark, [prose(i, 30) for i in range(4)])
    docs = docs.unionAll(docs).unionAll(docs.selectExpr("NULL", *docs.columns[1:]))
    rows = resampling.resample(docs, docs, 50).collect()
    assert len(rows) == 12
    assert sorted(r.rank for r in rows if r.rank) == [1, 2, 3, 4]
    assert all(r.score is None and r.rank is None for r in rows if r.key is None)


def test_empty_tables(spark):
    docs = documents(spark, [prose(i, 30) for i in range(4)])
    assert resampling.resample(docs.where("false"), docs, 50).count() == 0
    assert resampling.resample(docs, docs.where("false"), 50).where("rank IS NOT NULL").count() == 2


def test_cutoff_is_the_wanted_key_with_ties_and_uneven_partitions(spark):
    rng = random.Random(3)
    keys = [(rng.randint(0, 3), rng.randint(0, 5), i) for i in range(500)] + [(7, 7, i) for i in range(300)]
    frame = spark.createDataFrame(keys, "rest bigint, key bigint, place bigint").repartition(6, "rest")
    for wanted in (1, 2, 250, 500, 501, 799, 800):
        assert resampling.cutoff(frame, wanted) == sorted(keys)[wanted - 1]
    assert resampling.cutoff(frame, 0) is None


def test_crc_of_many_words_at_once():
    words = [b"", b"a", b"ab" * 16, b"ab" * 16 + b"c", "wörter".encode(), b"x" * 500]
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    before = np.array([zlib.crc32(b"so far")] * len(words), np.uint32)
    found = resampling.crc32_onwards(before, data, ends - [len(w) for w in words], ends)
    assert found.tolist() == [zlib.crc32(b"so far" + w) for w in words]
