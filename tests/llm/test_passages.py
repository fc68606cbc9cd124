"""Removal of repeated passages against a dictionary of all 100-byte strings."""

import random
from types import SimpleNamespace

import numpy as np
import pytest

from tests.llm.odd_documents import ODD_TEXTS, documents, prose
from wardwatch.llm import passages
from wardwatch.llm.runindex import RunIndex


def plain_removal(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                covered[i : i + 100] = True
            seen.add(data[i : i + 100])
        out.append((len(data), bytes(np.frombuffer(data, np.uint8)[~covered]), int((np.diff(np.append(0, covered)) == 1).sum())))
    return out


def test_index_names_equal_strings_alike():
    rng = random.Random(1)
    strings = ["".join(rng.choice("ab") for _ in range(rng.randint(1, 60))).encode() for _ in range(60)] + [b"a" * 40, b"ab" * 30]
    data = b"".join(strings)
    lengths = np.array(list(map(len, strings)))
    names = RunIndex.build(np.frombuffer(data, np.uint8), lengths).classes(12)
    ends = np.repeat(np.cumsum(lengths), lengths)
    windows = [data[i : i + 12] if i + 12 <= ends[i] else i for i in range(len(data))]
    first = {}
    assert all(first.setdefault(w, n) == n for w, n in zip(windows, names))
    assert len(set(names)) == len(set(windows))


@pytest.mark.parametrize("part_bytes, most_surroundings", [(2000, passages.MOST_SURROUNDINGS), (passages.PART_BYTES, passages.MOST_SURROUNDINGS), (2000, 2), (passages.PART_BYTES, 1)])
def test_removal_matches_a_plain_search(spark, part_bytes, most_surroundings):
    shared, words = prose(7, 80), prose(8, 300).split()
    texts = [*ODD_TEXTS, "é" * 300, "ab" * 400 + "c" + "ab" * 200]
    texts += [prose(20 + i, 15) + shared[i : len(shared) - 2 * i] + prose(40 + i, 15) for i in range(12)]
    texts += [" ".join(words[: 40 * i] + ["new"] + words[40 * i :]) for i in range(6)]
    rows = sorted(passages.drop_repeats(documents(spark, texts), part_bytes=part_bytes, most_surroundings=most_surroundings).collect())
    assert [(r.n_bytes, r.kept, len(r.removed)) for r in rows] == [(n, bytes(kept), spans) for n, kept, spans in plain_removal(texts)]


def test_odd_rows_and_empty_tables(spark):
    docs = documents(spark)
    assert passages.drop_repeats(docs).count() == docs.count()
    assert passages.drop_repeats(docs.limit(0)).count() == 0


def test_anchors_spread_over_parts():
    data = np.random.default_rng(7).integers(97, 123, 200_000).astype(np.uint8)
    anchors = np.unique(passages.anchored_stretches(data, np.array([0, len(data)]))[0])
    sizes = np.bincount((anchors >> np.uint64(60)).astype(int), minlength=16)
    assert sizes.min() > len(anchors) / 32 and sizes.max() < len(anchors) / 8


def test_a_common_line_does_not_fill_one_index(monkeypatch):
    line = "all rights reserved by the authors of this page"
    texts = [f"{prose(100 + i, 30)} {line} {prose(100 + i % 150, 30)}" for i in range(200)]
    indexed, build = [0], RunIndex.build
    monkeypatch.setattr(passages, "INDEX_BYTES", 1000)
    monkeypatch.setattr(RunIndex, "build", lambda data, lengths: indexed.append(len(data)) or build(data, lengths))
    pa = passages.pa

    def spans(most):
        anchors = list(passages._deal_anchors(0)([pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])]))
        (found,) = (b.to_pylist()[0] for b in passages._repeated_anchors(0, most)(anchors))
        filters = SimpleNamespace(value=(found["twice"], found["varied"], np.frombuffer(found["common"], np.uint64)))
        halves = [pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids), pa.array([texts[i] for i in ids])], names=["key", "digest", "text"]) for ids in (range(100, 200), range(100))]
        rows = [r for b in passages._find_spans(passages._deal_stretches(0, filters)(halves)) for r in b.to_pylist()]
        return {(r["key"], i) for r in rows for i in range(r["start"], r["end"])}

    whole = spans(1000)
    assert whole and max(indexed) > 20 * 2 * passages.LENGTH
    indexed[:] = [0]
    assert spans(20) == whole
    assert max(indexed) < 20 * 2 * passages.LENGTH
