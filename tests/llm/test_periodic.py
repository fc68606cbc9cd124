"""Periodic runs against a plain search over all lags."""

import random
import re

import numpy as np
import pytest

from tests.llm.odd_documents import ODD_TEXTS, documents, prose
from wardwatch.llm import periodic

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    """Every maximal stretch for every lag; of equal stretches the one with the smallest lag."""
    runs = {}
    for lag in range(1, len(words) // 2 + 1):
        i = 0
        while i + lag < len(words):
            j = i
            while j + lag < len(words) and words[j] == words[j + lag]:
                j += 1
            if j > i and j + lag - i >= max(12, 2 * lag):
                runs.setdefault((i, j + lag), lag)
            i = j + 1
    return sorted((start, end - start, lag) for (start, end), lag in runs.items())


def plain_collapse(words, runs):
    gone = {i for start, length, lag in runs for i in range(start + lag, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping_text(seed):
    """Words of a small vocabulary with loops of different periods between them, made up for the test."""
    rng = random.Random(seed)
    words = []
    for _ in range(rng.randint(1, 12)):
        loop = [rng.choice("abcdefghij"[: rng.randint(1, 10)]) for _ in range(rng.randint(1, 15))]
        words += (loop * rng.randint(1, 9))[: rng.randint(1, 90)]
    return " ".join(words)


def thue_morse(n):
    return " ".join("ab"[bin(i).count("1") % 2] for i in range(n))


@pytest.mark.parametrize(
    "texts",
    [
        ODD_TEXTS,
        [looping_text(seed) for seed in range(400)],
        [thue_morse(3000), "a " * 3000, "a b " * 700 + "c " + "a b " * 700, prose(4, 300) * 3, " ".join("ab"[i % 7 % 2] for i in range(900))],
    ],
    ids=["odd", "loops", "long"],
)
def test_runs_match_a_plain_search(spark, texts):
    rows = periodic.with_periodic_runs(documents(spark, texts)).collect()
    assert len(rows) >= len(texts)
    for row in rows:
        words = WORD.findall(row.row.text or "")
        runs = plain_runs(words) if len(words) < 3500 else []
        assert row.n_words == len(words)
        assert [tuple(run) for run in row.runs] == runs, words[:50]
        assert row.collapsed == plain_collapse(words, runs)


def test_texts_longer_than_a_block_are_scanned_whole(spark):
    filler = prose(5, 150_000)
    loop = "one two three four five " * 40
    text = f"{filler}\n{loop}\n{filler}"
    assert len(text) > 3 * periodic.BLOCK_BYTES
    row = periodic.with_periodic_runs(documents(spark, ["short", text, "x " * 20])).where("row.doc_id = 2").first()
    assert (150_000, 200, 5) in {tuple(run) for run in row.runs}
    assert len(row.collapsed) == len(text) - len(loop) - 1 + len("one two three four five ")


def test_splitting_leaves_only_segments_that_may_hold_runs():
    words = np.array([1, 2, 3, 4, 5, 6, *[7, 8, 9] * 5, 10, 11, 12, 1, 2, 3, 13], np.uint64)
    starts, ends = periodic.surviving_segments(words, np.array([0, len(words)]))
    assert (starts.tolist(), ends.tolist()) == ([6], [21])


def test_an_empty_table_gives_no_rows(spark):
    assert periodic.with_periodic_runs(documents(spark).where("false")).count() == 0
