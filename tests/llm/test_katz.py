"""The backoff model against a plain one that keeps every count in a dictionary."""

import math
import re
from collections import Counter

import pytest

from tests.llm.odd_documents import ODD_TEXTS, documents, prose
from wardwatch.llm import katz


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) + ["</end>"]


class PlainModel:
    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for text in texts:
            words = tokens(text)
            self.words.update(words)
            self.pairs.update(zip(["<start>", *words], words))
        self.mass = sum(self.words.values()) + len(self.words) + 1
        self.factors = katz.discounts([sum(n == r for n in self.pairs.values()) for r in range(1, 7)])

    def single(self, word):
        return (self.words[word] + 1) / self.mass

    def discounted(self, n):
        return n * self.factors[n - 1] if n <= 5 else n

    def after(self, first, word):
        seen = {b: n for (a, b), n in self.pairs.items() if a == first}
        total = sum(seen.values()) + 1
        if word in seen:
            return self.discounted(seen[word]) / total
        left = total - sum(map(self.discounted, seen.values()))
        return left / total / (1 - sum(map(self.single, seen))) * self.single(word)


@pytest.mark.parametrize("part_tokens", [300, 5_000_000])
def test_scores_match_a_plain_model(spark, part_tokens):
    common = "the cat and the dog and the bird saw the cat " * 6
    texts = [t for t in ODD_TEXTS if len(t or "") < 3000] + [common + prose(i % 4, 12) for i in range(12)]
    model = PlainModel([t for i, t in enumerate(texts, 1) if i % 3])
    for first in ("the", "<start>", "never seen"):
        assert sum(model.after(first, w) for w in [*model.words, "unknown"]) == pytest.approx(1)
    rows = katz.score(documents(spark, texts), katz.F.col("doc_id") % 3 != 0, part_tokens=part_tokens).collect()
    assert sorted(r.key for r in rows) == list(range(1, len(texts) + 1))
    for row in rows:
        words = tokens(texts[row.key - 1])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in model.words for w in words), sum(model.words.values()))
        assert row.base_score == pytest.approx(sum(math.log10(model.single(w)) for w in words))
        assert row.score == pytest.approx(sum(math.log10(model.after(a, b)) for a, b in zip(["<start>", *words], words)))


def test_odd_rows_and_empty_tables(spark):
    docs = documents(spark)
    assert katz.score(docs, katz.F.lit(True)).count() == docs.count()
    assert katz.score(docs, katz.F.lit(False)).count() == docs.count()
    assert katz.score(docs.limit(0), katz.F.lit(True)).count() == 0


def test_slices_of_a_part_add_up_to_the_whole(monkeypatch):
    texts = katz.pa.array([prose(i % 3, 50) + " the end of the day" for i in range(20)])
    batch = katz.pa.RecordBatch.from_arrays(
        [katz.pa.array(range(20)), katz.pa.array(range(20)), katz.pa.array([i % 4 > 0 for i in range(20)]), texts], names=["place", "key", "trained", "text"]
    )
    block = katz.unpack(next(katz._deal_pairs(1, katz.np.zeros(0, katz.np.uint64))([batch])).column(1)[0].as_py())

    def rows():
        found = katz.pa.Table.from_batches(katz.count_part([block, block], {})).to_pandas()
        number = found.groupby(["kind", "word", "place"], dropna=False).sum(numeric_only=True).round(9)
        return number.reset_index().to_dict("list")

    whole = rows()
    monkeypatch.setattr(katz, "SLICE_TOKENS", 100)
    assert str(rows()) == str(whole)
