"""Finding secrets: fixed patterns, and values that would be hard to guess.

Three patterns catch assignments to credential names, cloud access keys and
long hexadecimal strings. Other values that stand in a credential context are
priced the way a password cracker would guess them: the cheapest segmentation
into common words, dates, repeats, keyboard walks and brute-forced characters.
A value that stays expensive is a real secret; ``changeme`` and ``12345678``
are not.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.arrow import limit_batches

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CONTEXT = re.compile(
    r"""(?:pwd|pass|password|passwd|passphrase|passcode|secret|token|credentials?|auth|api[_-]?key|access[_-]?key|private[_-]?key|client[_-]?id)"""
    r"""["']?\x20*[:=]\x20*["']?([^\s"'<>,;]+)""",
    re.A | re.I,
)
# What every pattern with a name in it needs: a cheap test that most texts fail.
NAMES = ("pass", "pwd", "secret", "token", "credential", "auth", "key", "client")
MIN_VALUE = 8
MIN_ACCESS = 16

# Words that guessing tools try first, most common first.
COMMON_WORDS = (
    "password admin welcome letmein login master dragon monkey qwerty abc test user guest root secret default "
    "changeme pass hello sunshine princess football baseball shadow superman batman trustno love money summer "
    "winter spring autumn monday friday january december access server database system public private token "
    "example sample demo temp temporary company office home house happy flower cookie ninja star tiger "
    "orange purple yellow silver golden secure security key value string your here none null true false"
).split()
WORD_RANK = {word: rank for rank, word in reversed(list(enumerate(COMMON_WORDS, 1)))}
LONGEST_WORD = max(map(len, COMMON_WORDS))
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
NEIGHBOURS = {pair for row in KEY_ROWS for a, b in zip(row, row[1:]) for pair in (a + b, b + a)}

SEGMENT = math.log10(2)
MIN_GUESSES_LOG10 = 10.0


def _char_cost(char: str) -> float:
    """log10 of the characters to try at one place."""
    if char.isdigit():
        return 1.0
    return math.log10(26) if char.isalpha() else math.log10(33)


def _is_date(digits: str) -> bool:
    """Four digits of a year, or day, month and year in a usual order."""
    if len(digits) == 4:
        return 1900 <= int(digits) < 2100
    orders = ((digits[:4], digits[4:6], digits[6:]), (digits[4:], digits[2:4], digits[:2]), (digits[4:], digits[:2], digits[2:4]))
    return any(1900 <= int(y) < 2100 and 1 <= int(m) <= 12 and 1 <= int(d) <= 31 for y, m, d in orders)


DATE_COST = {4: math.log10(200), 8: math.log10(200 * 365)}


#: Words as people write them, one or several, name a kind of login or a page, not a secret.
PLAIN_WORDS = re.compile(r"[A-Z]?[^\W\dA-Z_]*(?:[-_./][A-Z]?[^\W\dA-Z_]*)*")


def guess_cost(value: str) -> float:
    """log10 of the guesses needed for ``value`` by its cheapest segmentation.

    One pass over the places of the value: words and dates have a bounded
    length, and repeats and walks are carried on from the place before, so the
    time grows with the length only.
    """
    best = [0.0] * (len(value) + 1)
    low = value.lower()
    repeat_from = walk_from = 0
    for end in range(1, len(value) + 1):
        here = low[end - 1]
        cost = best[end - 1] + _char_cost(here)
        if end > 1 and here != low[end - 2]:
            repeat_from = end - 1
        if end > 1 and low[end - 2 : end] not in NEIGHBOURS:
            walk_from = end - 1
        if end - repeat_from >= 3:
            cost = min(cost, best[repeat_from] + SEGMENT + _char_cost(here) + math.log10(end - repeat_from))
        if end - walk_from >= 3:
            cost = min(cost, best[walk_from] + SEGMENT + math.log10(47 * (end - walk_from)))
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            rank = WORD_RANK.get(low[start:end])
            if rank:
                upper = 0.0 if value[start:end] == low[start:end] else SEGMENT
                cost = min(cost, best[start] + SEGMENT + upper + math.log10(rank + 1))
        for length, date_cost in DATE_COST.items():
            digits = low[max(0, end - length) : end]
            if len(digits) == length and digits.isascii() and digits.isdigit() and _is_date(digits):
                cost = min(cost, best[end - length] + SEGMENT + date_cost)
        best[end] = cost
    return best[-1]


@lru_cache(maxsize=4096)
def _hard_to_guess(value: str) -> bool:
    return not PLAIN_WORDS.fullmatch(value) and guess_cost(value) >= MIN_GUESSES_LOG10


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind's place in ``KINDS`` and end of every secret, in order.

    Spans of the three patterns are kept whole and may overlap. A value found by
    its guessing cost is added only where no pattern matched already.
    """
    spans = []
    named = ":" in text or "=" in text
    if named:
        low = text.lower()
        named = any(name in low for name in NAMES)
    if named:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= MIN_VALUE]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if named:
        taken = sorted((start, end) for start, _, end in spans)
        next_taken = reached = 0
        for m in CONTEXT.finditer(text):
            start, end = m.span(1)
            # Values come in order, so every earlier span is looked at once.
            while next_taken < len(taken) and taken[next_taken][0] < end:
                reached = max(reached, taken[next_taken][1])
                next_taken += 1
            if reached <= start and _hard_to_guess(m.group(1)):
                spans.append((start, 3, end))
    return sorted(spans)


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with every stretch covered by spans replaced by ``[SECRET]``."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

FOUND_TYPE = "spans array<struct<kind: string, start: bigint, end: bigint>>, redacted string"


def _scan(texts: pa.Array) -> pa.Array:
    found, clean = [], []
    for text in texts:
        text = text.as_py() or ""
        spans = find_spans(text)
        found.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans])
        clean.append(redact(text, spans) if spans else None)
    return pa.StructArray.from_arrays([pa.array(found, pa.list_(SPAN)), pa.array(clean, pa.string())], names=["spans", "redacted"])


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` packed in the struct ``row``, with ``spans`` and ``redacted``.

    ``spans`` holds kind, start and end (code points, end exclusive) in order;
    it is empty for a null or clean text, and ``redacted`` is then null. Repeated
    rows are scanned one by one; an empty table gives an empty result.
    """
    limit_batches(docs.sparkSession)
    return docs.select(F.struct("*").alias("row"), F.arrow_udf(_scan, FOUND_TYPE)(F.col(text)).alias("found")).select("row", "found.*")


def redact_documents(docs: DataFrame) -> DataFrame:
    """All documents, with secrets replaced in ``text`` and ``n_chars`` brought up to date."""
    text = F.coalesce(F.col("redacted"), F.col("row.text"))
    changed = {"text": text, "n_chars": F.when(F.col("redacted").isNull(), F.col("row.n_chars")).otherwise(F.length("redacted").cast("long"))} if "n_chars" in docs.columns else {"text": text}
    return scan(docs).select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
