"""Licence statements in texts: notice phrases, identifier tags and licence expressions.

One Aho-Corasick automaton finds every phrase in the text's words. Where it
finds an identifier tag, the expression after the tag (``MIT OR GPL-2.0-only
WITH Classpath-exception-2.0``) is parsed with operator precedence and
evaluated.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.arrow import limit_batches

# Phrases whose places are counted, and the label of each.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further sentences that only one family of licences uses.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "this is free and unencumbered software": "unlicense",
    "permission to use copy modify and or distribute this software": "isc",
}
TAG_PHRASE = "spdx license identifier"
TAG = re.compile(r"spdx-license-identifier:([^\r\n]*)", re.A | re.I)

# How freely a text under each family may be reused, from 0 to 1.
FREEDOM = {
    "mit": 1.0, "bsd": 1.0, "isc": 1.0, "apache": 1.0, "unlicense": 1.0, "cc0": 1.0, "cc-by": 0.9,
    "mpl": 0.7, "lgpl": 0.6, "gpl": 0.4, "agpl": 0.3,
}
UNKNOWN_FREEDOM = 0.2
EXCEPTION_GAIN = 0.2
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Words are runs of ASCII letters, digits and anything beyond ASCII; the table
# lower-cases letters and turns every other ASCII byte into a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, found in [*((p, (label, True)) for p, label in BASE_PHRASES.items()), *((p, (label, False)) for p, label in NOTICE_PHRASES.items()), (TAG_PHRASE, (None, False))]:
        automaton.add_word(f" {phrase} ", (phrase.count(" ") + 1, *found))
    automaton.make_automaton()
    return automaton


def family(identifier: str) -> str:
    """The licence family of an identifier such as ``GPL-2.0-or-later``, else the identifier itself."""
    identifier = identifier.lower()
    stem = re.split(r"[-+]?\d", identifier)[0] if identifier != "cc0" and not identifier.startswith("cc0-") else "cc0"
    return stem if stem in FREEDOM else identifier


def to_postfix(expression: str) -> list[str]:
    """The expression in postfix order by the shunting-yard method.

    Reading stops at the first token that cannot continue a licence expression,
    such as the end of the comment around it. Unclosed brackets are closed.
    """
    output, stack, operand_next = [], [], True
    for token in re.findall(r"[A-Za-z0-9.+-]+|[^\sA-Za-z0-9.+-]", expression):
        word = token.lower()
        if operand_next:
            if token == "(":
                stack.append(token)
            elif token[0].isalnum() and word not in PRECEDENCE:
                output.append(token)
                operand_next = False
            else:
                break
        elif word in PRECEDENCE:
            while stack and stack[-1] != "(" and PRECEDENCE[stack[-1]] >= PRECEDENCE[word]:
                output.append(stack.pop())
            stack.append(word)
            operand_next = True
        elif token == ")" and "(" in stack:
            while (top := stack.pop()) != "(":
                output.append(top)
        else:
            break
    if operand_next and stack and stack[-1] != "(":
        stack.pop()  # an operator with nothing after it
    return output + [token for token in reversed(stack) if token != "("]


def evaluate(expression: str) -> tuple[set[str], float | None]:
    """The families an expression names, and how freely it lets a text be reused.

    With ``or`` the reader takes the freer side, with ``and`` both sides bind,
    and an exception after ``with`` loosens its licence a little. Without any
    identifier the value is None.
    """
    values: list[tuple[set[str], float]] = []
    for token in to_postfix(expression):
        if token not in PRECEDENCE:
            values.append(({family(token)}, FREEDOM.get(family(token), UNKNOWN_FREEDOM)))
            continue
        if len(values) < 2:
            continue
        (right_labels, right), (left_labels, left) = values.pop(), values.pop()
        if token == "with":
            values.append((left_labels, min(1.0, left + EXCEPTION_GAIN)))
        else:
            values.append((left_labels | right_labels, max(left, right) if token == "or" else min(left, right)))
    labels = set().union(*(v[0] for v in values))
    return labels, min((v[1] for v in values), default=None)


def scan_text(text: str) -> dict:
    """Word count, places of the counted phrases, labels and score of one text."""
    words = text.encode().translate(WORD_BYTES).split(b" ")
    words = [word for word in words if word] if b"" in words else words
    line = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, scores = [], set(), set(), []
    n_before = at = 0
    tagged = False
    for end, (length, label, counted) in _automaton().iter(line):
        tagged |= label is None
        if label is None:
            continue
        labels.add(label)
        scores.append(FREEDOM[label])
        if counted:
            base.add(label)
            # Every word up to here has a space before it, and the last one also behind.
            n_before += line.count(" ", at, end)
            at = end
            starts.append(n_before - length)
    for tag in TAG.finditer(text) if tagged else ():
        named, score = evaluate(tag.group(1))
        labels |= named
        scores += [] if score is None else [score]
    return {
        "n_words": len(words), "n_base": len(starts), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
        "base_labels": sorted(base), "labels": sorted(labels), "score": min(scores, default=0.0),
    }


FOUND = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64()),
])

FOUND_TYPE = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels array<string>, labels array<string>, score double"


def _scan(texts: pa.Array) -> pa.Array:
    return pa.array([scan_text(text.as_py() or "") for text in texts], FOUND)


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` packed in the struct ``row``, with what was found in ``text``.

    ``score`` says how freely the text may be reused: the least free of its
    statements counts, and a text without any has 0. A null text has no words.
    Repeated rows are scanned one by one; an empty table gives an empty result.
    """
    limit_batches(docs.sparkSession)
    return docs.select(F.struct("*").alias("row"), F.arrow_udf(_scan, FOUND_TYPE)(F.col(text)).alias("found")).select("row", "found.*")
