"""Licence and secret scans: time on crowded texts, ordinary words, and plain versions. All credentials are made up for the tests."""

import random
import re
import time

from tests.llm.odd_documents import documents
from wardwatch.llm import licenses, secrets


def seconds(work, *args):
    start = time.process_time()
    work(*args)
    return time.process_time() - start


def test_time_grows_with_the_text_only():
    tags = "\n".join(f"SPDX-License-Identifier: MIT OR Custom-{i}" for i in range(10_000))
    assert len(licenses.scan_text(tags)["labels"]) == 10_001
    phrases = "mit license and the apache license " * 20_000
    assert licenses.scan_text(phrases)["last_word"] == 119_998
    logins = "\n".join(f"pwd: xK9#mQ2$vL7p{i}\npassword = hunter2hunter{i}" for i in range(10_000))
    assert len(secrets.find_spans(logins)) == 20_000
    walls = "token: " + "ab-" * 50_000 + "!"
    for scan, text in ((licenses.scan_text, tags), (licenses.scan_text, phrases), (secrets.find_spans, logins), (secrets.find_spans, walls)):
        assert seconds(scan, text) < 5


def test_word_places_match_a_plain_search():
    rng = random.Random(4)
    vocabulary = "mit license apache general public lesser affero is hereby".split()
    for _ in range(300):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 40))]
        found = licenses.scan_text(rng.choice([" ", ", ", "\n"]).join(words))
        starts = [i for p in licenses.BASE_PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"]) == (len(words), len(starts), min(starts, default=None), max(starts, default=None))


def test_ordinary_words_are_no_secrets_but_hard_values_are():
    clean = ["auth: authentication", "pass: documentation", "auth=Single-Sign-On", "passphrase: see/the_manual.html", "pwd: qwertyuiop12345", "pass: 2026-04-05"]
    for text in clean:
        assert secrets.find_spans(text) == [], text
    for text, value in (("pwd: xK9#mQ2$vL7p", "xK9#mQ2$vL7p"), ("client_id = '8fT2-qqZ1-0vXw'", "8fT2-qqZ1-0vXw"), ("credentials: Wq7Rt2Yp9Lk4", "Wq7Rt2Yp9Lk4")):
        (start, kind, end), = secrets.find_spans(f"é {text} and more")
        assert (secrets.KINDS[kind], f"é {text} and more"[start:end]) == ("guess", value)


def plain_patterns(text):
    """The three patterns as written, searched one by one."""
    found = [
        (m.start(), 0, m.end()) for m in re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 8
    ]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32])


def test_patterns_match_a_plain_search_and_guesses_never_overlap_them():
    rng = random.Random(8)
    pieces = ["password", "Token", "api_key", "auth", '"', "'", " ", ": ", "=", "AKIA", "0123456789ABCDEF", "deadbeef" * 4, "x9-", "Zq8!vB3$", "\n", "é"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 25)))
        spans = secrets.find_spans(text)
        base = [s for s in spans if s[1] < 3]
        assert base == plain_patterns(text), text
        assert not any(a < end and start < b for start, kind, end in spans if kind == 3 for a, _, b in base)


def test_empty_tables_give_no_rows(spark):
    nothing = documents(spark).where("false")
    assert licenses.scan(nothing).count() == secrets.scan(nothing).count() == 0
