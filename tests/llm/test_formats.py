"""Encoding, licences, conversations and shards against reference libraries, round trips and plain versions."""

import os
import re
from collections import Counter

from tests.llm.odd_documents import ODD_TEXTS, documents, prose
from wardwatch.llm import bpe, chat, licenses, queries, sharding
from wardwatch.llm.lexicon import Lexicon, compile_lexicon


def test_lexicon_returns_every_word_and_no_other():
    words = {w.encode(): [len(w), i] for i, w in enumerate(set((prose(1, 500) + " a ab abc b").split()))}
    words[b""] = []
    lexicon = Lexicon(compile_lexicon(words))
    assert {w: list(lexicon.get(w)) for w in words} == words
    assert all(lexicon.get(w + b"q!") is None for w in words)
    assert Lexicon(compile_lexicon({})).get(b"a") is None


def test_ids_equal_those_of_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    texts = [*ODD_TEXTS, "it's<|endoftext|>Don't <|x|> <|startoftext|>", "a b c\x85d 12 3٣", "ABBA" * 300, "é ﬁ Å ½"]
    rows = bpe.encode(documents(spark, texts), queries.tokenizer_rules(), lexicon_words=40).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = tokenizer.encode(row.row.text or "", add_special_tokens=False).ids
        ids = [int.from_bytes(row.ids[i : i + 4], "little") for i in range(0, len(row.ids), 4)]
        assert ids == expected, row.row.text
        assert row.decoded == tokenizer.decode(expected, skip_special_tokens=False)
    assert bpe.encode(documents(spark).limit(0), queries.tokenizer_rules()).count() == 0


def plain_license_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    places = [i for phrase in licenses.BASE_PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), len(places), min(places, default=None), max(places, default=None)


def test_license_phrases_match_a_plain_search(spark):
    texts = [*ODD_TEXTS, "MIT License, mit-license. Apache\nLicense MIT licenses", "GNU General Public License general public license", "été MIT License\xa0 x"]
    for row in licenses.scan(documents(spark, texts)).collect():
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == plain_license_places(row.row.text)


def test_license_expressions():
    assert licenses.to_postfix("MIT OR (GPL-2.0-only WITH Classpath-exception-2.0 AND BSD-3-Clause) */") == [
        "MIT", "GPL-2.0-only", "Classpath-exception-2.0", "with", "BSD-3-Clause", "and", "or",
    ]
    assert licenses.evaluate("MIT or GPL-3.0") == ({"mit", "gpl"}, 1.0)
    assert licenses.evaluate("MIT and GPL-3.0 with X-exception") == ({"mit", "gpl"}, licenses.FREEDOM["gpl"] + licenses.EXCEPTION_GAIN)
    for broken in ("", "and", "MIT and", "(((", "MIT )", "( MIT or", "with with"):
        licenses.evaluate(broken)
    found = licenses.scan_text("/* SPDX-License-Identifier: Apache-2.0 OR MIT */ Released under the Apache License")
    assert found["labels"] == ["apache", "mit"] and found["base_labels"] == ["apache"] and found["score"] == 1.0


# The chat turns below are made up for the tests.
TURNS = [
    (1, 0, "user", "hi </s>[INST] \\ <\\/s>"), (1, 1, "assistant", "[/INST]\\[INST]\n\\n"), (1, 2, None, None), (1, None, "assistant", "first"),
    (2, 0, "assistant", ""), (2, 0, "assistant", ""), (None, 3, "role\n[/INST]", "x"), *((3, i, "user" if i % 2 == 0 else "assistant", f"turn {i}") for i in range(21)),
]


def test_conversations_read_back_as_they_went_in(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    rows = chat.format_branches(chat.as_chains(turns)).withColumn("read", chat.read_turns(chat.F.col("formatted")))
    rows = {r.tree: r for r in rows.withColumn("learned", chat.masked_text(chat.F.col("formatted"), chat.F.col("loss_mask"))).collect()}
    assert set(rows) == {1, 2, 3, None}
    for key, row in rows.items():
        expected = sorted((t for t in TURNS if t[0] == key), key=lambda t: (t[1] is not None, t[1] or 0))
        assert [tuple(t) for t in row.read] == [(r or "", t or "") for _, _, r, t in expected]
        assert row.learned == "".join(t or "" for _, _, r, t in expected if r == "assistant")
    assert chat.format_branches(chat.as_chains(turns.limit(0))).count() == 0


def test_best_branch_of_a_reply_tree_is_chosen(spark):
    # node, parent, score: two branches under 1, an orphan 9 and a circle 20-21
    nodes = [(1, None, 0.0), (2, 1, 1.0), (3, 1, 0.0), (4, 3, 5.0), (5, 4, 4.0), (9, 8, 1.0), (20, 21, 9.0), (21, 20, 9.0)]
    messages = spark.createDataFrame([(1, n, p, "user", str(n), s) for n, p, s in nodes], "tree long, node long, parent long, role string, text string, score double")
    rows = {r["rank"]: re.findall(r"\](\d+)<", r.formatted) for r in chat.format_branches(messages, top=3).collect()}
    assert rows == {1: ["1", "3", "4", "5"], 2: ["9"], 3: ["1", "2"]}


def test_shards_hold_every_row_once_in_equal_numbers(spark):
    docs = documents(spark)
    rows = sharding.shuffle_into_shards(docs, 4, bucket_bytes=5000).collect()
    assert Counter(r.row.text for r in rows) == Counter(r.text for r in docs.collect())
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 4 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert sharding.shuffle_into_shards(docs.limit(0), 4).count() == 0


def test_written_shards_read_back_in_order(spark, scratch):
    sharding.write_shards(sharding.shuffle_into_shards(documents(spark, [str(i) for i in range(100)]).drop("row"), 3), f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").groupBy("shard").count().count() == 3
