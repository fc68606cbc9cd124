"""Small documents with the odd cases that every corpus operator must take. All texts are made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuvwyz") for _ in range(rng.randint(2, 9))) for _ in range(words))


ODD_TEXTS = [
    None, "", "  \n\t ", "one", "one two", "Ünïcode wörds, ΑΣ and İstanbul\x1chere 漢字 é",
    prose(1, 60), prose(1, 60), prose(1, 60).upper(), prose(1, 59) + " end", prose(2, 30) + "\n" + prose(2, 30) + "\n\n" + prose(2, 30),
    prose(3, 4000), "a" * 5000, "# * $ | <b> 100% & more", "x y z " * 40, "line\nline\r\nline\n \nother",
]


def documents(spark: SparkSession, texts=None, source="host-a") -> DataFrame:
    """Documents numbered from 1, one null id, one repeated row, and columns named like the operators' own."""
    texts = ODD_TEXTS if texts is None else texts
    rows = [(i, text, "en", source if i % 5 else None, len(text or ""), "kept?", i) for i, text in enumerate(texts, 1)]
    if texts is ODD_TEXTS:
        rows += [(None, "no id here " * 3, None, None, None, None, None), rows[3]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string, fingerprint int")
