"""The classifier's choice of terms. All reports are made up for the tests."""

import random

from wardwatch.operators import classifier

FILLER = ["sáng", "nay", "người", "dân", "gần", "chợ", "báo", "tin"]


def made_up(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label, word = rng.choice([("Fire", "cháy"), ("Crime", "trộm")])
        words = [rng.choice(FILLER) for _ in range(20)]
        words[rng.randrange(20)] = word
        rows.append((f"i{i}", label, rng.choice([None, "Tin mới"]), " ".join(words)))
    return spark.createDataFrame([*rows, ("none", "Fire", None, None)], "id string, label string, title string, summary string")


def test_filler_costs_no_features(spark):
    """The model's passes over the rows are short because filler is left out before."""
    train = made_up(spark, 600, 1)
    terms = classifier.telling_terms(classifier._text(train))
    assert 2 <= len(terms) <= 2 + 4 * len(FILLER)  # the two words and their pairs with filler
    rows = classifier.classify_incident_types(train, made_up(spark, 100, 2)).collect()
    assert len(rows) == 101
    assert all(r.label == r.predicted_label for r in rows if r.id != "none")


def test_texts_without_telling_terms_get_a_known_label(spark):
    rows = [("a", "Fire", "x", None), ("b", "Fire", None, None), ("c", "Crime", "x", "")]
    frame = spark.createDataFrame(rows, "id string, label string, title string, summary string")
    assert [r.predicted_label for r in classifier.classify_incident_types(frame, frame).collect()] == ["Fire"] * 3
