"""Districts found by spelling and in texts. All reports are made up for the tests."""

import re
import unicodedata

from tests.oracle import data_dir
from wardwatch.operators.places import recover_districts, resolve_districts
from wardwatch.plans.jobs import load

CENTROIDS = [(1, "Quận 1"), (2, "Quận 10"), (3, "Hòa Vinh"), (4, "Hòa Vinh Đông"), (5, "quận 1"), (6, "")]


def centroids(spark):
    return spark.createDataFrame(CENTROIDS, "ordinal int, name string")


def reports(spark, rows):
    return spark.createDataFrame([(str(i), *row) for i, row in enumerate(rows)], "id string, district string, title string, summary string")


def test_spellings_of_one_district(spark):
    spellings = {
        "Quận 1": "Quận 1", "  QUẬN 1\t": "Quận 1", "Q.1": "Quận 1", " quận 1, TP. X": "Quận 1", unicodedata.normalize("NFD", "Hòa Vinh"): "Hòa Vinh",
        "Quận 10": "Quận 10", "Quận 100": None, "Quận": None, "": None, " , Quận 1": None, None: None,
    }
    rows = [(d, None, None) for d in spellings for _ in range(2)]
    found = resolve_districts(reports(spark, rows), centroids(spark)).collect()
    assert {r.district: r.canonical_name for r in found} == spellings
    assert [r.reports for r in found] == [2] * len(spellings)


def test_the_first_and_longest_name_in_the_text_counts(spark):
    cases = [
        ((None, "Cháy tại hòa vinh đông, gần Quận 1", "Quận 10"), ("Hòa Vinh Đông", "title")),
        (("lạ", "Cháy lớn", unicodedata.normalize("NFD", "ở HÒA VINH rồi Quận 10")), ("Hòa Vinh", "summary")),
        (("", "Quận 100 và xQuận 1", "Quận 10."), ("Quận 10", "summary")),
        ((None, "Quận 12", None), (None, None)),
        ((None, None, None), (None, None)),
        ((None, None, None), (None, None)),
    ]
    known = [("q.10", "Quận 1", "Quận 1")]
    found = recover_districts(reports(spark, [row for row, _ in cases] + known), centroids(spark)).collect()
    assert {int(r.id): (r.district, r.found_name, r.found_in) for r in found} == {i: (row[0], *expected) for i, (row, expected) in enumerate(cases)}


def test_recovered_names_match_a_plain_search_over_stored_reports(spark):
    raw, places = (load(spark, data_dir("odd"), name) for name in ("incident_reports", "district_centroids"))
    lower = lambda text: unicodedata.normalize("NFC", text or "").lower()
    names = {lower(r.name): r.name for r in places.orderBy("ordinal", ascending=False).collect() if r.name}

    def first(text):
        text = lower(text)
        starts = [(m.start(), -len(n), names[n]) for n in names for m in [re.search(rf"(?<!\w){re.escape(n)}(?!\w)", text)] if m]
        return min(starts)[2] if starts else None

    known = {r.district for r in resolve_districts(raw, places).collect() if r.canonical_name}
    expected = sorted(
        ((r.id, r.district, first(r.title) or first(r.summary), "title" if first(r.title) else "summary" if first(r.summary) else None) for r in raw.collect() if r.district not in known), key=str
    )
    assert sorted(map(tuple, recover_districts(raw, places).collect()), key=str) == expected and len(expected) > 10
