"""Dimensions, joins, top lists and dashboard figures on a few made-up rows, with answers worked out by hand."""

import hashlib
from datetime import datetime

import pytest

from wardwatch.functions.keys import surrogate_keys
from wardwatch.operators import display, gold, inspect, kpi, serving

NOON = datetime(2026, 4, 5, 12)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_locations_keep_districts_without_a_city(spark):
    units = spark.createDataFrame(
        [("c1", "Hà Nội", "City", None), ("d1", "Quận 1", "District", "c1"), ("d2", "Quận 1", "District", "lost"), ("d3", None, "District", None)],
        "unit_id string, unit_name string, unit_level string, parent_unit_id string",
    )
    assert rows(gold.dim_location(units)) == rows(
        spark.createDataFrame([("d1", "Quận 1", "Hà Nội"), ("d2", "Quận 1", None), ("d3", None, None)], "a string, b string, c string")
    )


CATEGORIES = [("fire", "Fire", 9), ("odd", "Odd", None)]


def categories(spark):
    return spark.createDataFrame(CATEGORIES, "category_id string, category_name string, severity_weight int")


def test_incident_dimension_renames_the_category_key(spark):
    found = gold.dim_incident(categories(spark))
    assert found.columns == ["incident_key", "category_name", "severity_weight"]
    assert rows(found) == sorted(CATEGORIES, key=str)


def test_scored_events_need_a_category_and_keep_null_scores(spark):
    facts = spark.createDataFrame(
        [("e1", NOON, "d1", "fire", 0.5), ("e2", None, None, "fire", None), ("e3", NOON, "d1", "odd", 0.5), ("e4", NOON, "d1", "lost", 0.5), ("e5", NOON, "d1", None, 0.5)],
        "incident_id string, event_timestamp timestamp, district_unit_id string, category_id string, confidence_score float",
    ).selectExpr("*", "CAST(1.5 AS decimal(10,8)) AS latitude", "CAST(NULL AS decimal(11,8)) AS longitude")
    found = {r.event_id: r for r in gold.fact_security_events(facts, categories(spark)).collect()}
    assert {k: r.security_score_contribution for k, r in found.items()} == {"e1": 4.5, "e2": None, "e3": None}
    assert (found["e1"].time_key, found["e1"].location_key, found["e1"].incident_key) == (md5("2026-04-05 12:00:00"), "d1", "fire")
    assert (found["e2"].time_key, found["e2"].location_key) == (None, None)
    assert float(found["e1"].lat) == 1.5 and found["e1"].lon is None


def silver(spark):
    return {
        "fact_extracted_incidents": spark.createDataFrame(
            [("i1", NOON, "s", "fire", "c1", "d1", "a"), ("i2", NOON, "lost", None, "lost", None, None), ("i3", None, "s", "odd", "c1", "d1", "c"), (None, NOON, "s", "odd", "c1", "d1", "n")],
            "incident_id string, event_timestamp timestamp, source_id string, category_id string, city_unit_id string, district_unit_id string, title string",
        ),
        "dim_sources": spark.createDataFrame([("s", "Paper")], "source_id string, source_name string"),
        "dim_incident_categories": categories(spark),
        "dim_administrative_units": spark.createDataFrame([("c1", "Hà Nội"), ("d1", "Quận 1")], "unit_id string, unit_name string"),
    }


def test_details_keep_incidents_with_unknown_keys(spark):
    assert rows(inspect.incident_details(silver(spark))) == sorted(
        [
            ("i1", NOON, "Paper", "Fire", "Hà Nội", "Quận 1", "a"),
            ("i2", NOON, None, None, None, None, None),
            ("i3", None, "Paper", "Odd", "Hà Nội", "Quận 1", "c"),
            (None, NOON, "Paper", "Odd", "Hà Nội", "Quận 1", "n"),
        ],
        key=str,
    )


def test_latest_incidents_break_ties_by_id_and_list_undated_ones_last(spark):
    found = inspect.latest_incidents(silver(spark), 4).orderBy("rank").collect()
    assert [(r["rank"], r.title) for r in found] == [(1, "a"), (2, None), (3, "n"), (4, "c")]
    assert inspect.latest_incidents(silver(spark), 2).count() == 2


def star(spark):
    return {
        "dim_time": spark.createDataFrame([("t", 12, 5, 4, 2026), (None, None, None, None, None)], "time_key string, hour int, day int, month int, year int"),
        "dim_location": spark.createDataFrame([("d1", "Hà Nội", "Quận 1")], "location_key string, city_name string, district_name string"),
        "dim_incident": spark.createDataFrame([("fire", "Fire")], "incident_key string, category_name string"),
        "fact_security_events": spark.createDataFrame(
            [("e1", "t", "d1", "fire", 1.0), ("e2", "t", "d1", "fire", None), ("e3", None, "d1", "fire", 9.0), ("e4", "t", "lost", "fire", 9.0), ("e5", "t", "d1", None, 9.0), ("e0", "t", "d1", "fire", 1.0)],
            "event_id string, time_key string, location_key string, incident_key string, security_score_contribution float",
        ),
    }


def test_star_events_drop_orphans_and_undated_events(spark):
    events = inspect.star_events(star(spark))
    assert rows(events) == [(e, 12, 5, 4, 2026, "Quận 1", "Fire", s) for e, s in (("e0", 1.0), ("e1", 1.0), ("e2", None))]
    top = inspect.top_scored_events(events, 3).orderBy("rank").collect()
    assert [(r["rank"], r.event_id) for r in top] == [(1, "e0"), (2, "e1"), (3, "e2")]
    assert [r.event_id for r in inspect.top_scored_events(events, 1).collect()] == ["e0"]


def test_previews_start_with_null_keys_and_counts_include_empty_tables(spark):
    table = spark.createDataFrame([("b", 1), (None, 2), ("a", 3), ("a", 2)], "k string, n int")
    assert [tuple(r) for r in inspect.preview_table(table, ["k", "n"], 3).orderBy("rank").collect()] == [(1, None, 2), (2, "a", 2), (3, "a", 3)]
    assert rows(inspect.table_row_counts({"full": table, "none": table.limit(0)}, "gold")) == [("gold", "full", 4), ("gold", "none", 0)]
    assert rows(inspect.table_row_counts({"full": table})) == [("full", 4)]


def hotspots(spark):
    cases = [
        ("h1", datetime(1900, 1, 1), "Quận 1", "Fire", 1), ("h2", datetime(1899, 12, 31, 23, 59, 59), "Quận 1", "Fire", 2), ("h3", datetime(2099, 12, 31), "Quận 10", " fire\t", 5),
        ("h4", datetime(2099, 12, 31, 0, 0, 1), "Quận 1", "Fire", 6), ("h5", None, None, "FIRE", None), ("h6", NOON, "quận 1", None, 0), ("h7", NOON, "Huyện Quận 1", "Fires", 9),
    ]
    return spark.createDataFrame(cases, "incident_id string, event_time timestamp, district_name string, incident_type string, severity_weight int")


def ids(df):
    return "".join(sorted(r.incident_id[1] for r in df.collect()))


def test_served_hotspots_at_the_bounds(spark):
    everything = hotspots(spark)
    served = serving.hotspots_all(everything)
    assert ids(served) == "13567"
    assert {r.incident_id: r.event_time_iso for r in served.collect()} == {
        "h1": "1900-01-01T00:00:00.000Z", "h3": "2099-12-31T00:00:00.000Z", "h5": None, "h6": "2026-04-05T12:00:00.000Z", "h7": "2026-04-05T12:00:00.000Z",
    }
    assert ids(serving.hotspots_by_type(everything, " Fire\n")) == "135"
    assert ids(serving.filter_by_district(everything, "Quận 1")) == "12347"
    assert ids(serving.filter_by_district(everything, "Quận 1", exact=True)) == "124"
    assert ids(serving.filter_by_district(everything, "")) == ids(serving.filter_by_district(everything, None)) == "1234567"


def test_totals_alert_only_above_ten(spark):
    assert rows(kpi.incident_total(spark.range(10))) == [(10, False)]
    assert rows(kpi.incident_total(spark.range(11))) == [(11, True)]
    assert rows(kpi.incident_total(spark.range(0))) == [(0, False)]


def test_types_are_counted_exactly_as_written(spark):
    assert rows(kpi.incidents_by_type(hotspots(spark))) == sorted([("Fire", 3), (" fire\t", 1), ("FIRE", 1), (None, 1), ("Fires", 1)], key=str)


@pytest.mark.parametrize("scores, mean", [([10.0, 20.0, None], 10.0), ([0.25], 0.3), ([8.44, 8.45], 8.4), ([None], 0.0), ([], 0.0)])
def test_average_score_counts_nulls_as_zero(spark, scores, mean):
    index = spark.createDataFrame([(s,) for s in scores], "security_score double")
    assert rows(kpi.average_security_score(index)) == [(mean,)]


def test_labels_and_tags_fall_back(spark):
    labels = spark.createDataFrame([("Fire", "Hỏa hoạn"), ("Fires", None)], "type string, label string")
    labelled = display.label_incident_types(hotspots(spark), labels)
    assert {r.incident_id: r.type_label for r in labelled.collect()} == {
        "h1": "Hỏa hoạn", "h2": "Hỏa hoạn", "h3": " fire\t", "h4": "Hỏa hoạn", "h5": "FIRE", "h6": None, "h7": "Fires",
    }
    tags = spark.createDataFrame([(1, "one"), (2, "two"), (5, "five")], "weight int, label string")
    assert {r.incident_id: r.severity_tag for r in display.severity_tag(hotspots(spark), tags).collect()} == {
        "h1": None, "h2": "two", "h3": "five", "h4": "two", "h5": None, "h6": None, "h7": "two",
    }


def test_keys_are_hashes_of_the_names_as_written(spark):
    clean = spark.createDataFrame(
        [("Báo", "Fire", "A", "B-C", NOON), ("", "fire", "A-B", "C", None)], "source string, label string, city string, district string, event_timestamp timestamp"
    )
    first, second = surrogate_keys(clean).collect()
    assert (first.source_id, first.category_id, first.city_unit_id, first.time_key) == (md5("Báo"), md5("Fire"), md5("A"), md5("2026-04-05 12:00:00"))
    assert first.district_unit_id == second.district_unit_id == md5("A-B-C")
    assert (second.source_id, second.category_id, second.time_key) == (md5(""), md5("fire"), None)
