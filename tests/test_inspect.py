"""Integrity counts, ad hoc SQL over stored tables, and roll-ups, with answers worked out by hand."""

from wardwatch.operators.inspect import referential_integrity, star_rollup
from wardwatch.sources.tables import query_layer, write_table


def test_null_and_orphan_keys_are_counted(spark):
    tables = {
        "facts": spark.createDataFrame([("a",), ("a",), ("lost",), ("lost",), ("gone",), (None,)], "k string"),
        "none": spark.createDataFrame([], "k string"),
        "names": spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "id string"),
    }
    found = referential_integrity(tables, [("facts", "k", "names", "id"), ("none", "k", "names", "id")])
    assert {tuple(row) for row in found.collect()} == {("facts", "k", "names", 1, 3), ("none", "k", "names", 0, 0)}


def test_sql_over_stored_tables(spark, scratch):
    write_table(spark.createDataFrame([(1, "x"), (2, "y"), (3, "x")], "n int, kind string"), f"{scratch}/items")
    write_table(spark.createDataFrame([("x", "first")], "kind string, name string"), f"{scratch}/kinds")
    paths = {"items": f"{scratch}/items", "kinds": f"{scratch}/kinds"}
    rows = query_layer(spark, paths, "SELECT name, sum(n) AS total FROM items JOIN kinds USING (kind) GROUP BY name").collect()
    assert [tuple(row) for row in rows] == [("first", 4)]


def test_rollup_of_two_events(spark):
    gold = {
        "dim_time": spark.createDataFrame([("t1", 8, 5, 4, 2026), ("t2", 9, 6, 4, 2026)], "time_key string, hour int, day int, month int, year int"),
        "dim_location": spark.createDataFrame([("l1", "c", "d"), ("l2", "c2", "d")], "location_key string, city_name string, district_name string"),
        "dim_incident": spark.createDataFrame([("i", "Fire")], "incident_key string, category_name string"),
        "fact_security_events": spark.createDataFrame(
            [("e1", "t1", "l1", "i", 10.0), ("e2", "t2", "l2", "i", None)],
            "event_id string, time_key string, location_key string, incident_key string, security_score_contribution double",
        ),
    }
    rows = {tuple(row) for row in star_rollup(gold).collect()}
    assert ("all", "all", None, None, None, None, None, None, 2, 10.0) in rows
    assert ("all", "month", None, None, 2026, 4, None, "Fire", 2, 10.0) in rows
    assert ("city", "all", "c2", None, None, None, None, None, 1, None) in rows
    assert ("district", "day", "c", "d", 2026, 4, 5, "Fire", 1, 10.0) in rows
    # Per category and over all: places all, city, district by times all, year, month, day.
    assert len(rows) == 2 * ((1 + 1 + 1 + 2) + 2 * (2 + 2 + 2 + 2))
