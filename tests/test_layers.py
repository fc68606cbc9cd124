"""Silver and gold builds, merges and refreshes on hand-written batches."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests import fixtures
from wardwatch.operators.merge import DuplicateKeyError, upsert
from wardwatch.plans import layers
from wardwatch.sources import tables


def test_first_load_audit_tables_and_index(spark, scratch):
    audit = layers.build_silver(spark, fixtures.reports(spark), fixtures.weights(spark), f"{scratch}/silver").first()
    assert audit.asDict() == {
        "missing_timestamps": 2,
        "missing_cities": 2,
        "missing_districts": 4,
        "duplicates_dropped": 1,
        "total_processed": 10,
    }
    silver = layers.read_layer(spark, f"{scratch}/silver", layers.SILVER_TABLES)
    assert silver["fact_extracted_incidents"].count() == 9
    assert silver["dim_sources"].count() == 3
    assert silver["dim_incident_categories"].count() == 7
    units = silver["dim_administrative_units"]
    assert units.where("unit_level = 'City'").count() == 4
    assert units.where("unit_level = 'District'").count() == 8

    facts = {r.incident_id: r for r in silver["fact_extracted_incidents"].collect()}
    assert facts["a2"].event_timestamp == datetime(2026, 4, 5, 8, 40)
    assert facts["a5"].latitude is None  # 106.70 does not fit a latitude
    assert all(facts[i].event_timestamp is None for i in ("a6", "a7", "a8", "a9"))

    index = layers.build_gold(spark, f"{scratch}/silver", f"{scratch}/gold")
    got = {(r[0], r[1]): r[2:] for r in _rows_any(index)}
    assert got[("2026-04-05 08:00:00", "Quận 1")] == (3, 40.0, "Warning")
    assert got[("2026-04-06 09:00:00", "Quận 10")] == (1, 70.0, "Dangerous")
    assert got[("2026-04-06 09:00:00", "Quận Bình Thạnh")] == (1, 30.0, "Warning")
    assert got[(None, "")] == (1, 90.0, "Dangerous")
    assert got[(None, "Unknown")] == (3, 10.0, "Safe")
    assert len(got) == 5

    gold = layers.read_layer(spark, f"{scratch}/gold", layers.GOLD_TABLES)
    assert gold["dim_time"].count() == 6
    weekend = {r.event_timestamp for r in gold["dim_time"].where("is_weekend").collect()}
    assert weekend == {datetime(2026, 4, 5, 8, 5), datetime(2026, 4, 5, 8, 40), datetime(2026, 4, 5, 8, 59)}


def _rows_any(df):
    return [tuple(r) for r in df.select("calculation_hour", "district_name", "total_incidents", "security_score", "status_label").collect()]


def test_merging_the_same_batch_again_changes_nothing(spark, scratch):
    raw, w = fixtures.reports(spark), fixtures.weights(spark)
    layers.build_silver(spark, raw, w, f"{scratch}/v1")
    layers.build_silver(spark, raw, w, f"{scratch}/v2", previous_root=f"{scratch}/v1")
    for name in layers.SILVER_TABLES:
        first = layers.read_layer(spark, f"{scratch}/v1", [name])[name]
        second = layers.read_layer(spark, f"{scratch}/v2", [name])[name]
        assert sorted(map(str, first.collect())) == sorted(map(str, second.collect())), name


def test_second_batch_replaces_and_inserts(spark, scratch):
    w = fixtures.weights(spark)
    layers.build_silver(spark, fixtures.reports(spark), w, f"{scratch}/v1")
    later = [
        ("a3", "6/4/2026 10:00", "feed_a", "Crime", "TP.HCM", "Quận 10", "1.0", None, None),
        ("a10", "7/4/2026 11:30", "feed_b", "Fire", "TP.HCM", "Quận 3", "0.9", None, None),
    ]
    audit = layers.build_silver(
        spark, fixtures.reports(spark, later, datetime(2026, 4, 9)), w, f"{scratch}/v2", f"{scratch}/v1"
    ).first()
    assert audit.total_processed == 2
    facts = layers.read_layer(spark, f"{scratch}/v2", ["fact_extracted_incidents"])["fact_extracted_incidents"]
    assert facts.count() == 10
    assert facts.where("incident_id = 'a3'").first().event_timestamp == datetime(2026, 4, 6, 10, 0)
    index = layers.build_gold(spark, f"{scratch}/v2", f"{scratch}/gold")
    keys = {(r.calculation_hour, r.district_name) for r in index.collect()}
    assert ("2026-04-06 09:00:00", "Quận 10") not in keys
    assert ("2026-04-06 10:00:00", "Quận 10") in keys
    # Gold is replaced whole on a rebuild, so nothing of the first batch's index lingers.
    assert index.agg(F.sum("total_incidents")).first()[0] == 10


def test_merge_refuses_to_write_the_folder_it_reads(spark, scratch):
    raw, w = fixtures.reports(spark), fixtures.weights(spark)
    layers.build_silver(spark, raw, w, f"{scratch}/v1")
    with pytest.raises(ValueError):
        layers.build_silver(spark, raw, w, f"{scratch}/v1", previous_root=f"{scratch}/v1")


def test_upsert_null_safe_and_duplicate_keys(spark):
    target = spark.createDataFrame([(None, "old-null"), ("k1", "old-1"), ("k2", "old-2")], "k string, v string")
    updates = spark.createDataFrame([(None, "new-null"), ("k2", "new-2"), ("k3", "new-3")], "k string, v string")
    merged = upsert(target, updates, ["k"])
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(
        [(None, "new-null"), ("k1", "old-1"), ("k2", "new-2"), ("k3", "new-3")], key=str
    )
    again = upsert(merged, updates, ["k"])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)
    assert sorted(map(tuple, upsert(None, updates, ["k"]).collect()), key=str) == sorted(map(tuple, updates.collect()), key=str)
    repeated = spark.createDataFrame([(None, "a"), (None, "b")], "k string, v string")
    with pytest.raises(DuplicateKeyError):
        upsert(target, repeated, ["k"])


def test_write_table_refuses_its_own_input_and_keeps_it(spark, scratch):
    path = f"{scratch}/t"
    tables.write_table(spark.range(5), path)
    stored = tables.read_table(spark, path)
    with pytest.raises(ValueError):
        tables.write_table(stored.withColumn("id", F.col("id") + 1), path)
    assert sorted(r.id for r in tables.read_table(spark, path).collect()) == [0, 1, 2, 3, 4]
    tables.write_table(spark.range(3), path)
    assert tables.read_table(spark, path).count() == 3


def test_reading_a_missing_table_is_an_error(spark, scratch):
    with pytest.raises(tables.TableNotFound):
        tables.read_table(spark, f"{scratch}/nothing-here")
    assert tables.read_table_if_exists(spark, f"{scratch}/nothing-here") is None


def test_audit_log_is_replaced(spark, scratch):
    path = f"{scratch}/audit"
    from wardwatch.operators.audit import quality_audit

    raw = fixtures.reports(spark)
    tables.write_audit_log(quality_audit(raw.limit(2)), path)
    tables.write_audit_log(quality_audit(raw), path)
    rows = tables.read_audit_log(spark, path).collect()
    assert len(rows) == 1 and rows[0].total_processed == 10


def test_empty_audit_gives_zeros(spark):
    from wardwatch.operators.audit import quality_audit

    row = quality_audit(fixtures.reports(spark).where(F.lit(False))).first()
    assert tuple(row) == (0, 0, 0, 0, 0)


def test_refresh_resumes_after_a_stop(spark, scratch):
    march = fixtures.reports(spark, fixtures.EDGE_REPORTS[:5], datetime(2026, 3, 20))
    april = fixtures.reports(
        spark,
        [("a3", "6/4/2026 10:00", "feed_a", "Crime", "TP.HCM", "Quận 10", "1.0", None, None)] + fixtures.EDGE_REPORTS[5:],
        datetime(2026, 4, 9),
    )
    raw, w = march.unionByName(april), fixtures.weights(spark)
    straight = layers.refresh_layers(spark, raw, w, f"{scratch}/straight")
    assert layers.refresh_layers(spark, raw, w, f"{scratch}/stopped", stop_after=1) is None
    assert list(layers.committed_batches(spark, f"{scratch}/stopped")) == ["2026-03"]
    resumed = layers.refresh_layers(spark, raw, w, f"{scratch}/stopped")
    assert sorted(map(str, straight.collect())) == sorted(map(str, resumed.collect()))
    hours = {(r.calculation_hour, r.district_name) for r in straight.collect()}
    assert ("2026-04-06 10:00:00", "Quận 10") in hours
    # Rerunning over committed months changes nothing.
    again = layers.refresh_layers(spark, raw, w, f"{scratch}/stopped")
    assert sorted(map(str, again.collect())) == sorted(map(str, straight.collect()))


def test_late_arrivals_edges(spark):
    from wardwatch.operators.audit import late_arrivals_by_feed

    landed = datetime(2026, 4, 10, 12, 0)
    rows = [
        ("l1", "9/4/2026 12:00", "feed_a", "Fire", "X", "Y", "0.5", None, None),  # exactly 24 h: not late
        ("l2", "9/4/2026 11:59", "feed_a", "Fire", "X", "Y", "0.5", None, None),  # 24 h 1 min: late
        ("l3", "10/4/2026 12:30", "feed_a", "Fire", "X", "Y", "0.5", None, None),  # after landing
        ("l4", None, "feed_a", "Fire", "X", "Y", "0.5", None, None),  # undated
        ("l5", "1/3/2026 00:00", "feed_a", "Fire", "X", "Y", "0.5", None, None),  # weeks late
    ]
    got = late_arrivals_by_feed(fixtures.reports(spark, rows, landed, feed="feed_a")).collect()
    assert len(got) == 1
    row = got[0]
    assert (row.feed_folder, row.landing_date, row.reports, row.dated, row.late) == ("feed_a", "2026-04-10", 5, 4, 2)
    assert row.max_delay_hours == (landed - datetime(2026, 3, 1)) // timedelta(hours=1)

    only_early = late_arrivals_by_feed(fixtures.reports(spark, rows[2:4], landed, feed="feed_a")).first()
    # Half an hour before the event rounds down to -1 hour.
    assert (only_early.dated, only_early.late, only_early.max_delay_hours) == (1, 0, -1)
