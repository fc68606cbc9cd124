"""Keyed tables kept as parts, refreshes that use them, and the streamed index. All rows are made up for the tests."""

import os
import random
from datetime import datetime

import pytest

from tests.fixtures import EDGE_REPORTS, reports, weights
from wardwatch.plans import layers
from wardwatch.sources import parts, tables
from wardwatch.streaming import ingest

SCHEMA = "k string, g int, v string, w double"


def files_under(folder):
    return {os.path.join(top, name): os.stat(os.path.join(top, name)).st_mtime_ns for top, _, names in os.walk(folder) for name in names}


def test_merges_equal_a_dictionary_and_leave_earlier_files_alone(spark, scratch):
    rng = random.Random(5)
    expected, previous, before = {}, None, {}
    for step, size in enumerate([60, 9, 1, 12, 3, 0, 8]):
        batch = {(rng.choice([None, *"abcdefgh"]), rng.randint(0, 9)): (rng.choice([None, "x", "y"]), rng.choice([None, 0.5])) for _ in range(size)}
        path = f"{scratch}/v{step}"
        rows = spark.createDataFrame([(*k, *v) for k, v in batch.items()], SCHEMA)
        if step == 0:
            tables.write_table(rows, path)
        else:
            parts.merge_part(rows, ["k", "g"], path, previous, max_parts=3)
            counts = {
                "inserted": len(batch.keys() - expected.keys()),
                "replaced": sum(expected.get(k, v) != v for k, v in batch.items()),
                "unchanged": sum(expected.get(k) == v for k, v in batch.items()),
            }
            assert parts.merged_changes(spark, path) == counts
            assert len(parts.manifest(spark, path)) <= 3
        expected |= batch
        stored = [tuple(r) for r in tables.read_table(spark, path).collect()]
        assert len(stored) == len(expected)
        assert {r[:2]: r[2:] for r in stored} == expected
        now = files_under(scratch)
        assert before.items() <= now.items()
        before, previous = now, path


def test_a_table_kept_as_parts_is_never_read_in_part(spark, scratch):
    rows = spark.createDataFrame([("a", 1, "x", 0.5)], SCHEMA)
    tables.write_table(rows, f"{scratch}/old")
    parts.merge_part(rows, ["k"], f"{scratch}/new", f"{scratch}/old")
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(f"{scratch}/new")
    assert tables.query_layer(spark, {"merged": f"{scratch}/new"}, "SELECT count(*) AS n FROM merged").first().n == 1


def test_older_rows_are_not_shuffled_when_few_were_replaced(spark, scratch):
    tables.write_table(spark.range(20_000).selectExpr("sha1(string(id)) AS k", "id AS v"), f"{scratch}/old")
    # Many new keys and few replaced ones: only the latter matter to readers.
    rows = spark.range(19_990, 40_000).selectExpr("sha1(string(id)) AS k", "-id AS v")
    parts.merge_part(rows, ["k"], f"{scratch}/new", f"{scratch}/old")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        merged = tables.read_table(spark, f"{scratch}/new")
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert merged.count() == 40_000 and merged.where("v < 0").count() == 20_010
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


MARCH, APRIL, MAY = (datetime(2026, month, 7) for month in (3, 4, 5))
MOVED = [("a3", "6/4/2026 10:00", "feed_a", "Crime", "TP.HCM", "Quận 10", "1.0", None, None)]


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_a_month_that_comes_late_is_merged_below_later_ones(spark, scratch):
    april, march = reports(spark, MOVED, APRIL), reports(spark, EDGE_REPORTS, MARCH)
    layers.refresh_layers(spark, april, weights(spark), f"{scratch}/late")
    late = layers.refresh_layers(spark, april.unionAll(march), weights(spark), f"{scratch}/late")
    assert rows_of(late) == rows_of(layers.refresh_layers(spark, april.unionAll(march), weights(spark), f"{scratch}/ordered"))
    silver = layers.committed_batches(spark, f"{scratch}/late")["2026-04"]
    facts = {r.incident_id: r.event_timestamp for r in tables.read_table(spark, f"{silver}/fact_extracted_incidents").collect()}
    assert len(facts) == 9 and facts["a3"] == datetime(2026, 4, 6, 10)


def test_incremental_refresh_counts_what_each_month_changed(spark, scratch):
    march, may = reports(spark, EDGE_REPORTS, MARCH), reports(spark, EDGE_REPORTS[:1], MAY)
    april = reports(spark, [*MOVED, EDGE_REPORTS[4], ("b1", "7/4/2026 9:00", "feed_a", "Fire", "TP.HCM", "Quận 3", "1.0", None, None)], APRIL)
    everything = march.unionAll(april).unionAll(may)
    root = f"{scratch}/ordered"
    assert layers.incremental_refresh(spark, everything, weights(spark), root, stop_after=1) is None
    first = layers.current_gold(spark, f"{root}/gold")
    assert tables.read_table(spark, f"{first}/gold_hourly_security_index").count() == 5
    months = {r.landing_month: tuple(r)[1:] for r in layers.incremental_refresh(spark, everything, weights(spark), root).collect()}
    # April moves an incident to an hour of its own, repeats one and adds one; May repeats one.
    assert months == {"2026-03": (10, 9, 0, 0, 9, 5, 5), "2026-04": (3, 1, 1, 1, 10, 6, 3), "2026-05": (1, 0, 0, 1, 10, 6, 0)}

    late = f"{scratch}/late"
    layers.incremental_refresh(spark, march.unionAll(may), weights(spark), late)
    again = layers.incremental_refresh(spark, everything, weights(spark), late)
    assert {r.landing_month: tuple(r)[1:] for r in again.collect()} == months
    index = [tables.read_table(spark, f"{layers.current_gold(spark, f'{r}/gold')}/gold_hourly_security_index") for r in (root, late)]
    assert rows_of(index[0]) == rows_of(index[1])


def test_a_failed_refresh_leaves_the_old_gold(spark, scratch, monkeypatch):
    raw = reports(spark, EDGE_REPORTS, MARCH)
    layers.refresh_layers(spark, raw, weights(spark), scratch)
    current = layers.current_gold(spark, f"{scratch}/gold")
    monkeypatch.setattr(layers, "hourly_security_index", lambda hotspots: hotspots.select("no such column"))
    with pytest.raises(Exception, match="no such column"):
        layers.refresh_layers(spark, raw.unionAll(reports(spark, MOVED, APRIL)), weights(spark), scratch)
    assert layers.current_gold(spark, f"{scratch}/gold") == current
    assert tables.read_table(spark, f"{current}/gold_hourly_security_index").count() == 5


def test_streamed_index_follows_changed_weights(spark, scratch):
    def land(rows, landed_at):
        reports(spark, rows, landed_at).coalesce(1).write.parquet(f"{scratch}/in/landing={landed_at:%Y%m%d}")

    land(EDGE_REPORTS, APRIL)
    ingest.ingest(spark, f"{scratch}/in", f"{scratch}/out", weights(spark), keep_index=True)
    lighter = weights(spark).selectExpr("label", "IF(label = 'Fire', 1, severity_weight) AS severity_weight")
    land([("b1", "7/4/2026 9:00", "feed_a", "Fire", "TP.HCM", "Quận 3", "1.0", None, None)], MAY)
    silver = ingest.ingest(spark, f"{scratch}/in", f"{scratch}/out", lighter, keep_index=True)
    index = ingest.stored_index(spark, f"{scratch}/out")
    assert rows_of(index) == rows_of(layers.build_gold(spark, silver, f"{scratch}/gold"))
    scores = {(r.calculation_hour, r.district_name): r.security_score for r in index.collect()}
    assert scores[("2026-04-05 08:00:00", "Quận 1")] == pytest.approx(40 / 3)


def test_every_landing_of_a_micro_batch_has_its_own_audit(spark, scratch):
    for landed_at, rows in ((MARCH, EDGE_REPORTS), (APRIL, MOVED)):
        reports(spark, rows, landed_at).coalesce(1).write.parquet(f"{scratch}/in/landing={landed_at:%Y%m%d}")
    silver = ingest.ingest(spark, f"{scratch}/in", f"{scratch}/out", weights(spark))
    audits = spark.read.json(f"{silver}/{layers.AUDIT_TABLE}").collect()
    assert sorted((a.landed_at[:10], a.total_processed, a.duplicates_dropped) for a in audits) == [("2026-03-07", 10, 1), ("2026-04-07", 1, 0)]


def test_streamed_index_counts_places_that_share_a_key_as_gold_does(spark, scratch):
    # District 'C' of 'A-B' and district 'B-C' of 'A' have one key; the second lands later.
    for landed_at, name, city, district in ((MARCH, "c1", "A-B", "C"), (APRIL, "c2", "A", "B-C")):
        rows = [(name, "5/3/2026 8:00", "feed_a", "Fire", city, district, "0.5", None, None)]
        reports(spark, rows, landed_at).coalesce(1).write.parquet(f"{scratch}/in/landing={landed_at:%Y%m%d}")
    silver = ingest.ingest(spark, f"{scratch}/in", f"{scratch}/out", weights(spark), keep_index=True, files_per_batch=1)
    index = ingest.stored_index(spark, f"{scratch}/out")
    assert {r.district_name: r.total_incidents for r in index.collect()} == {"C": 2, "B-C": 2}
    assert rows_of(index) == rows_of(layers.build_gold(spark, silver, f"{scratch}/gold"))
