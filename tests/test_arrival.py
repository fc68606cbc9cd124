"""Silver and stored tables under awkward arrivals. All reports are made up for the tests."""

import os
from datetime import datetime

import pytest

from tests.fixtures import EDGE_REPORTS, reports, weights
from wardwatch.operators.requests import parse_bound
from wardwatch.operators.serving import InvalidParameter
from wardwatch.operators import serving
from wardwatch.plans import layers
from wardwatch.sources import tables
from wardwatch.streaming import ingest

OLD = [("x1", "5/4/2026 8:00", "old source", "Fire", "TP.HCM", "Quận 1", "0.5", None, None), ("x2", "5/4/2026 8:00", "feed_a", "Fire", "TP.HCM", "Quận 1", "0.5", None, None)]
NEW = [("x1", "5/4/2026 9:00", "new source", "Crime", "TP.HCM", "Quận 3", "0.5", None, None)]


def land(spark, root, rows, landed_at, modified):
    """Land one file that holds ``rows``, dated ``modified``."""
    folder = f"{root}/landing={landed_at:%Y%m%d%H}"
    reports(spark, rows, landed_at).coalesce(1).write.parquet(folder)
    for name in os.listdir(folder):
        os.utime(f"{folder}/{name}", (modified.timestamp(),) * 2)


@pytest.mark.parametrize("files_per_batch", [1, 128])
def test_latest_landing_wins_in_whatever_order_files_arrive(spark, scratch, files_per_batch):
    land(spark, f"{scratch}/in", NEW, datetime(2026, 4, 9), datetime(2026, 4, 9))
    land(spark, f"{scratch}/in", OLD, datetime(2026, 4, 7), datetime(2026, 4, 10))
    silver = ingest.ingest(spark, f"{scratch}/in", f"{scratch}/out", weights(spark), files_per_batch=files_per_batch)
    facts = {r.incident_id: r.event_timestamp.hour for r in tables.read_table(spark, f"{silver}/fact_extracted_incidents").collect()}
    assert facts == {"x1": 9, "x2": 8}
    names = {r.source_name for r in tables.read_table(spark, f"{silver}/dim_sources").collect()}
    assert names == {"old source", "new source", "feed_a"}


def test_files_much_older_than_the_newest_are_read(spark, scratch):
    land(spark, f"{scratch}/in", NEW, datetime(2026, 4, 9), datetime(2026, 4, 9))
    silver = ingest.ingest(spark, f"{scratch}/in", f"{scratch}/out", weights(spark))
    land(spark, f"{scratch}/in", OLD, datetime(2026, 2, 7), datetime(2026, 2, 7))
    silver = ingest.ingest(spark, f"{scratch}/in", f"{scratch}/out", weights(spark))
    assert tables.read_table(spark, f"{silver}/fact_extracted_incidents").count() == 2


def test_grown_month_is_merged_again_below_later_months(spark, scratch):
    march, april = datetime(2026, 3, 7), datetime(2026, 4, 7)
    first = reports(spark, OLD[:1], march).unionAll(reports(spark, NEW, april))
    layers.refresh_layers(spark, first, weights(spark), scratch)
    layers.refresh_layers(spark, first.unionAll(reports(spark, OLD[1:], march)), weights(spark), scratch)
    silver = layers.committed_batches(spark, scratch)["2026-04"]
    facts = {r.incident_id: r.event_timestamp.hour for r in tables.read_table(spark, f"{silver}/fact_extracted_incidents").collect()}
    assert facts == {"x1": 9, "x2": 8}


@pytest.mark.parametrize("name", ["plain", "with space", "quận"])
def test_a_table_cannot_overwrite_what_it_reads(spark, scratch, monkeypatch, name):
    path = f"{scratch}/{name}"
    spark.range(5).write.parquet(path)
    relative = os.path.relpath(path, os.getcwd())
    for target in (path, f"file:{path}", f"{path}/", relative):
        with pytest.raises(ValueError, match="refusing"):
            tables.write_table(tables.read_table(spark, path), target)
    assert tables.read_table(spark, path).count() == 5
    tables.write_table(tables.read_table(spark, path), f"{path} copy")


def test_date_bounds_end_with_the_text(spark):
    with pytest.raises(InvalidParameter):
        serving.parse_bound("2026-03-01\n")
    rows = spark.createDataFrame([("2026-03-01\n",), ("2026-03-01",)], "t string")
    assert [r[0] is None for r in rows.select(parse_bound(rows.t)).collect()] == [True, False]


def test_ad_hoc_sql_reads_stored_tables_by_name(spark, scratch):
    tables.write_table(spark.range(4), f"{scratch}/some_numbers")
    assert tables.query_layer(spark, {"some_numbers": f"{scratch}/some_numbers"}, "SELECT sum(id) AS s FROM some_numbers").first().s == 6


def test_only_reports_with_a_later_landing_are_looked_up(spark, scratch):
    """So few that the reports needn't be shuffled again to mark them."""
    first, second = (reports(spark, landed_at=datetime(2026, 4, day)) for day in (7, 8))
    raw = first.unionAll(second.where("id IN ('a1', 'a6')"))
    layers.store_survivors(spark, raw, f"{scratch}/survivors", "landed_at")
    assert sorted(r.incident_id for r in spark.read.parquet(f"{scratch}/survivors_latest").collect()) == ["a1", "a6"]
    stored = spark.read.parquet(f"{scratch}/survivors")
    assert sorted((r.id, r.landed_at.day) for r in stored.where("superseded").collect()) == [("a1", 7), ("a6", 7)]
    assert stored.count() == len({r[0] for r in EDGE_REPORTS}) + 2


def test_only_reports_with_a_repeated_id_are_compared(spark, scratch, monkeypatch):
    unnamed = [(None, *row[1:]) for row in EDGE_REPORTS[:2]]
    raw = reports(spark, [*EDGE_REPORTS, *unnamed])
    compared, dedup = [], layers.dedup_landings
    expected = sorted(map(str, layers.dedup_incidents(layers.prepare_reports(raw)).collect()))

    def recorded(prepared, landing):
        compared.append(sorted(str(r.id) for r in prepared.select("id").collect()))
        return dedup(prepared, landing)

    def survivors(path):
        return sorted(map(str, layers.store_survivors(spark, raw, path, "landed_at").drop("landed_at", "superseded").collect()))

    monkeypatch.setattr(layers, "dedup_landings", recorded)
    assert survivors(f"{scratch}/few") == expected
    # With too many repeated ids to send around, all reports are compared.
    monkeypatch.setattr(layers, "MAX_REPEATED_IDS", 1)
    assert survivors(f"{scratch}/many") == expected
    assert compared[0] == ["None", "None", "a2", "a2"] and len(compared[1]) == 12
