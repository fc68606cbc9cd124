"""Streamed landings merge into silver like sequential batches and survive restarts."""

import os
from datetime import datetime, timezone

from tests import fixtures
from wardwatch.plans import layers
from wardwatch.streaming import ingest

LANDINGS = [
    (datetime(2026, 4, 7, 6), fixtures.EDGE_REPORTS[:4]),
    (datetime(2026, 4, 7, 12), fixtures.EDGE_REPORTS[4:]),
    # A correction of a3 (moved an hour) and a late report of a10 weeks before landing.
    (datetime(2026, 4, 30, 6), [
        ("a3", "6/4/2026 10:00", "feed_a", "Crime", "TP.HCM", "Quận 10", "1.0", None, None),
        ("a10", "2/3/2026 11:30", "feed_b", "Fire", "TP.HCM", "Quận 3", "0.9", None, None),
    ]),
    # Two landings that correct a1 in opposite ways: the later landing must win.
    (datetime(2026, 5, 1, 6), [("a1", "5/4/2026 23:00", "feed_a", "Fire", "TP.HCM", "Quận 1", "0.9", None, None)]),
    (datetime(2026, 5, 1, 12), [("a1", "5/4/2026 08:05", "feed_b", "Fire", "TP.HCM", "Quận 1", "0.1", None, None)]),
]


def _land(spark, folder):
    for landed_at, rows in LANDINGS:
        target = os.path.join(folder, f"landing={landed_at:%Y%m%d%H%M%S}")
        fixtures.reports(spark, rows, landed_at).drop("landed_at").coalesce(1).write.parquet(target)
        stamp = landed_at.replace(tzinfo=timezone.utc).timestamp()
        for name in os.listdir(target):
            if name.endswith(".parquet"):
                os.utime(os.path.join(target, name), (stamp, stamp))


def _facts(spark, root):
    return sorted(map(str, ingest.stream_silver_facts(spark, root).collect()))


def _sequential(spark, scratch):
    previous = None
    for n, (landed_at, rows) in enumerate(LANDINGS):
        target = f"{scratch}/seq/{n}"
        layers.build_silver(spark, fixtures.reports(spark, rows, landed_at), fixtures.weights(spark), target, previous)
        previous = target
    return previous


def test_stream_equals_landing_by_landing_merges(spark, scratch):
    _land(spark, f"{scratch}/landed")
    root = f"{scratch}/stream"
    # All five landings in one micro-batch: the files carry no landing column,
    # so the later landing must win through the files' own times.
    ingest.ingest(spark, f"{scratch}/landed", root, fixtures.weights(spark), keep_index=True, files_per_batch=5)
    expected = _sequential(spark, scratch)
    want = sorted(map(str, layers.read_layer(spark, expected, ["fact_extracted_incidents"])["fact_extracted_incidents"].collect()))
    assert _facts(spark, root) == want
    facts = {r.incident_id: r for r in ingest.stream_silver_facts(spark, root).collect()}
    assert facts["a1"].event_timestamp == datetime(2026, 4, 5, 8, 5)
    assert facts["a10"].event_timestamp == datetime(2026, 3, 2, 11, 30)
    index = {(r.calculation_hour, r.district_name): r.total_incidents for r in ingest.stored_index(spark, root).collect()}
    gold_index = {
        (r.calculation_hour, r.district_name): r.total_incidents
        for r in layers.build_gold(spark, expected, f"{scratch}/gold").collect()
    }
    assert index == gold_index
    assert ("2026-04-06 09:00:00", "Quận 10") not in index


def test_stop_and_restart_gives_the_same_rows(spark, scratch):
    _land(spark, f"{scratch}/landed")
    whole = f"{scratch}/whole"
    ingest.ingest(spark, f"{scratch}/landed", whole, fixtures.weights(spark), files_per_batch=1)
    stopped = f"{scratch}/stopped"
    ingest.ingest(spark, f"{scratch}/landed", stopped, fixtures.weights(spark), files_per_batch=1, max_batches=2)
    assert len(layers.committed_batches(spark, stopped)) == 2
    ingest.ingest(spark, f"{scratch}/landed", stopped, fixtures.weights(spark), files_per_batch=1)
    assert _facts(spark, stopped) == _facts(spark, whole)
    assert len(layers.committed_batches(spark, stopped)) == len(LANDINGS)
