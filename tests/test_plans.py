"""Physical plans: filters reach the scan, no Python evaluation, no pairing of all rows."""

import re

from pyspark.sql import functions as F

from tests.oracle import data_dir
from wardwatch.operators import serving
from wardwatch.plans import jobs
from wardwatch.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_is_pushed_into_the_stored_scan(spark, scratch):
    tables.write_table(jobs.flat_hotspots(spark, data_dir("sf0.001")), f"{scratch}/hot")
    stored = tables.read_table(spark, f"{scratch}/hot")
    plan = _plan(serving.hotspots_in_range(stored, "2026-03-01 00:00:00", "2026-03-31 23:59:59"))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan
    narrow = _plan(stored.select("incident_id").where(F.col("event_time") > F.lit("2026-03-01").cast("timestamp")))
    assert "ReadSchema: struct<incident_id:string,event_time:timestamp>" in narrow


def test_core_jobs_stay_in_the_jvm(spark):
    folder = data_dir("sf0.001")
    for name in ("hourly_security_index", "flat_hotspots", "star_events", "geocode_fallback", "heatmap_grid", "dedup_incidents"):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "EvalPython" not in plan, name
        assert "CartesianProduct" not in plan, name


def test_dedup_limits_each_id_before_the_shuffle(spark):
    plan = _plan(jobs.dedup_incidents(spark, data_dir("sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2


def test_dedup_sorts_by_hashed_id_first(spark):
    plan = _plan(jobs.dedup_incidents(spark, data_dir("sf0.001")))
    hashed = re.findall(r"xxhash64\(id#\d+, 42\) AS (\w+#\d+L)", plan)
    first = re.findall(r"Sort \[(\w+#\w+)", plan)
    assert first and set(first) <= set(hashed)


def test_api_time_range_reaches_the_raw_scan(spark):
    plan = _plan(jobs.api_hotspots_range(spark, data_dir("sf0.001")))
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "event_time" in pushed and "GreaterThanOrEqual" in pushed


def test_substring_matching_uses_equi_joins(spark):
    folder = data_dir("sf0.001")
    for name in ("geocode_fallback", "geocode_longest_match", "answer_view_requests"):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "BroadcastNestedLoopJoin" not in plan, name
        assert "CartesianProduct" not in plan, name
