"""Publishing gold versions, and the changes between two of them."""

import pytest

from tests.oracle import data_dir
from wardwatch.operators.gold import index_changes
from wardwatch.plans import jobs, layers
from wardwatch.sources.tables import read_table

INDEX = "calculation_hour string, district_name string, total_incidents bigint, security_score double"


def test_changes_between_two_indexes(spark):
    old = spark.createDataFrame([("h1", "a", 1, 10.0), ("h1", "b", 2, 20.0), (None, "a", 3, 30.0), ("h2", "a", 4, None)], INDEX)
    new = spark.createDataFrame([("h1", "a", 1, 10.0), (None, "a", 5, 30.0), ("h2", "a", 4, None), ("h3", "c", 6, 60.0)], INDEX)
    assert {tuple(row) for row in index_changes(old, new).collect()} == {
        ("h1", "b", "removed", 2, None, 20.0, None),
        (None, "a", "changed", 3, 5, 30.0, 30.0),
        ("h3", "c", "added", None, 6, None, 60.0),
    }


def test_failed_rebuild_leaves_the_current_version(spark, scratch):
    folder = data_dir("sf0.001")
    assert layers.current_gold(spark, f"{scratch}/gold") is None
    reports, weights = (jobs.load(spark, folder, name) for name in ("incident_reports", "category_weights"))
    layers.build_silver(spark, reports, weights, f"{scratch}/silver")
    first = layers.publish_gold(spark, f"{scratch}/silver", f"{scratch}/gold")
    with pytest.raises(Exception, match="missing"):
        layers.publish_gold(spark, f"{scratch}/missing", f"{scratch}/gold")
    assert layers.current_gold(spark, f"{scratch}/gold") == first
    for name in layers.GOLD_TABLES:
        assert read_table(spark, f"{first}/{name}").count() > 0
    second = layers.publish_gold(spark, f"{scratch}/silver", f"{scratch}/gold")
    assert layers.current_gold(spark, f"{scratch}/gold") == second != first
