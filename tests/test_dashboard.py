"""Dashboard list and classifier, which have no single fixed answer, checked by their laws."""

from pyspark.sql import functions as F

from tests.oracle import data_dir, duckdb_rows
from wardwatch.plans import expected_sql as sql
from wardwatch.plans import jobs


def test_dashboard_view_laws_and_size(spark):
    folder = data_dir("odd")
    rows = jobs.dashboard_view(
        spark, folder, "Fire", "Quận 1", "2026-01-01 00:00:00", "2026-06-30 00:00:00"
    ).collect()
    assert rows
    for r in rows:
        assert r.incident_type.strip().lower() == "fire"
        assert r.event_time is None or "2026-01-01" <= r.event_time.strftime("%Y-%m-%d") <= "2026-06-30"
        assert r.time_of_day == ("N/A" if r.event_time is None else r.event_time.strftime("%H:%M:%S"))
        assert r.lat is not None and r.lon is not None
    _, expected = duckdb_rows(
        f"""WITH {sql.EXPORTS} SELECT count(*) FROM exports
        WHERE {sql.in_range('event_time', '1900-01-01 00:00:00', '2099-12-31 00:00:00', True)}
          AND {sql.norm_type('incident_type')} = 'fire' AND contains(district_name, 'Quận 1')
          AND (event_time IS NULL OR event_time BETWEEN TIMESTAMP '2026-01-01' AND TIMESTAMP '2026-06-30')""",
        folder,
    )
    assert len(rows) == expected[0][0]


def test_classifier_beats_the_bar_on_later_reports(spark):
    result = jobs.incident_type_classifier(spark, data_dir("sf0.01"))
    stats = result.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("label") == F.col("predicted_label")).cast("double")).alias("accuracy"),
    ).first()
    assert stats.n > 0
    assert stats.accuracy >= 0.7
    labels = {r.label for r in jobs.load(spark, data_dir("sf0.01"), "category_weights").collect()}
    assert {r.predicted_label for r in result.select("predicted_label").distinct().collect()} <= labels
