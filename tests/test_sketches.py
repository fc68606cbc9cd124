"""Approximate aggregates stay within their stated error against exact answers."""

import pandas as pd
from pyspark.sql import functions as F

from tests.oracle import data_dir
from wardwatch.functions.parsing import event_timestamp
from wardwatch.functions.text import cleanse_text
from wardwatch.plans import jobs


def test_distinct_ids_within_error(spark):
    folder = data_dir("sf0.01")
    approx = {(r.district, r.event_date): (r.report_rows, r.distinct_ids) for r in jobs.approx_distinct_incidents(spark, folder).collect()}
    raw = cleanse_text(jobs.load(spark, folder, "incident_reports")).withColumn(
        "event_date", F.date_format(event_timestamp(F.col("timestamp")), "yyyy-MM-dd")
    )
    exact = {
        (r.district, r.event_date): (r.n, r.d)
        for r in raw.groupBy("district", "event_date").agg(F.count("*").alias("n"), F.countDistinct("id").alias("d")).collect()
    }
    assert set(approx) == set(exact)
    for key, (rows, estimate) in approx.items():
        n, d = exact[key]
        assert rows == n
        assert estimate >= 0
        assert abs(estimate - d) <= max(0.15 * d, 3), (key, estimate, d)


def test_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {r.label: r for r in jobs.confidence_quantiles(spark, folder).collect()}
    cleansed = jobs.cleanse_text(spark, folder).toPandas()
    scored = jobs.cast_confidence(spark, folder).toPandas()
    frame = pd.DataFrame({"label": cleansed["label"], "score": scored["confidence_score"]})
    for label, group in frame.groupby("label", dropna=False):
        values = group["score"].dropna().sort_values().to_numpy()
        row = got[label]
        assert row.scored_rows == len(values)
        if len(values) == 0:
            assert row.p50 is None and row.p90 is None
            continue
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            share = (values <= est + 1e-7).mean()
            slack = 0.01 if len(values) >= 100 else 1.0 / len(values) + 1e-9
            assert abs(share - q) <= slack + 1.0 / len(values), (label, q, share)
