"""Small hand-written report batches. All texts, places and numbers are made up for the tests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardwatch.sources.bronze import REPORT_FIELDS

# id, timestamp, source, label, city, district, confidence, latitude, longitude
EDGE_REPORTS = [
    ("a1", "Chủ nhật, 5/4/2026, 08:05 (GMT+7)", "feed_a", "Fire", "TP.HCM", "Quận 1", "0.75", "10.78", "106.70"),
    ("a2", "08:40 05/04/2026", " feed_b ", " Traffic Jam ", "TP.HCM", "Quận 1", "0.5", None, None),
    ("a2", "5/4/2026 7:00", "feed_a", "Crime", "TP.HCM", "Quận 3", "0.25", None, None),
    ("a3", "6/4/2026 9:00", "feed_a", "Crime", "TP.HCM", "Quận 10", "1.0", None, None),
    ("a4", "6/4/2026 9:59", "feed_b", "Traffic Accident", "TP.HCM", "Quận Bình Thạnh", "n/a", None, None),
    ("a5", "5/4/2026 8:59", "feed_b", "Public Disorder", "Hà Nội", "Quận 1", "0.5", "106.70", "10.78"),
    ("a6", None, None, None, None, None, None, None, None),
    ("a7", "  ", "feed_a", "Fire", "", " ", "0.5", "0", "0"),
    ("a8", "5/4/2026", "feed_a", "fire", "TP.HCM", None, "0.5", None, None),
    ("a9", "31/2/2026 8:05", "feed_b", "Traffic Jam", "Hà Nội", None, "0.25", None, None),
]

WEIGHTS = [("Traffic Jam", 1), ("Public Disorder", 2), ("Traffic Accident", 3), ("Crime", 7), ("Fire", 9)]

FIRST_LANDING = datetime(2026, 4, 7, 6, 0)


def reports(spark: SparkSession, rows=EDGE_REPORTS, landed_at: datetime = FIRST_LANDING, feed: str = "feed") -> DataFrame:
    full = [
        (i, ts, f"Title {i}", f"Summary {i}", src, lab, city, dist, conf, f"https://news.example/{i}", lat, lon, feed, landed_at)
        for (i, ts, src, lab, city, dist, conf, lat, lon) in rows
    ]
    schema = ", ".join(f"`{c}` string" for c in REPORT_FIELDS) + ", feed_folder string, landed_at timestamp_ntz"
    return spark.createDataFrame(full, schema)


def weights(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(WEIGHTS, "label string, severity_weight int")
