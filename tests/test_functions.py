"""Column functions on hand-written edge rows."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardwatch.functions import epoch, labels, parsing, text
from wardwatch.operators import serving
from wardwatch.operators.requests import parse_bound


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_event_timestamp_rules(spark):
    cases = {
        "Chủ nhật, 5/4/2026, 08:05 (GMT+7)": datetime(2026, 4, 5, 8, 5),
        "08:40 05/04/2026": datetime(2026, 4, 5, 8, 40),
        "Cập nhật lúc 06:05 ngày 01/01/2026": datetime(2026, 1, 1, 6, 5),
        "17/1/2026 14:28:00": datetime(2026, 1, 17, 14, 28),
        "28/5/2026 8:05 PM": datetime(2026, 5, 28, 8, 5),
        "5/4/2026": None,
        "31/2/2026 8:05": None,
        "5/4/2026 24:00": None,
        "5/4/2026 8:60": None,
        "2026-03-01T10:00:00+07:00": None,
        "11 giờ trước": None,
        "  ": None,
        None: None,
    }
    rows = _one_col(spark, list(cases)).select("v", parsing.event_timestamp(F.col("v")).alias("t")).collect()
    assert {r.v: r.t for r in rows} == cases


def test_confidence_score_accepts_only_plain_numbers(spark):
    cases = {
        "0.812": 0.8119999766349792,
        " 0.5\n": 0.5,
        "1.35": 1.350000023841858,
        "-0.05": -0.05000000074505806,
        "1e-1": 0.10000000149011612,
        "n/a": None,
        "85%": None,
        "0,5": None,
        "": None,
        "NaN": None,
        "Infinity": None,
        "1.5f": None,
        "0x1p3": None,
        None: None,
    }
    rows = _one_col(spark, list(cases)).select("v", parsing.confidence_score(F.col("v")).alias("s")).collect()
    assert {r.v: r.s for r in rows} == cases


def test_fixed_point_rounds_and_rejects_overflow(spark):
    cases = {
        "16.104469": Decimal("16.10446900"),
        "12.206274995": Decimal("12.20627500"),
        "-12.206274995": Decimal("-12.20627500"),
        "0": Decimal("0E-8"),
        "1606.4444": None,
        "16,07": None,
        "": None,
        None: None,
    }
    rows = (
        _one_col(spark, list(cases))
        .select("v", parsing.fixed_point(F.col("v"), parsing.LATITUDE_TYPE).alias("d"))
        .collect()
    )
    assert {r.v: r.d for r in rows} == cases


def test_cleanse_trims_only_spaces_and_fills_nulls(spark):
    df = spark.createDataFrame(
        [(" a ", "\tb\t", None, "  ", None, " x")],
        "title string, summary string, source string, label string, city string, district string",
    )
    row = text.cleanse_text(df).first()
    assert row.title == "a"
    assert row.summary == "\tb\t"
    assert row.source == "unknown"
    assert row.label == ""
    assert row.city == "Unknown"
    assert row.district == " x"


def test_normalized_type_strips_all_white_space(spark):
    df = _one_col(spark, [" Fire ", "\tFIRE\n", " fire　", "Fi re", None])
    got = [r.n for r in df.select(text.normalized_type(F.col("v")).alias("n")).collect()]
    assert got == ["fire", "fire", "fire", "fi re", None]


def test_decode_epoch_and_render(spark):
    cases = [None, 0, 1704067200000, 1704067200000999, 1778838240123456, 1700000000]
    df = _one_col(spark, cases, "bigint").withColumn("t", epoch.decode_epoch(F.col("v")))
    df = df.withColumn("iso", epoch.iso_text(F.col("t"))).withColumn("clock", epoch.time_of_day(F.col("t")))
    rows = {r.v: (r.t, r.iso, r.clock) for r in df.collect()}
    assert rows[None] == (None, None, "N/A")
    assert rows[0] == (None, None, "N/A")
    assert rows[1704067200000] == (datetime(2024, 1, 1), "2024-01-01T00:00:00.000Z", "00:00:00")
    assert rows[1704067200000999][0] == datetime(2024, 1, 1)
    assert rows[1778838240123456][0] == datetime(2026, 5, 15, 9, 44, 0, 123000)
    assert rows[1778838240123456][1] == "2026-05-15T09:44:00.123Z"
    # Seconds are read as milliseconds and land in January 1970.
    assert rows[1700000000][0] == datetime(1970, 1, 20, 16, 13, 20)


def test_epoch_itself_has_no_iso_text(spark):
    df = _one_col(spark, ["1970-01-01 00:00:00"]).select(epoch.iso_text(F.col("v").cast("timestamp")).alias("iso"))
    assert df.first().iso is None


def test_status_labels(spark):
    df = _one_col(spark, [10.0, 29.99, 30.0, 69.9, 70.0, None], "double")
    got = [r.s for r in df.select(labels.status_label(F.col("v")).alias("s")).collect()]
    assert got == ["Safe", "Safe", "Warning", "Warning", "Dangerous", "Dangerous"]


def test_dashboard_status_is_reversed(spark):
    df = _one_col(spark, [6.9, 7.0, 8.4, 8.5], "double")
    got = [r.s for r in df.select(labels.dashboard_status(F.col("v")).alias("s")).collect()]
    assert got == ["Dangerous", "Warning", "Warning", "Safe"]


@pytest.mark.parametrize(
    "text_value, expected",
    [
        ("2026-03-01", datetime(2026, 3, 1)),
        ("2026-03-31T23:59:59.999Z", datetime(2026, 3, 31, 23, 59, 59, 999000)),
        ("2026-02-22 21:00:00", datetime(2026, 2, 22, 21)),
        ("2026-04-28T18:00:00Z", datetime(2026, 4, 28, 18)),
        ("2026-04-28T18:00:00.5", datetime(2026, 4, 28, 18, 0, 0, 500000)),
    ],
)
def test_bounds_parse_the_same_on_both_sides(spark, text_value, expected):
    assert serving.parse_bound(text_value) == expected
    assert _one_col(spark, [text_value]).select(parse_bound(F.col("v")).alias("b")).first().b == expected


@pytest.mark.parametrize("bad", ["", None, "01/03/2026", "2026-02-30", "2026-3-1", "yesterday"])
def test_bad_bounds_are_rejected(spark, bad):
    with pytest.raises(serving.InvalidParameter):
        serving.parse_bound(bad)
    assert _one_col(spark, [bad]).select(parse_bound(F.col("v")).alias("b")).first().b is None


def test_raw_epoch_range_matches_decoded_range(spark):
    raws = [None, 0, -5, 1, 999, 1000, 1740787199999, 1740787200000, 1740787200001, 1743465599999, 1743465600000,
            1740787199999999, 1740787200000000, 1740787200000999, 1743465599999999, 1743465600000000, 9999999999999,
            10000000000000]
    df = _one_col(spark, raws, "bigint")
    for start, end in [
        (datetime(2025, 3, 1), datetime(2025, 3, 31, 23, 59, 59, 999000)),
        (datetime(2025, 3, 1, 0, 0, 0, 500), datetime(2025, 3, 31, 23, 59, 59, 999999)),
        (datetime(1969, 12, 31), datetime(1970, 1, 2)),
    ]:
        covers_epoch = start <= datetime(1970, 1, 1) <= end
        raw_rule = {r.v for r in df.where(epoch.raw_epoch_between(F.col("v"), start, end, covers_epoch)).collect()}
        decoded = df.withColumn("t", F.coalesce(epoch.decode_epoch(F.col("v")), F.lit("1970-01-01").cast("timestamp")))
        lo = F.lit(start.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
        hi = F.lit(end.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
        decoded_rule = {r.v for r in decoded.where(F.col("t").between(lo, hi)).collect()}
        assert raw_rule == decoded_rule, (start, end)


@pytest.mark.parametrize("bad_type", [None, "", "  ", "\t\n"])
def test_type_filter_needs_a_type(spark, bad_type):
    df = spark.createDataFrame([("h1", None, "Fire")], "incident_id string, event_time timestamp, incident_type string")
    with pytest.raises(serving.InvalidParameter):
        serving.hotspots_by_type(df, bad_type)


def test_range_filter_needs_readable_bounds(spark):
    df = spark.createDataFrame([("h1", None)], "incident_id string, event_time timestamp")
    with pytest.raises(serving.InvalidParameter):
        serving.hotspots_in_range(df, "2026-03-01", "31/03/2026")
    with pytest.raises(serving.InvalidParameter):
        serving.hotspots_in_range(df, None, "2026-03-31")
    kept = serving.hotspots_in_range(df, "1969-12-31", "1970-01-02").count()
    dropped = serving.hotspots_in_range(df, "2026-03-01", "2026-03-31").count()
    assert (kept, dropped) == (1, 0)
