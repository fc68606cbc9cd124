"""Decoding and rendering of stored hotspot times."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Raw values above this are microseconds; the rest are milliseconds.
MICROS_ABOVE = 9_999_999_999_999
# Largest magnitude of milliseconds that still fits a timestamp.
MILLIS_LIMIT = 9_223_372_036_854_775

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
CLOCK_FORMAT = "HH:mm:ss"
EPOCH_TEXT = "1970-01-01 00:00:00"
NO_TIME = "N/A"


def timestamp_literal(text: str) -> Column:
    """A timestamp constant read in the session zone (UTC), not Python's."""
    return F.lit(text).cast("timestamp")


def decode_epoch(raw: Column) -> Column:
    """Raw epoch number to a timestamp floored to the millisecond.

    Microseconds are told from milliseconds by size; zero and NULL are unknown.
    """
    whole_millis_in_micros = raw - F.pmod(raw, F.lit(1000))
    return (
        F.when(raw > F.lit(MICROS_ABOVE), F.timestamp_micros(whole_millis_in_micros))
        .when(
            (raw != F.lit(0)) & (F.abs(raw) <= F.lit(MILLIS_LIMIT)),
            F.timestamp_millis(raw),
        )
    )


def _micros(value: datetime) -> int:
    return (value - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def raw_epoch_between(raw: Column, start: datetime, end: datetime, unknown_kept: bool) -> Column:
    """Raw epoch numbers whose decoded time lies in [start, end], on the raw column.

    Decoding is monotone within each unit, so the decoded range is exactly one
    range of microsecond values above the threshold and one of millisecond
    values below it: plain comparisons that Parquet can push into the scan.
    ``unknown_kept`` also keeps zero and NULL (unknown times).
    """
    lo, hi = _micros(start), _micros(end)
    micros = (raw > F.lit(MICROS_ABOVE)) & raw.between(-(-lo // 1000) * 1000, (hi // 1000) * 1000 + 999)
    millis = (raw <= F.lit(MICROS_ABOVE)) & (raw != F.lit(0)) & raw.between(-(-lo // 1000), hi // 1000)
    condition = micros | millis
    if unknown_kept:
        condition = condition | raw.isNull() | (raw == F.lit(0))
    return condition


def iso_text(ts: Column) -> Column:
    """ISO 8601 with milliseconds and Z; NULL for a NULL time or the exact epoch."""
    return F.when(
        ts.isNotNull() & (ts != timestamp_literal(EPOCH_TEXT)),
        F.date_format(ts, ISO_FORMAT),
    )


def time_of_day(ts: Column) -> Column:
    """Zero-padded 24-hour clock time, or N/A when the time is unknown."""
    return F.coalesce(F.date_format(ts, CLOCK_FORMAT), F.lit(NO_TIME))


def normalize_epoch(exports: DataFrame, column: str = "event_time") -> DataFrame:
    """Replace the raw epoch column of stored hotspot rows by a timestamp."""
    return exports.withColumn(column, decode_epoch(F.col(column)))


def with_event_time_iso(df: DataFrame, column: str = "event_time") -> DataFrame:
    return df.withColumn("event_time_iso", iso_text(F.col(column)))
