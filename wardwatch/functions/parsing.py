"""Parsing of free-text report fields: event time, confidence and position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.text import strip_control

# Day-first date and 24-hour clock as they occur inside publication texts such
# as "Thứ năm, 1/1/2026, 07:39 (GMT+7)" or "10:14 12/02/2026".
DATE_IN_TEXT = r"\d{1,2}/\d{1,2}/\d{4}"
CLOCK_IN_TEXT = r"\d{1,2}:\d{2}"
DATE_CLOCK_FORMAT = "d/M/yyyy H:mm"

# A plain or exponent decimal number, the only confidence text that is a score.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A plain decimal number, the only coordinate text that is a position.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

LATITUDE_TYPE = "decimal(10,8)"
LONGITUDE_TYPE = "decimal(11,8)"


def event_timestamp(text: Column) -> Column:
    """First day-first date and first clock time in the text, to the minute.

    Seconds, AM/PM, weekday words and zone text are ignored. A missing part or
    an impossible date or time gives NULL.
    """
    day = F.regexp_extract(text, DATE_IN_TEXT, 0)
    clock = F.regexp_extract(text, CLOCK_IN_TEXT, 0)
    return F.when(
        (day != F.lit("")) & (clock != F.lit("")),
        F.try_to_timestamp(F.concat_ws(" ", day, clock), F.lit(DATE_CLOCK_FORMAT)),
    )


def confidence_score(text: Column) -> Column:
    """Confidence text as a 32-bit float; anything but a plain number is NULL."""
    stripped = strip_control(text)
    return F.when(stripped.rlike(NUMBER_TEXT), stripped.try_cast("float"))


def fixed_point(text: Column, decimal_type: str) -> Column:
    """Coordinate text as a decimal rounded half away from zero; NULL on overflow."""
    stripped = strip_control(text)
    return F.when(stripped.rlike(DECIMAL_TEXT), stripped.try_cast(decimal_type))


def parse_event_timestamp(df: DataFrame, source: str = "timestamp") -> DataFrame:
    return df.withColumn("event_timestamp", event_timestamp(F.col(source)))


def cast_confidence(df: DataFrame, source: str = "confidence") -> DataFrame:
    return df.withColumn("confidence_score", confidence_score(F.col(source)))


def conform_coordinates(df: DataFrame) -> DataFrame:
    """Replace latitude and longitude text by decimals; absent columns give NULL."""
    lat = (
        fixed_point(F.col("latitude"), LATITUDE_TYPE)
        if "latitude" in df.columns
        else F.lit(None).cast(LATITUDE_TYPE)
    )
    lon = (
        fixed_point(F.col("longitude"), LONGITUDE_TYPE)
        if "longitude" in df.columns
        else F.lit(None).cast(LONGITUDE_TYPE)
    )
    return df.withColumn("latitude", lat).withColumn("longitude", lon)
