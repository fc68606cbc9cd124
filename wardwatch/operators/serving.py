"""Selections served to the map API and the dashboard.

Every time filter is written on the bare time column so that, over a stored
table, Spark pushes it into the Parquet scan. An unknown time is compared as
the epoch; whether the epoch lies in the range is decided once on the bounds,
not per row.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.epoch import decode_epoch, raw_epoch_between, timestamp_literal, with_event_time_iso
from wardwatch.functions.text import normalized_type

EPOCH = datetime(1970, 1, 1)
# Bounds of the API's unfiltered endpoint.
ALL_START = datetime(1900, 1, 1)
ALL_END = datetime(2099, 12, 31)

# Date bounds the API accepts: a date (midnight), a date and time with a space
# or a T, optional milliseconds and an optional Z, all read as UTC.
_BOUND = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,3}))?(Z)?)?"
)


class InvalidParameter(ValueError):
    """Raised for a missing or unreadable request parameter."""


def parse_bound(text: str | None) -> datetime:
    """Read one API date bound; raise InvalidParameter when unreadable."""
    if text is None:
        raise InvalidParameter("a date bound is required")
    match = _BOUND.fullmatch(text)
    if not match:
        raise InvalidParameter(f"unreadable date bound {text!r}")
    year, month, day, hour, minute, second, millis, _ = match.groups()
    try:
        return datetime(
            int(year), int(month), int(day),
            int(hour or 0), int(minute or 0), int(second or 0),
            int((millis or "0").ljust(3, "0")) * 1000,
        )
    except ValueError as err:
        raise InvalidParameter(f"impossible date bound {text!r}") from err


def try_parse_bound(text: str | None) -> datetime | None:
    try:
        return parse_bound(text)
    except InvalidParameter:
        return None


def _as_bound(value: datetime | str) -> datetime:
    return value if isinstance(value, datetime) else parse_bound(value)


def _literal(value: datetime):
    return timestamp_literal(value.strftime("%Y-%m-%d %H:%M:%S.%f"))


def in_range(df: DataFrame, start: datetime | str, end: datetime | str, column: str = "event_time") -> DataFrame:
    """Rows whose time lies in [start, end]; an unknown time counts as the epoch."""
    start, end = _as_bound(start), _as_bound(end)
    t = F.col(column)
    condition = t.between(_literal(start), _literal(end))
    if start <= EPOCH <= end:
        condition = condition | t.isNull()
    return df.where(condition)


def hotspots_in_range(hotspots: DataFrame, start: datetime | str, end: datetime | str) -> DataFrame:
    """Inclusive time range with ISO time text added."""
    return with_event_time_iso(in_range(hotspots, start, end))


def exports_in_range(exports: DataFrame, start: datetime | str, end: datetime | str) -> DataFrame:
    """Stored hotspot rows (raw epoch ``event_time``) in an inclusive decoded range.

    The range is first applied to the raw numbers, where Parquet can use it to
    skip row groups, then the times are decoded and the rows carry ISO text.
    """
    start, end = _as_bound(start), _as_bound(end)
    prefiltered = exports.where(raw_epoch_between(F.col("event_time"), start, end, start <= EPOCH <= end))
    decoded = prefiltered.withColumn("event_time", decode_epoch(F.col("event_time")))
    return hotspots_in_range(decoded, start, end)


def exports_all(exports: DataFrame) -> DataFrame:
    """The unfiltered API endpoint over stored hotspot rows."""
    return exports_in_range(exports, ALL_START, ALL_END)


def hotspots_all(hotspots: DataFrame) -> DataFrame:
    """All rows dated 1900-01-01 to 2099-12-31, undated rows kept."""
    return hotspots_in_range(hotspots, ALL_START, ALL_END)


def _required_type(incident_type: str | None) -> str:
    if incident_type is None or not incident_type.strip():
        raise InvalidParameter("an incident type is required")
    return incident_type


def match_type(df: DataFrame, incident_type: str) -> DataFrame:
    wanted = normalized_type(F.lit(_required_type(incident_type)))
    return df.where(normalized_type(F.col("incident_type")) == wanted)


def hotspots_by_type(hotspots: DataFrame, incident_type: str) -> DataFrame:
    """All rows of one type, ignoring case and surrounding white space."""
    return match_type(hotspots_all(hotspots), incident_type)


def filter_by_district(hotspots: DataFrame, name: str | None, exact: bool = False) -> DataFrame:
    """Case-sensitive substring (or exact) district match; no name, no filter."""
    if not name:
        return hotspots
    district = F.col("district_name")
    return hotspots.where(district == F.lit(name) if exact else district.contains(F.lit(name)))


def filter_incidents(
    hotspots: DataFrame,
    incident_type: str | None = None,
    district: str | None = None,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
) -> DataFrame:
    """The dashboard selection: type or all, district, then a date range.

    The date range applies only when both bounds are given and always keeps
    undated rows.
    """
    selected = hotspots_by_type(hotspots, incident_type) if incident_type is not None else hotspots_all(hotspots)
    selected = filter_by_district(selected, district)
    if start is not None and end is not None:
        t = F.col("event_time")
        selected = selected.where(t.isNull() | t.between(_literal(_as_bound(start)), _literal(_as_bound(end))))
    return selected
