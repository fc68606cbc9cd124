"""Preparation and deduplication of reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.parsing import cast_confidence, conform_coordinates, parse_event_timestamp
from wardwatch.functions.text import cleanse_text

PREPARED_COLUMNS = [
    "id",
    "event_timestamp",
    "title",
    "summary",
    "source",
    "label",
    "city",
    "district",
    "confidence_score",
    "url",
    "latitude",
    "longitude",
]

# Survivor order within one id: latest time, highest confidence, then the text
# and position columns ascending by code point; NULL always ranks last.
DESCENDING = ("event_timestamp", "confidence_score")
ASCENDING = ("title", "summary", "source", "label", "city", "district", "url", "latitude", "longitude")


def survivor_order() -> list:
    return [F.col(c).desc_nulls_last() for c in DESCENDING] + [F.col(c).asc_nulls_last() for c in ASCENDING]


def _survivor_rank(*groups: str) -> Column:
    """Rank of a row within its ``groups``, of which the first is text.

    Spark sorts rows by the first eight bytes of the first column and compares
    whole rows when these are equal. Ids often begin alike, hashes don't.
    """
    return F.row_number().over(Window.partitionBy(F.xxhash64(groups[0]), *groups).orderBy(*survivor_order()))


def prepare_reports(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Parse, cleanse and cast raw report text into typed report rows."""
    typed = conform_coordinates(cast_confidence(cleanse_text(parse_event_timestamp(raw))))
    return typed.select(*PREPARED_COLUMNS, *extra)


def split_repeated(raw: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The reports whose id is not one of the ``repeated`` ones, and the others.

    Only the others have to be sorted and compared to remove duplicates.
    """
    ids = F.broadcast(repeated.select(F.col("incident_id").alias("_repeated")))
    same = F.col("id").eqNullSafe(F.col("_repeated"))
    return raw.join(ids, same, "left_anti"), raw.join(ids, same, "left_semi")


def dedup_landings(prepared: DataFrame, landing: str) -> DataFrame:
    """Keep one row per id and landing; ``landing`` names the landing time."""
    return prepared.withColumn("_survivor", _survivor_rank("id", landing)).where(F.col("_survivor") == 1).select(*PREPARED_COLUMNS, landing)


def mark_superseded(survivors: DataFrame, landing: str, latest: DataFrame) -> DataFrame:
    """Mark the rows of which a later landing holds the id.

    ``latest`` has the ``latest`` landing of each ``incident_id`` with such rows.
    They still name sources, categories and places, as they would if each landing
    were merged alone.
    """
    superseded = F.coalesce(F.col(landing) < F.col("latest"), F.lit(False)).alias("superseded")
    return survivors.join(latest, F.col("id").eqNullSafe(F.col("incident_id")), "left").select(*survivors.columns, superseded)


def dedup_incidents(prepared: DataFrame) -> DataFrame:
    """Keep one row per id (all NULL ids are one id) in survivor order.

    Spark plans the rank filter as a window group limit, so each map task keeps
    only its best row per id before the shuffle: a hot id costs one row per task.
    """
    ranked = prepared.withColumn("_survivor", _survivor_rank("id"))
    return ranked.where(F.col("_survivor") == 1).select(*PREPARED_COLUMNS)
