"""Gold layer: star schema, flat hotspots and the hourly security index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.keys import time_key
from wardwatch.functions.labels import status_label
from wardwatch.operators.silver import CITY_LEVEL, DISTRICT_LEVEL

HOUR_FORMAT = "yyyy-MM-dd HH:00:00"
SCORE_PER_WEIGHT = 10

GOLD_KEYS = {
    "dim_location": ["location_key"],
    "dim_time": ["event_timestamp"],
    "dim_incident": ["incident_key"],
    "fact_security_events": ["event_id"],
    "gold_flat_hotspots": ["incident_id"],
    "gold_hourly_security_index": ["calculation_hour", "district_name"],
}


def dim_location(units: DataFrame) -> DataFrame:
    """Each district unit with the name of its city; an orphan keeps a NULL city."""
    districts = units.where(F.col("unit_level") == DISTRICT_LEVEL).select(
        F.col("unit_id").alias("location_key"),
        F.col("unit_name").alias("district_name"),
        F.col("parent_unit_id").alias("_parent"),
    )
    cities = units.where(F.col("unit_level") == CITY_LEVEL).select(
        F.col("unit_id").alias("_parent"), F.col("unit_name").alias("city_name")
    )
    return districts.join(cities, "_parent", "left").select("location_key", "district_name", "city_name")


def dim_time(facts: DataFrame) -> DataFrame:
    """One row per distinct event time, NULL included, with its calendar parts."""
    ts = F.col("event_timestamp")
    return (
        facts.select("event_timestamp")
        .distinct()
        .select(
            "event_timestamp",
            time_key(ts).alias("time_key"),
            F.hour(ts).alias("hour"),
            F.dayofmonth(ts).alias("day"),
            F.month(ts).alias("month"),
            F.year(ts).alias("year"),
            F.coalesce(F.dayofweek(ts).isin(1, 7), F.lit(False)).alias("is_weekend"),
        )
    )


def dim_incident(categories: DataFrame) -> DataFrame:
    return categories.select(
        F.col("category_id").alias("incident_key"), "category_name", "severity_weight"
    )


def fact_security_events(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Facts scored by category weight times confidence, as a 32-bit float."""
    return facts.join(categories.select("category_id", "severity_weight"), "category_id").select(
        F.col("incident_id").alias("event_id"),
        time_key(F.col("event_timestamp")).alias("time_key"),
        F.col("district_unit_id").alias("location_key"),
        F.col("category_id").alias("incident_key"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        (F.col("severity_weight") * F.col("confidence_score")).cast("float").alias("security_score_contribution"),
    )


def flat_hotspots(facts: DataFrame, categories: DataFrame, locations: DataFrame) -> DataFrame:
    """One map row per fact with a category and a location; city and confidence dropped."""
    return (
        facts.join(categories.select("category_id", "category_name", "severity_weight"), "category_id")
        .join(
            locations.select(F.col("location_key").alias("district_unit_id"), "district_name"),
            "district_unit_id",
        )
        .select(
            "incident_id",
            F.col("event_timestamp").alias("event_time"),
            "district_name",
            F.col("category_name").alias("incident_type"),
            "severity_weight",
            F.col("latitude").alias("lat"),
            F.col("longitude").alias("lon"),
        )
    )


def hourly_security_index(hotspots: DataFrame) -> DataFrame:
    """Per hour and district name: count, mean of weight times 10, status.

    NULL hours form their own groups; district namesakes are pooled. The
    aggregate is partial per task before the shuffle, so a hot district costs
    one partial row per task.
    """
    return (
        hotspots.groupBy(
            F.date_format(F.col("event_time"), HOUR_FORMAT).alias("calculation_hour"), "district_name"
        )
        .agg(
            F.count(F.lit(1)).alias("total_incidents"),
            F.avg(F.col("severity_weight") * F.lit(SCORE_PER_WEIGHT)).cast("double").alias("security_score"),
        )
        .withColumn("status_label", status_label(F.col("security_score")))
    )


def gold_tables(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    facts = silver["fact_extracted_incidents"]
    categories = silver["dim_incident_categories"]
    locations = silver["dim_location"] if "dim_location" in silver else dim_location(silver["dim_administrative_units"])
    hotspots = flat_hotspots(facts, categories, locations)
    return {
        "dim_location": locations,
        "dim_time": dim_time(facts),
        "dim_incident": dim_incident(categories),
        "fact_security_events": fact_security_events(facts, categories),
        "gold_flat_hotspots": hotspots,
        "gold_hourly_security_index": hourly_security_index(hotspots),
    }


def index_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of the hourly index that were added, removed or changed between two versions.

    Rows are matched by hour and district, NULL matching NULL. Applying the
    changes to the old version gives the new one.
    """

    def version(index: DataFrame, name: str) -> DataFrame:
        figures = F.struct(F.col("total_incidents").alias("incidents"), F.col("security_score").alias("score"))
        return index.select("calculation_hour", "district_name", *(figures.alias(n) if n == name else F.lit(None).alias(n) for n in ("old", "new")))

    # A union and a sum match NULL keys, which a join on equal keys would not.
    both = version(old, "old").unionByName(version(new, "new")).groupBy("calculation_hour", "district_name").agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "calculation_hour", "district_name", change.alias("change"),
        F.col("old.incidents").alias("old_incidents"), F.col("new.incidents").alias("new_incidents"),
        F.col("old.score").alias("old_score"), F.col("new.score").alias("new_score"),
    )
