"""Silver layer: three dimensions and the incident fact, keyed by hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.keys import district_key, name_key
from wardwatch.operators.lookups import bounded_broadcast

SOURCE_TYPE = "News"
DEFAULT_WEIGHT = 1
CITY_LEVEL, DISTRICT_LEVEL = "City", "District"

# Merge key of each silver table.
SILVER_KEYS = {
    "dim_sources": ["source_id"],
    "dim_incident_categories": ["category_id"],
    "dim_administrative_units": ["unit_id", "unit_level", "parent_unit_id"],
    "fact_extracted_incidents": ["incident_id"],
}


def dim_sources(survivors: DataFrame) -> DataFrame:
    return (
        survivors.select(F.col("source").alias("source_name"))
        .distinct()
        .select(
            name_key(F.col("source_name")).alias("source_id"),
            "source_name",
            F.lit(SOURCE_TYPE).alias("source_type"),
        )
    )


def dim_incident_categories(survivors: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Distinct labels with their weight; labels without a weight weigh 1."""
    labels = survivors.select(F.col("label").alias("category_name")).distinct()
    if weights is None:
        weight = F.lit(DEFAULT_WEIGHT)
    else:
        lookup = bounded_broadcast(
            weights.select(F.col("label").alias("category_name"), F.col("severity_weight").alias("_weight"))
        )
        labels = labels.join(lookup, "category_name", "left")
        weight = F.coalesce(F.col("_weight"), F.lit(DEFAULT_WEIGHT))
    return labels.select(
        name_key(F.col("category_name")).alias("category_id"),
        "category_name",
        weight.cast("int").alias("severity_weight"),
    )


def dim_administrative_units(survivors: DataFrame) -> DataFrame:
    """Distinct union of city units and city-district units."""
    # Keys are hashed once per place, not once per report.
    places = survivors.select("city", "district").distinct()
    cities = places.select(
        name_key(F.col("city")).alias("unit_id"),
        F.col("city").alias("unit_name"),
        F.lit(CITY_LEVEL).alias("unit_level"),
        F.lit(None).cast("string").alias("parent_unit_id"),
    )
    districts = places.select(
        district_key(F.col("city"), F.col("district")).alias("unit_id"),
        F.col("district").alias("unit_name"),
        F.lit(DISTRICT_LEVEL).alias("unit_level"),
        name_key(F.col("city")).alias("parent_unit_id"),
    )
    return cities.unionByName(districts).distinct()


def fact_extracted_incidents(survivors: DataFrame, *carry: str) -> DataFrame:
    """One fact per surviving report with its four hashed foreign keys, and the columns to ``carry`` along."""
    return survivors.select(
        F.col("id").alias("incident_id"),
        name_key(F.col("source")).alias("source_id"),
        name_key(F.col("label")).alias("category_id"),
        name_key(F.col("city")).alias("city_unit_id"),
        district_key(F.col("city"), F.col("district")).alias("district_unit_id"),
        "event_timestamp",
        "title",
        "summary",
        "confidence_score",
        "url",
        "latitude",
        "longitude",
        *carry,
    )


def silver_tables(survivors: DataFrame, weights: DataFrame | None = None, carry: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """The dimensions of all ``survivors``, and the facts of those not marked as superseded; ``carry`` names more columns for the facts."""
    current = survivors.where("NOT superseded") if "superseded" in survivors.columns else survivors
    return {
        "dim_sources": dim_sources(survivors),
        "dim_incident_categories": dim_incident_categories(survivors, weights),
        "dim_administrative_units": dim_administrative_units(survivors),
        "fact_extracted_incidents": fact_extracted_incidents(current, *carry),
    }
