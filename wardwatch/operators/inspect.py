"""Inspection of stored layers: readable joins, top lists, previews, checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LATEST_N = 10
TOP_SCORED_N = 20
PREVIEW_N = 20


def incident_details(silver: dict[str, DataFrame]) -> DataFrame:
    """Each silver fact with source, category, city and district names (left joins)."""
    facts = silver["fact_extracted_incidents"]
    units = silver["dim_administrative_units"]
    sources = silver["dim_sources"].select("source_id", "source_name")
    categories = silver["dim_incident_categories"].select("category_id", "category_name")
    cities = units.select(F.col("unit_id").alias("city_unit_id"), F.col("unit_name").alias("city_name"))
    districts = units.select(
        F.col("unit_id").alias("district_unit_id"), F.col("unit_name").alias("district_name")
    )
    return (
        facts.join(sources, "source_id", "left")
        .join(categories, "category_id", "left")
        .join(cities, "city_unit_id", "left")
        .join(districts, "district_unit_id", "left")
        .select(
            "incident_id", "event_timestamp", "source_name", "category_name", "city_name", "district_name", "title"
        )
    )


def _star(gold: dict[str, DataFrame]) -> DataFrame:
    times = gold["dim_time"].select("time_key", "hour", "day", "month", "year")
    locations = gold["dim_location"].select("location_key", "city_name", "district_name")
    incidents = gold["dim_incident"].select("incident_key", "category_name")
    return gold["fact_security_events"].join(times, "time_key").join(locations, "location_key").join(incidents, "incident_key")


def star_events(gold: dict[str, DataFrame]) -> DataFrame:
    """Gold fact joined to time, location and incident; unmatched rows drop out."""
    return _star(gold).select(
        "event_id", "hour", "day", "month", "year", "district_name", "category_name", "security_score_contribution"
    )


PLACE_LEVELS = {"all": [], "city": ["city_name"], "district": ["city_name", "district_name"]}
TIME_LEVELS = {"all": [], "year": ["year"], "month": ["year", "month"], "day": ["year", "month", "day"]}


def star_rollup(gold: dict[str, DataFrame]) -> DataFrame:
    """Events and total score at every pair of place and time levels, per category and over all categories.

    Columns finer than a row's level are NULL, and so is the category over all
    of them. Events are first added up per district, day and category, so the
    coarser levels are made from those sums rather than from every event.
    """
    keys = [*PLACE_LEVELS["district"], *TIME_LEVELS["day"], "category_name"]
    finest = _star(gold).groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum(F.col("security_score_contribution").cast("double")).alias("score")
    )
    levels = [[*place, *time, *category] for place in PLACE_LEVELS.values() for time in TIME_LEVELS.values() for category in ([], ["category_name"])]

    def level(names: dict[str, list[str]]) -> Column:
        """The finest level whose last column is grouped by."""
        (coarsest, _), *finer = names.items()
        return F.coalesce(*(F.when(F.grouping(columns[-1]) == 0, F.lit(name)) for name, columns in reversed(finer)), F.lit(coarsest))

    return (
        finest.groupingSets([[F.col(c) for c in columns] for columns in levels], *keys)
        .agg(level(PLACE_LEVELS).alias("place_level"), level(TIME_LEVELS).alias("time_level"), F.sum("n").alias("events"), F.sum("score").alias("total_score"))
        .select("place_level", "time_level", *keys, "events", "total_score")
    )


def ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First ``n`` rows in ``order`` with their rank 1..n.

    The limit runs as a per-task top-n before one small final sort, so only n
    rows per task travel; the rank is numbered over those n rows alone.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", *df.columns
    )


def latest_incidents(silver: dict[str, DataFrame], n: int = LATEST_N) -> DataFrame:
    """Newest incidents with their names, undated last, ties by incident id.

    The newest facts are picked first, so only those are joined to names.
    """
    order = [F.col("event_timestamp").desc_nulls_last(), F.col("incident_id").asc_nulls_last()]
    newest = silver["fact_extracted_incidents"].orderBy(*order).limit(n)
    details = incident_details({**silver, "fact_extracted_incidents": newest})
    return ranked_top(details, order, n).drop("incident_id")


def top_scored_events(stars: DataFrame, n: int = TOP_SCORED_N) -> DataFrame:
    order = [F.col("security_score_contribution").desc_nulls_last(), F.col("event_id").asc_nulls_last()]
    return ranked_top(stars, order, n)


def preview_table(df: DataFrame, keys: list[str], n: int = PREVIEW_N) -> DataFrame:
    """First ``n`` rows in key order, NULL first, so the preview repeats."""
    return ranked_top(df, [F.col(k).asc_nulls_first() for k in keys], n)


def table_row_counts(tables: dict[str, DataFrame], layer: str | None = None) -> DataFrame:
    """Row count per table as one small table."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            *([F.lit(layer).alias("layer")] if layer else []),
            F.lit(name).alias("table_name"),
            "row_count",
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


# Foreign keys checked for integrity: fact table, key, dimension table, dimension key.
SILVER_FOREIGN_KEYS = [
    ("fact_extracted_incidents", "source_id", "dim_sources", "source_id"),
    ("fact_extracted_incidents", "category_id", "dim_incident_categories", "category_id"),
    ("fact_extracted_incidents", "city_unit_id", "dim_administrative_units", "unit_id"),
    ("fact_extracted_incidents", "district_unit_id", "dim_administrative_units", "unit_id"),
]
GOLD_FOREIGN_KEYS = [
    ("fact_security_events", "time_key", "dim_time", "time_key"),
    ("fact_security_events", "location_key", "dim_location", "location_key"),
    ("fact_security_events", "incident_key", "dim_incident", "incident_key"),
]


def referential_integrity(tables: dict[str, DataFrame], foreign_keys=None) -> DataFrame:
    """NULL and orphan counts per foreign key.

    Orphans are fact rows whose key has no dimension row. Facts are counted per
    distinct key in one scan, and only those counts meet the dimension, so a
    key that many facts share travels once per task.
    """
    foreign_keys = foreign_keys or SILVER_FOREIGN_KEYS + GOLD_FOREIGN_KEYS
    rows = []
    for fact_name, key, dim_name, dim_key in foreign_keys:
        facts = tables[fact_name].groupBy(F.col(key).alias("_k")).agg(F.count("*").alias("n"))
        known = tables[dim_name].select(F.col(dim_key).alias("_k")).distinct().withColumn("known", F.lit(True))
        is_null = F.col("_k").isNull()
        rows.append(
            facts.join(known, "_k", "left")
            .agg(
                F.coalesce(F.sum(F.when(is_null, F.col("n"))), F.lit(0)).alias("null_keys"),
                F.coalesce(F.sum(F.when(~is_null & F.col("known").isNull(), F.col("n"))), F.lit(0)).alias("orphan_keys"),
            )
            .select(
                F.lit(fact_name).alias("fact_table"),
                F.lit(key).alias("key_column"),
                F.lit(dim_name).alias("dimension"),
                "null_keys",
                "orphan_keys",
            )
        )
    return reduce(DataFrame.unionByName, rows)
