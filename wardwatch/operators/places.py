"""Districts known by several spellings, and districts that only the text names.

Names are compared in Unicode's composed form (NFC). Spark has no function for
it, so Python's runs in the tasks, on distinct names and on reports without a
known district only.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.text import strip_whitespace
from wardwatch.operators.gold import SCORE_PER_WEIGHT
from wardwatch.operators.lookups import bounded_broadcast

LETTER = r"[\p{L}\p{M}\p{Nd}]"


def composed(text: Column) -> Column:
    """The text in Unicode's composed form."""

    @F.arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        return pa.array([text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()], pa.string())

    return normalize(text)


def district_spelling(name: Column) -> Column:
    """What the spellings of one district have in common: no address behind a comma, no outer space, no capitals, 'quận' in full."""
    plain = F.lower(strip_whitespace(F.substring_index(composed(name), ",", 1)))
    return F.regexp_replace(plain, r"^q\.", "quận ")


def canonical_districts(names: DataFrame, centroids: DataFrame, column: str = "district") -> DataFrame:
    """``names``, one row per district name, with its ``canonical_name`` among the centroids' names, or NULL."""
    spelled = centroids.select(district_spelling(F.col("name")).alias("_spelling"), "name", "ordinal").where("_spelling <> ''")
    known = spelled.groupBy("_spelling").agg(F.min_by("name", "ordinal").alias("canonical_name"))
    return names.withColumn("_spelling", district_spelling(F.col(column))).join(bounded_broadcast(known), "_spelling", "left").drop("_spelling")


def resolve_districts(reports: DataFrame, centroids: DataFrame) -> DataFrame:
    """Each distinct district of the reports as delivered, its canonical name and number of reports."""
    counted = reports.groupBy("district").agg(F.count("*").alias("reports"))
    return canonical_districts(counted, centroids).select("district", "canonical_name", "reports")


def _named_in(text: Column, names: list[str]) -> Column:
    """The name that stands first in a text, the longest of those that start there; empty if none does."""
    longest_first = "|".join(rf"\Q{name}\E" for name in sorted(names, key=len, reverse=True))
    return F.regexp_extract(text, rf"(?<!{LETTER})(?:{longest_first})(?!{LETTER})", 0) if names else F.lit("")


def recover_districts(reports: DataFrame, centroids: DataFrame) -> DataFrame:
    """Reports without a known district, with the one that their title, or else their summary, names first.

    One row per such report, repeats kept. Names must stand on their own: a
    letter or digit beside them makes another name. ``found_in`` tells where the
    name was found; both are NULL where neither text has one.
    """
    spelled = centroids.select(F.lower(composed(F.col("name"))).alias("_found"), "name", "ordinal").where("_found <> ''")
    known = spelled.groupBy("_found").agg(F.min_by("name", "ordinal").alias("found_name"))
    # The centroids are a lookup of the size of a country's districts.
    names = [row["_found"] for row in known.collect()]
    unknown = canonical_districts(reports.select("district").distinct(), centroids).where("canonical_name IS NULL").select(F.col("district").alias("_unknown"))
    lost = reports.join(unknown, F.col("district").eqNullSafe(F.col("_unknown")), "left_semi")
    texts = {c: F.coalesce(_named_in(F.lower(composed(F.col(c))), names), F.lit("")) for c in ("title", "summary")}
    found = lost.select("id", "district", *(text.alias(c) for c, text in texts.items()))
    where = F.when(F.col("title") != "", "title").when(F.col("summary") != "", "summary")
    found = found.withColumn("found_in", where).withColumn("_found", F.when(F.col("title") != "", F.col("title")).otherwise(F.col("summary")))
    return found.join(bounded_broadcast(known), "_found", "left").select("id", "district", "found_name", "found_in")


def weekly_district_report(hotspots: DataFrame, centroids: DataFrame) -> DataFrame:
    """One row per centroid name and week, from the first to the last with an incident.

    Incidents count under the canonical name of their district; undated ones and
    those of unknown districts are left out. Districts are ranked by their total
    severity in the week, equal ones sharing a place.
    """
    per_name = hotspots.where("event_time IS NOT NULL").groupBy(
        "district_name", F.to_date(F.date_trunc("week", "event_time")).alias("week"), "incident_type"
    ).agg(F.count("*").alias("n"), F.sum("severity_weight").alias("severity"))
    names = canonical_districts(per_name.select("district_name").distinct(), centroids, "district_name").where("canonical_name IS NOT NULL")
    per_type = per_name.join(names, "district_name").groupBy("canonical_name", "week", "incident_type").agg(F.sum("n").alias("n"), F.sum("severity").alias("severity"))
    weekly = per_type.groupBy(F.col("canonical_name").alias("district_name"), "week").agg(
        F.sum("n").alias("incidents"), F.sum("severity").alias("total_severity"),
        F.min(F.struct(-F.col("severity"), F.col("incident_type"))).alias("worst"),
    )
    span = weekly.agg(F.min("week").alias("first"), F.max("week").alias("last")).first()
    if span["first"] is None:
        weeks = F.array().cast("array<date>")
    else:
        weeks = F.sequence(F.lit(span["first"]), F.lit(span["last"]), F.expr("INTERVAL 7 DAYS"))
    every = centroids.select(F.col("name").alias("district_name")).distinct().withColumn("week", F.explode(weeks))
    full = every.join(weekly, ["district_name", "week"], "left").withColumn("total_severity", F.coalesce("total_severity", F.lit(0)))
    ranked = full.withColumn("place", F.rank().over(Window.partitionBy("week").orderBy(F.desc("total_severity"))).cast("int"))
    return ranked.select(
        "district_name", F.date_format("week", "yyyy-MM-dd").alias("week_start"), F.coalesce("incidents", F.lit(0)).alias("incidents"), "total_severity",
        (F.lit(SCORE_PER_WEIGHT) * F.when(F.col("incidents") > 0, F.col("total_severity")) / F.col("incidents")).alias("security_score"),
        F.col("worst.incident_type").alias("worst_type"), "place", F.lag("place").over(Window.partitionBy("district_name").orderBy("week")).alias("previous_place"),
    )
