"""Quality audits of raw reports, before any cleansing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.parsing import event_timestamp
from wardwatch.functions.text import is_missing

AUDIT_COLUMNS = [
    "missing_timestamps",
    "missing_cities",
    "missing_districts",
    "duplicates_dropped",
    "total_processed",
]

HOUR_MICROS = 3_600_000_000
LATE_AFTER_MICROS = 24 * HOUR_MICROS


def _audit_measures() -> list[Column]:
    # Distinct ids with all NULL ids counted as one value.
    distinct_ids = F.count_distinct("id") + F.coalesce(
        F.max(F.when(F.col("id").isNull(), F.lit(1))), F.lit(0)
    )
    return [
        F.count_if(is_missing(F.col("timestamp"))).alias("missing_timestamps"),
        F.count_if(is_missing(F.col("city"))).alias("missing_cities"),
        F.count_if(is_missing(F.col("district"))).alias("missing_districts"),
        (F.count(F.lit(1)) - distinct_ids).cast("bigint").alias("duplicates_dropped"),
        F.count(F.lit(1)).alias("total_processed"),
    ]


def quality_audit(raw: DataFrame) -> DataFrame:
    """One row of counters over raw reports; empty input gives zeros."""
    return raw.agg(*_audit_measures()).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in AUDIT_COLUMNS]
    )


def quality_audit_by_landing(raw: DataFrame, landing: str) -> DataFrame:
    """The audit of each landing on its own, named by its time in the column ``landing``."""
    return raw.groupBy(landing).agg(*_audit_measures())


def quality_audit_by_feed(raw: DataFrame) -> DataFrame:
    """The audit per feed, plus timestamps present but not readable as a time."""
    unparsed = F.count_if(
        ~is_missing(F.col("timestamp")) & event_timestamp(F.col("timestamp")).isNull()
    ).alias("unparsed_timestamps")
    measures = _audit_measures()
    return raw.groupBy("feed_folder").agg(measures[0], unparsed, *measures[1:])


def late_arrivals_by_feed(raw: DataFrame) -> DataFrame:
    """Per feed and landing day: rows, dated rows, rows landed over a day late."""
    ev = event_timestamp(F.col("timestamp"))
    delay = F.unix_micros(F.col("landed_at").cast("timestamp")) - F.unix_micros(ev)
    delay_hours = F.floor(delay.cast("decimal(20,0)") / F.lit(HOUR_MICROS)).cast("bigint")
    return (
        raw.withColumn("landing_date", F.date_format(F.col("landed_at"), "yyyy-MM-dd"))
        .groupBy("feed_folder", "landing_date")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count(ev).alias("dated"),
            F.count_if(ev.isNotNull() & (delay > F.lit(LATE_AFTER_MICROS))).alias("late"),
            F.max(delay_hours).alias("max_delay_hours"),
        )
    )


def feed_overlap(raw: DataFrame) -> DataFrame:
    """Reports that two feeds both published, per pair of feeds and landing week.

    A report counts in the week in which the second of the two first landed it.
    Rows are first reduced to one per report and feed, so repeats cost nothing.
    """
    first = raw.where(F.col("id").isNotNull()).groupBy("id", "feed_folder").agg(F.min("landed_at").alias("landed"))
    a, b = first.alias("a"), first.alias("b")
    pairs = a.join(b, (F.col("a.id") == F.col("b.id")) & (F.col("a.feed_folder") < F.col("b.feed_folder")))
    week = F.date_format(F.date_trunc("week", F.greatest("a.landed", "b.landed")), "yyyy-MM-dd")
    return pairs.groupBy(
        F.col("a.feed_folder").alias("feed_a"), F.col("b.feed_folder").alias("feed_b"), week.alias("landing_week")
    ).agg(F.count("*").alias("shared_reports"))
