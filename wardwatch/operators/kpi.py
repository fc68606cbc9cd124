"""Dashboard summary figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.labels import dashboard_status

ALERT_ABOVE = 10


def incident_total(selection: DataFrame, alert_above: int = ALERT_ABOVE) -> DataFrame:
    return selection.agg(F.count(F.lit(1)).alias("total")).withColumn(
        "alert", F.col("total") > F.lit(alert_above)
    )


def incidents_by_type(selection: DataFrame) -> DataFrame:
    return selection.groupBy("incident_type").agg(F.count(F.lit(1)).alias("incidents"))


def average_security_score(index: DataFrame) -> DataFrame:
    """Unweighted mean score over all index rows, NULL as 0, one decimal."""
    mean = F.avg(F.coalesce(F.col("security_score"), F.lit(0.0)))
    return index.agg(
        F.round(F.coalesce(F.nanvl(mean, F.lit(0.0)), F.lit(0.0)), 1).cast("double").alias("average_security_score")
    )


def with_dashboard_status(average: DataFrame) -> DataFrame:
    return average.withColumn("dashboard_status", dashboard_status(F.col("average_security_score")))


def dashboard_kpis(selection: DataFrame, index: DataFrame, alert_above: int = ALERT_ABOVE) -> DataFrame:
    """Selection total with its alert flag, and the index average with its status.

    Both one-row figures are stacked and folded into a single row, so no join
    between the two inputs is needed.
    """
    total = selection.agg(F.count(F.lit(1)).alias("selection_total")).withColumn(
        "average_security_score", F.lit(None).cast("double")
    )
    average = average_security_score(index).withColumn("selection_total", F.lit(None).cast("bigint"))
    return (
        total.unionByName(average)
        .agg(
            F.max("selection_total").alias("selection_total"),
            F.max("average_security_score").alias("average_security_score"),
        )
        .withColumn("alert", F.col("selection_total") > F.lit(alert_above))
        .withColumn("dashboard_status", dashboard_status(F.col("average_security_score")))
        .select("selection_total", "alert", "average_security_score", "dashboard_status")
    )


TREND_DAYS = 7


def district_daily_trend(hotspots: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Dated incidents per district and day, with the mean over the trailing ``days``
    calendar days (days without incidents count as zero).

    Rows are counted per day before the window, so each district's window
    partition holds at most one row per calendar day, however hot the district.
    """
    daily = (
        hotspots.where(F.col("event_time").isNotNull())
        .groupBy("district_name", F.to_date("event_time").alias("_day"))
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    day_number = F.datediff(F.col("_day"), F.lit("1970-01-01").cast("date"))
    trailing = Window.partitionBy("district_name").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return daily.select(
        "district_name",
        F.date_format("_day", "yyyy-MM-dd").alias("event_date"),
        "incidents",
        (F.sum("incidents").over(trailing) / F.lit(float(days))).alias("trailing_mean"),
    )
