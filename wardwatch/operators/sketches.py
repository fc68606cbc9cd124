"""Approximate monitoring aggregates with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.functions.parsing import confidence_score, event_timestamp
from wardwatch.functions.text import cleanse_text

# HyperLogLog++ relative standard deviation for distinct ids.
DISTINCT_RSD = 0.03
# Quantile sketch accuracy: rank error is at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_incidents(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows and estimated distinct ids per cleansed district and event day."""
    rows = cleanse_text(raw).withColumn(
        "event_date", F.date_format(event_timestamp(F.col("timestamp")), "yyyy-MM-dd")
    )
    return rows.groupBy("district", "event_date").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.approx_count_distinct("id", rsd).alias("distinct_ids"),
    )


def confidence_quantiles(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Scored rows, median and 90th percentile of confidence per cleansed label."""
    rows = cleanse_text(raw).withColumn("confidence_score", confidence_score(F.col("confidence")))
    quantiles = F.percentile_approx("confidence_score", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("label")
        .agg(F.count("confidence_score").alias("scored_rows"), quantiles.alias("_q"))
        .select(
            "label",
            "scored_rows",
            F.col("_q")[0].cast("float").alias("p50"),
            F.col("_q")[1].cast("float").alias("p90"),
        )
    )
