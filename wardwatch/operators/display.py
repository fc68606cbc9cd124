"""Display labels the dashboard attaches to hotspot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.lookups import bounded_broadcast

# Weights with their own tag; any weight above them takes the tag of the lowest.
TAGGED_WEIGHTS = (2, 5)


def label_incident_types(hotspots: DataFrame, type_labels: DataFrame) -> DataFrame:
    """Add ``type_label``: the display label of the exact type, else the type."""
    lookup = bounded_broadcast(
        type_labels.select(F.col("type").alias("_t_type"), F.col("label").alias("_t_label"))
    )
    return (
        hotspots.join(lookup, F.col("incident_type") == F.col("_t_type"), "left")
        .withColumn("type_label", F.coalesce(F.col("_t_label"), F.col("incident_type")))
        .drop("_t_type", "_t_label")
    )


def severity_tag(hotspots: DataFrame, severity_labels: DataFrame) -> DataFrame:
    """Add ``severity_tag``: none at weight 1 or less, the weight's tag from 2 to 5,
    and the tag of weight 2 above that."""
    low, high = TAGGED_WEIGHTS
    weight = F.col("severity_weight")
    tagged = hotspots.withColumn(
        "_s_weight", F.when(weight.between(low, high), weight).when(weight > F.lit(high), F.lit(low))
    )
    lookup = bounded_broadcast(
        severity_labels.select(F.col("weight").alias("_s_weight"), F.col("label").alias("severity_tag"))
    )
    return tagged.join(lookup, "_s_weight", "left").drop("_s_weight")
