"""Status and display labels derived from scores and weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gold index scale: a low score is safe.
SAFE_BELOW = 30.0
WARNING_BELOW = 70.0
# Dashboard scale on the rounded average: a high score is safe.
DASHBOARD_SAFE_FROM = 8.5
DASHBOARD_WARNING_FROM = 7.0

SAFE, WARNING, DANGEROUS = "Safe", "Warning", "Dangerous"


def status_label(score: Column, bounds: tuple[float, float] = (SAFE_BELOW, WARNING_BELOW)) -> Column:
    """Safe below the first bound, Warning below the second, else Dangerous (NULL too)."""
    low, high = bounds
    return (
        F.when(score < F.lit(low), F.lit(SAFE))
        .when(score < F.lit(high), F.lit(WARNING))
        .otherwise(F.lit(DANGEROUS))
    )


def dashboard_status(average: Column) -> Column:
    """Dashboard status of the rounded average score, where high is safe."""
    return (
        F.when(average >= F.lit(DASHBOARD_SAFE_FROM), F.lit(SAFE))
        .when(average >= F.lit(DASHBOARD_WARNING_FROM), F.lit(WARNING))
        .otherwise(F.lit(DANGEROUS))
    )
