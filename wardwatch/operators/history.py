"""Every version that each incident has had, with the time for which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.operators.dedup import PREPARED_COLUMNS, dedup_landings, prepare_reports


def incident_history(raw: DataFrame, landing: str = "landed_at") -> DataFrame:
    """One row per incident and version: the deduplicated report, ``valid_from`` and ``valid_to``.

    A landing that holds an id makes a version of it, chosen among the landing's
    rows of that id as in the dedup; one that changes nothing is left out. A
    version is valid until the next one lands, the newest has no ``valid_to``.
    All NULL ids are one id.

    A landing leaves one row per id before anything is compared, so the rows of
    an id are as many as the landings that hold it, however often each repeats it.
    """
    versions = dedup_landings(prepare_reports(raw, (landing,)), landing)
    order = Window.partitionBy("id").orderBy(landing)
    report = F.struct(*PREPARED_COLUMNS)
    changed = versions.withColumn("_before", F.lag(report).over(order)).where(~report.eqNullSafe(F.col("_before"))).drop("_before")
    return changed.withColumnRenamed(landing, "valid_from").withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from")))
