"""How much data a Python worker gets at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of at most 4 MB, or one longer row.

    Spark counts rows only by default, and ten thousand long texts don't fit
    into a worker's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
