"""Session settings and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs rely on. Times carry no zone and are treated as
# wall-clock time, so the session zone must be UTC for parsing and formatting to
# agree everywhere. Parquet timestamps are written as INT64 micros so range
# filters on them reach the scan. Stored tables are mostly text, which zstd packs
# much smaller than the default.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job expects; safe to call repeatedly."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a folder of its own on
    this machine; on a cluster the setting is required, since a machine-local
    folder is not visible to the executors.
    """
    context = spark.sparkContext
    configured = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured and context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="wardwatch-"))
        configured = context.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that store tables need a shared folder")
    return configured.rstrip("/")


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark)}/wardwatch/{purpose}-{uuid.uuid4().hex[:12]}"
