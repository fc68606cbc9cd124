"""Stored tables addressed by path."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardwatch.sources.parts import read_parts

DEFAULT_FORMAT = "parquet"

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType(), True)
        for name in ("missing_timestamps", "missing_cities", "missing_districts", "duplicates_dropped", "total_processed")
    ]
)


class TableNotFound(FileNotFoundError):
    """Raised when a path holds no table."""


def _location(uri: str) -> tuple[str, str, str]:
    """Scheme, authority and decoded path of a file URI."""
    parts = urlsplit(uri)
    return parts.scheme, parts.netloc, re.sub("/+", "/", unquote(parts.path)).rstrip("/")


def qualified_uri(spark: SparkSession, path: str) -> str:
    """``path`` as Hadoop resolves it: with scheme and authority, absolute and encoded."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toUri().toString()


def reads_from(df: DataFrame, path: str) -> bool:
    """True when any file scanned by ``df`` lies under ``path``."""
    *store, folder = _location(qualified_uri(df.sparkSession, path))
    files = map(_location, df.inputFiles())
    return any([scheme, authority] == store and f"{file}/".startswith(f"{folder}/") for scheme, authority, file in files)


def _exists(spark: SparkSession, path: str, fmt: str) -> bool:
    try:
        spark.read.format(fmt).load(path)
        return True
    except AnalysisException as err:
        if _is_missing_path(err):
            return False
        return True


def write_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Create or replace the table at ``path`` whole.

    Replacing a table that the written rows are read from would delete the
    input before it is read, so it is refused and the stored table stays. The
    input files are only listed when something already exists at ``path``.
    """
    if _exists(df.sparkSession, path, fmt) and reads_from(df, path):
        raise ValueError(f"refusing to overwrite {path}: the rows being written are read from it")
    df.write.format(fmt).mode("overwrite").save(path)


# Independent jobs submitted together at most.
MAX_CONCURRENT_JOBS = 4


def run_concurrently(*actions, max_workers: int = MAX_CONCURRENT_JOBS) -> list:
    """Run independent Spark actions as concurrent jobs; re-raise the first failure.

    Submitting small jobs together lets the scheduler overlap them instead of
    leaving executors idle between them.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(len(actions), max_workers))) as pool:
        futures = [pool.submit(action) for action in actions]
        return [future.result() for future in futures]


def write_tables(items: dict[str, DataFrame], fmt: str = DEFAULT_FORMAT) -> None:
    """Write several independent tables (path -> rows) as concurrent Spark jobs."""
    run_concurrently(*[lambda df=df, path=path: write_table(df, path, fmt) for path, df in items.items()])


def _is_missing_path(err: AnalysisException) -> bool:
    condition = (err.getCondition() if hasattr(err, "getCondition") else None) or ""
    return condition == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT, schema: T.StructType | str | None = None) -> DataFrame:
    """Scan the table stored at ``path``, also one kept as parts; a missing table is an error."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            raise TableNotFound(f"no table at {path}") from err
        # A table kept as parts has no files of its own at its path.
        parts = read_parts(spark, path) if err.getCondition() == "UNABLE_TO_INFER_SCHEMA" else None
        if parts is None:
            raise
        return parts


def read_table_if_exists(
    spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT, schema: T.StructType | None = None
) -> DataFrame | None:
    """The stored table, or None only when nothing exists at ``path``.

    Any other read failure (a corrupt file, a permission error) is raised.
    """
    try:
        return read_table(spark, path, fmt, schema)
    except TableNotFound:
        return None


def query_layer(spark: SparkSession, tables: dict[str, str], sql: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Register stored tables (name -> path) as views and run ad hoc SQL over them."""
    for name, path in tables.items():
        read_table(spark, path, fmt).createOrReplaceTempView(name)
    return spark.sql(sql)


def write_audit_log(audit: DataFrame, path: str) -> None:
    """Write the audit row as JSON, replacing the previous run's."""
    audit.coalesce(1).write.mode("overwrite").json(path)


def read_audit_log(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "json", AUDIT_SCHEMA)
