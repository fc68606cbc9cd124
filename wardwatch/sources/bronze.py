"""Bronze feed files: one JSON array of report objects per feed folder."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_FIELDS = [
    "id",
    "timestamp",
    "title",
    "summary",
    "source",
    "label",
    "city",
    "district",
    "confidence",
    "url",
    "latitude",
    "longitude",
]

# Every report field is read as text; typing happens during cleansing.
BRONZE_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in REPORT_FIELDS])

# Name of the data file inside each feed folder; other files there are reports
# about the feed and are not read.
DATA_FILE = "data-clean.json"


def feed_folder_of(path_col, data_file: str = DATA_FILE) -> F.Column:
    """Name of the folder that holds a feed's data file, decoded from the file's URI (where a plus stands for itself).

    The data file may itself be a folder of part files, as Spark writes it.
    """
    pattern = rf"([^/]+)/{re.escape(quote(data_file))}(?:/[^/]+)?$"
    return F.url_decode(F.replace(F.regexp_extract(path_col, pattern, 1), F.lit("+"), F.lit("%2B")))


def bronze_paths(root: str, data_file: str = DATA_FILE) -> str:
    return f"{root.rstrip('/')}/*/{data_file}"


def read_bronze(spark: SparkSession, root: str, data_file: str = DATA_FILE, json_lines: bool = False) -> DataFrame:
    """All feeds' data files under ``root`` as one all-text table.

    The schema is fixed, so nothing is inferred and numbers arrive as their
    text. A truncated or malformed file fails the read instead of turning into
    an all-NULL row. A file holding one JSON array is read whole by one task;
    feeds that land JSON Lines (``json_lines=True``, an object or array per line) are
    split across tasks like any text file. Either way, convert bronze to a
    columnar table early (``bronze_to_columnar``) so later stages split freely.
    """
    reader = spark.read.schema(BRONZE_SCHEMA).option("mode", "FAILFAST")
    if not json_lines:
        reader = reader.option("multiLine", True)
    return reader.json(bronze_paths(root, data_file)).withColumn(
        "feed_folder", feed_folder_of(F.col("_metadata.file_path"), data_file)
    )


def bronze_to_columnar(
    spark: SparkSession, root: str, target: str, data_file: str = DATA_FILE, json_lines: bool = False
) -> DataFrame:
    """Convert the feeds' bronze files into one Parquet table and read it back."""
    from wardwatch.sources.tables import read_table, write_table

    write_table(read_bronze(spark, root, data_file, json_lines), target)
    return read_table(spark, target)
