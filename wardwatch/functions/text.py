"""Text cleansing of report fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default names given to missing report fields during cleansing.
DEFAULT_SOURCE = "unknown"
DEFAULT_LABEL = "Uncategorized"
DEFAULT_PLACE = "Unknown"

# White space removed by the API's type match: ASCII white space, no-break
# spaces and the other Unicode space separators and line separators.
EDGE_WHITESPACE = (
    r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
)

# Control characters and the space, U+0000 to U+0020, as number parsers skip them.
EDGE_CONTROL = r"[\x00-\x20]"


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(col)


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space of any kind, as a browser trims."""
    return F.regexp_replace(col, rf"^{EDGE_WHITESPACE}+|{EDGE_WHITESPACE}+$", "")


def strip_control(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.regexp_replace(col, rf"^{EDGE_CONTROL}+|{EDGE_CONTROL}+$", "")


def normalized_type(col: Column) -> Column:
    """Incident type as the API compares it: white space stripped, lower case."""
    return F.lower(strip_whitespace(col))


def is_missing(col: Column) -> Column:
    """NULL, or empty once spaces are removed (a lone tab is present)."""
    return col.isNull() | (strip_spaces(col) == F.lit(""))


def cleanse_text(df: DataFrame) -> DataFrame:
    """Trim the report text fields and fill missing names with defaults.

    Only NULL is replaced; an empty or all-space value becomes the empty string
    and stays, so it becomes a member of the dimensions like any other name.
    """
    return (
        df.withColumn("title", strip_spaces(F.col("title")))
        .withColumn("summary", strip_spaces(F.col("summary")))
        .withColumn("source", F.coalesce(strip_spaces(F.col("source")), F.lit(DEFAULT_SOURCE)))
        .withColumn("label", F.coalesce(strip_spaces(F.col("label")), F.lit(DEFAULT_LABEL)))
        .withColumn("city", F.coalesce(strip_spaces(F.col("city")), F.lit(DEFAULT_PLACE)))
        .withColumn("district", F.coalesce(strip_spaces(F.col("district")), F.lit(DEFAULT_PLACE)))
    )
