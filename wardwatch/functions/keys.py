"""Hashed surrogate keys.

Keys are the lower-case hex MD5 of the UTF-8 bytes of a name, computed in place
so facts never look their dimensions up. Names are hashed as they are, with no
case folding or Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_KEY_FORMAT = "yyyy-MM-dd HH:mm:ss"


def name_key(name: Column) -> Column:
    return F.md5(name)


def district_key(city: Column, district: Column) -> Column:
    """City and district joined by '-'; city 'A-B' collides with 'B' of 'A'."""
    return F.md5(F.concat_ws("-", city, district))


def time_key(ts: Column) -> Column:
    """Key of a timestamp written to the second; NULL for a NULL time."""
    return F.md5(F.date_format(ts, TIME_KEY_FORMAT))


def surrogate_keys(clean: DataFrame) -> DataFrame:
    """Add the five keys of a cleansed, time-parsed report."""
    return (
        clean.withColumn("source_id", name_key(F.col("source")))
        .withColumn("category_id", name_key(F.col("label")))
        .withColumn("city_unit_id", name_key(F.col("city")))
        .withColumn("district_unit_id", district_key(F.col("city"), F.col("district")))
        .withColumn("time_key", time_key(F.col("event_timestamp")))
    )
