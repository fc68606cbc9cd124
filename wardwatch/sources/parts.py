"""Keyed tables that grow by parts, so that a merge rewrites nothing stored before.

A merge stores its rows as a new part, with the list of their keys, and notes
under the table's path which parts make up the table now. Readers take the
newest row of each key: the keys that later parts replaced are few beside all
rows. They are stored by themselves, so Spark knows their size, sends them to the
tasks that scan the older parts, and does not shuffle these.

Keys are stored apart from the rows, with a digest of each row. A merge looks its
keys up there and never reads the older rows. Now and then the newer parts are
put together into one, so that a table has few parts however often it grows.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INSERTED, REPLACED, UNCHANGED = "inserted", "replaced", "unchanged"
MANIFEST_SCHEMA = "number int, rows_path string, keys_path string, n bigint, replaced_path string"
#: A table with more parts than this has its newer parts put together.
MAX_PARTS = 8
#: Columns of the key tables besides the keys.
DIGEST, CHANGE, ORDER = "_digest", "_change", "_order"
_PART, _LAST = "_part", "_last"


class Part(NamedTuple):
    number: int
    rows_path: str
    keys_path: str
    n: int
    #: Those of its keys that earlier parts hold too; None in tables stored without such a list.
    replaced_path: str | None = None


def manifest(spark: SparkSession, path: str) -> list[Part]:
    """The parts of the table at ``path``, oldest first; none for a plain table or nothing."""
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).json(f"{path}/_parts").collect()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return sorted(Part(*row) for row in rows)


def _equal(keys: list[str]) -> Column:
    """The key columns equal those with an underscore behind, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys))


def _renamed(frame: DataFrame, keys: list[str]) -> DataFrame:
    return frame.withColumnsRenamed({k: f"{k}_" for k in keys})


def _keys(spark: SparkSession, parts: list[Part]) -> DataFrame:
    """Keys of all parts, with the number of the part."""
    return reduce(DataFrame.unionByName, (spark.read.parquet(p.keys_path).withColumn(_PART, F.lit(p.number)) for p in parts))


def _key_columns(spark: SparkSession, parts: list[Part]) -> list[str]:
    return [c for c in spark.read.parquet(parts[-1].keys_path).columns if c not in (DIGEST, CHANGE, ORDER)]


def _current(spark: SparkSession, parts: list[Part], since: int = 0) -> DataFrame:
    """The newest row of each key, of those stored in part ``since`` or later."""
    *older, last = (p for p in parts if p.number >= since)
    newest = spark.read.parquet(last.rows_path)
    if not older:
        return newest
    keys = _key_columns(spark, parts)
    rows = reduce(DataFrame.unionByName, (spark.read.parquet(p.rows_path).withColumn(_PART, F.lit(p.number)) for p in older))
    later = reduce(DataFrame.unionByName, (_replaced(spark, p, keys).withColumn(_LAST, F.lit(p.number)) for p in [*older[1:], last]))
    kept = rows.join(_renamed(later, keys), _equal(keys) & (F.col(_PART) < F.col(_LAST)), "left_anti")
    return kept.drop(_PART).unionByName(newest)


def _replaced(spark: SparkSession, part: Part, keys: list[str]) -> DataFrame:
    """Keys of the part that earlier parts hold too."""
    if part.replaced_path:
        return spark.read.parquet(part.replaced_path)
    return spark.read.parquet(part.keys_path).where(F.col(CHANGE) != INSERTED).select(*keys)


def _stored_part(spark: SparkSession, number: int, rows_path: str, keys_path: str, keys: list[str]) -> Part:
    """The part with these rows and keys, once the keys it replaces are stored beside them."""
    part = Part(number, rows_path, keys_path, spark.read.parquet(keys_path).count())
    replaced_path = f"{keys_path}_replaced"
    _replaced(spark, part, keys).write.mode("overwrite").parquet(replaced_path)
    return part._replace(replaced_path=replaced_path)


def read_parts(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` if it is kept as parts, else None."""
    parts = manifest(spark, path)
    return _current(spark, parts) if parts else None


def _digest(columns: list[str]) -> Column:
    """A hash of a row that tells NULLs in different columns apart."""
    return F.xxhash64(*columns, *(F.col(c).isNull() for c in columns)).alias(DIGEST)


def known_keys(spark: SparkSession, path: str, wanted: DataFrame, keys: list[str]) -> DataFrame | None:
    """Of the ``wanted`` keys those that the table at ``path`` holds, with digest and order of their newest rows.

    None if the table isn't kept as parts.
    """
    parts = manifest(spark, path)
    return _known(spark, parts, wanted, keys) if parts else None


def _known(spark: SparkSession, parts: list[Part], wanted: DataFrame, keys: list[str]) -> DataFrame:
    # Keys often begin alike. Spark sorts by the first column's first bytes, so a hash of the keys comes first.
    same_hash = F.xxhash64(*keys) == F.xxhash64(*(f"{k}_" for k in keys))
    found = _keys(spark, parts).join(_renamed(wanted.select(*keys), keys), same_hash & _equal(keys), "left_semi")
    return found.groupBy(*keys).agg(F.max(F.struct(_PART, DIGEST, ORDER)).alias("newest")).select(*keys, f"newest.{DIGEST}", f"newest.{ORDER}")


def _put_together(spark: SparkSession, parts: list[Part], path: str) -> list[Part]:
    """Store the newer parts as one.

    It takes in the next older part as long as that has at most twice the rows
    taken so far. A row is stored again only about as often as the table doubles.
    """
    first, taken = len(parts) - 2, parts[-1].n + parts[-2].n
    while first > 0 and parts[first - 1].n <= 2 * taken:
        first -= 1
        taken += parts[first].n
    merged, keys = parts[first:], _key_columns(spark, parts)
    _current(spark, parts, merged[0].number).write.mode("overwrite").parquet(f"{path}/_merged_rows")
    # A key inserted by any of them is not in the parts before.
    newest = _keys(spark, merged).groupBy(*keys).agg(F.max(F.struct(_PART, DIGEST, ORDER)).alias("newest"), F.max(F.col(CHANGE) == INSERTED).alias("new"))
    newest.select(*keys, f"newest.{DIGEST}", f"newest.{ORDER}", F.when(F.col("new"), INSERTED).otherwise(REPLACED).alias(CHANGE)).write.mode("overwrite").parquet(f"{path}/_merged_keys")
    return [*parts[:first], _stored_part(spark, merged[-1].number, f"{path}/_merged_rows", f"{path}/_merged_keys", keys)]


def _change(digest_before: Column) -> Column:
    return F.when(digest_before.isNull(), INSERTED).when(F.col(DIGEST) == digest_before, UNCHANGED).otherwise(REPLACED).alias(CHANGE)


def merge_part(
    rows: DataFrame,
    keys: list[str],
    path: str,
    previous: str | None,
    order: str | None = None,
    max_parts: int = MAX_PARTS,
    known: DataFrame | None = None,
) -> None:
    """Store at ``path`` the table at ``previous`` with ``rows`` merged in by their ``keys``.

    A row whose key is there replaces the old one whole, others are added, NULL
    keys being equal. Only ``rows`` and keys are written; the new table refers to
    the parts of the previous one, which must stay. ``previous`` may also be a
    plain Parquet table with one row per key, or None. ``order`` names a column
    that is kept with the keys instead of the rows. ``known`` is what ``known_keys``
    found in the previous table for the keys of ``rows``, if they were looked up before.
    """
    spark = rows.sparkSession
    parts = manifest(spark, previous) if previous else []
    ordered = F.col(order).alias(ORDER) if order else F.lit(None).cast("timestamp_ntz").alias(ORDER)
    columns = [c for c in rows.columns if c != order]
    if previous and not parts:
        base = spark.read.parquet(previous)
        base.select(*keys, _digest(columns), F.lit(None).cast("timestamp_ntz").alias(ORDER), F.lit(INSERTED).alias(CHANGE)).write.mode("overwrite").parquet(f"{path}/_base_keys")
        parts = [Part(0, previous, f"{path}/_base_keys", base.count())]
    rows.select(*columns).write.mode("overwrite").parquet(f"{path}/_rows")
    number = parts[-1].number + 1 if parts else 0
    new = rows.select(*keys, _digest(columns), ordered)
    if parts and known is not None:
        before = _renamed(known.select(*keys, F.col(DIGEST).alias("_known")), keys)
        new = new.join(before, _equal(keys), "left").select(*keys, DIGEST, ORDER, _change(F.col("_known")))
    elif parts:
        # Grouping puts NULL keys together and shuffles each key once, where null-safe joins would do so several times.
        both = _keys(spark, parts).drop(CHANGE).unionByName(new.withColumn(_PART, F.lit(number)))
        is_new = F.col(_PART) == number
        earlier = F.when(~is_new, F.col(_PART))
        found = both.groupBy(*keys).agg(
            F.max_by(DIGEST, _PART).alias(DIGEST), F.max_by(ORDER, _PART).alias(ORDER), F.max(_PART).alias(_PART), F.max_by(DIGEST, earlier).alias("_known")
        )
        new = found.where(is_new).select(*keys, DIGEST, ORDER, _change(F.col("_known")))
    else:
        new = new.withColumn(CHANGE, F.lit(INSERTED))
    new.write.mode("overwrite").parquet(f"{path}/_keys")
    parts.append(_stored_part(spark, number, f"{path}/_rows", f"{path}/_keys", keys))
    if len(parts) > max_parts:
        parts = _put_together(spark, parts, path)
    spark.createDataFrame(parts, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").json(f"{path}/_parts")


def merged_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows that the merge that made the table at ``path`` brought."""
    return spark.read.parquet(f"{path}/_rows")


def rows_replaced(spark: SparkSession, path: str, previous: DataFrame) -> DataFrame:
    """The rows of the ``previous`` table whose keys the merge that made the table at ``path`` brought again."""
    replaced = spark.read.parquet(f"{path}/_keys_replaced")
    return previous.join(_renamed(replaced, replaced.columns), _equal(replaced.columns), "left_semi")


def merged_changes(spark: SparkSession, path: str) -> dict[str, int]:
    """How many rows the merge that made the table at ``path`` inserted, replaced and left unchanged."""
    counts = spark.read.parquet(f"{path}/_keys").groupBy(CHANGE).count().collect()
    return {INSERTED: 0, REPLACED: 0, UNCHANGED: 0} | {row[CHANGE]: row["count"] for row in counts}
