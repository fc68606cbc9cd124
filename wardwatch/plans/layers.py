"""Layer builds: bronze to silver, silver to gold, and batch-wise refresh.

Silver is keyed and merged. A merge makes a new silver folder: the small
dimensions are written anew, while the facts of the batch are stored as one more
part beside those of earlier batches. Gold is recomputed from all of silver and
published as a complete version that replaces the previous one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch.operators.audit import quality_audit, quality_audit_by_landing
from wardwatch.operators.dedup import dedup_incidents, dedup_landings, mark_superseded, prepare_reports, split_repeated
from wardwatch.operators.gold import GOLD_KEYS, dim_location, gold_tables, hourly_security_index, index_changes
from wardwatch.operators.merge import assert_all_unique, upsert
from wardwatch.operators.silver import SILVER_KEYS, silver_tables
from wardwatch.session import configure_session
from wardwatch.sources.parts import INSERTED, ORDER, REPLACED, UNCHANGED, known_keys, merge_part, merged_changes
from wardwatch.sources.tables import (
    read_audit_log,
    read_table,
    read_table_if_exists,
    run_concurrently,
    write_audit_log,
    write_table,
    write_tables,
)

SILVER_TABLES = list(SILVER_KEYS)
GOLD_TABLES = list(GOLD_KEYS)
AUDIT_TABLE = "quality_audit_log"
SURVIVORS_TABLE = "_survivors"
FACTS_TABLE = "fact_extracted_incidents"
#: More repeated ids than this are not sent to every task.
MAX_REPEATED_IDS = 1_000_000


def silver_in_memory(raw: DataFrame, weights: DataFrame | None) -> dict[str, DataFrame]:
    """The four silver tables of one batch, unstored.

    Each table recomputes the dedup; use it when only one table is needed,
    and ``staged_silver`` when several are.
    """
    return silver_tables(dedup_incidents(prepare_reports(raw)), weights)


def repeated_ids(raw: DataFrame, landing: str, known: DataFrame | None = None) -> DataFrame:
    """The ids that several reports of this batch hold or that are ``known`` from a later landing, with their earliest and latest landing."""
    spans = raw.groupBy(F.col("id").alias("incident_id")).agg(F.count("*").alias("n"), F.min(landing).alias("earliest"), F.max(landing).alias("latest"))
    if known is not None:
        stored = known.select(F.col("incident_id").alias("_id"), ORDER)
        spans = spans.join(stored, F.col("incident_id").eqNullSafe(F.col("_id")), "left").withColumn("latest", F.greatest("latest", ORDER))
    return spans.where("n > 1 OR earliest < latest").select("incident_id", "earliest", "latest")


def store_known(spark: SparkSession, raw: DataFrame, path: str, previous_root: str | None) -> DataFrame | None:
    """Store at ``path`` which ids of this batch silver holds already; None if its facts aren't kept as parts."""
    ids = raw.select(F.col("id").alias("incident_id"))
    known = previous_root and known_keys(spark, f"{previous_root}/{FACTS_TABLE}", ids, SILVER_KEYS[FACTS_TABLE])
    if not known:
        return None
    write_table(known, path)
    return read_table(spark, path)


def store_survivors(
    spark: SparkSession, raw: DataFrame, path: str, landing: str | None = None, previous_root: str | None = None
) -> DataFrame:
    """Deduplicate once, store the surviving rows at ``path`` and scan them back.

    Storing the result cuts the lineage so the four silver tables (and everything
    built on them) read the stored rows, pruned to the columns each needs, instead
    of repeating the dedup per table.

    With ``landing``, the repeated ids are stored first. Unless they are very many,
    all tasks get them, and only reports with such an id are shuffled and sorted.
    That reads the batch twice, so it is left out for a month of a larger table,
    where each reading may scan the whole table.
    """
    if landing is None:
        write_table(dedup_incidents(prepare_reports(raw)), path)
        return read_table(spark, path)
    known = store_known(spark, raw, f"{path}_known", previous_root)
    write_table(repeated_ids(raw, landing, known), f"{path}_repeated")
    repeated = read_table(spark, f"{path}_repeated")
    once, several = split_repeated(raw, repeated) if repeated.count() <= MAX_REPEATED_IDS else (None, raw)
    write_table(repeated.where("earliest < latest").select("incident_id", "latest"), f"{path}_latest")
    survivors = dedup_landings(prepare_reports(several, (landing,)), landing)
    survivors = mark_superseded(survivors, landing, read_table(spark, f"{path}_latest"))
    if once:
        survivors = prepare_reports(once, (landing,)).withColumn("superseded", F.lit(False)).unionByName(survivors)
    write_table(survivors, path)
    return read_table(spark, path)


def staged_silver(spark: SparkSession, raw: DataFrame, weights: DataFrame | None, scratch: str) -> dict[str, DataFrame]:
    """The four silver tables of one batch, derived from survivors stored under ``scratch``."""
    return silver_tables(store_survivors(spark, raw, f"{scratch}/{SURVIVORS_TABLE}"), weights)


def with_stored_dimensions(spark: SparkSession, silver: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Silver with its dimensions and the gold locations written under ``root`` and read back.

    Spark knows the size of a stored table. It sends a small one to all tasks,
    where a computed one makes it shuffle all facts by district.
    """
    names = [name for name in SILVER_TABLES if name.startswith("dim_")]
    write_tables({f"{root}/{name}": silver[name] for name in names})
    stored = read_layer(spark, root, names)
    write_table(dim_location(stored["dim_administrative_units"]), f"{root}/dim_location")
    return {**silver, **stored, "dim_location": read_table(spark, f"{root}/dim_location")}


def read_layer(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """Stored tables of a layer; a table that cannot be loaded is an error."""
    return {name: read_table(spark, f"{root}/{name}") for name in names}


def stage_batch(
    spark: SparkSession,
    raw: DataFrame,
    target_root: str,
    newest_first: str | None = None,
    previous_root: str | None = None,
) -> None:
    """Audit one raw batch and store its deduplicated rows under ``target_root``."""
    configure_session(spark)
    # Landings that are taken together are still audited one by one.
    audit = quality_audit_by_landing(raw, newest_first) if newest_first else quality_audit(raw)
    # The audit and the dedup both read the raw rows and run side by side.
    run_concurrently(
        lambda: write_audit_log(audit, f"{target_root}/{AUDIT_TABLE}"),
        lambda: store_survivors(spark, raw, f"{target_root}/{SURVIVORS_TABLE}", newest_first, previous_root),
    )


def merge_staged_batch(
    spark: SparkSession,
    weights: DataFrame | None,
    target_root: str,
    previous_root: str | None = None,
    newest_first: str | None = None,
) -> DataFrame:
    """Build the four silver tables of a staged batch and upsert them into silver.

    The dimensions are written under ``target_root``, upserted by their keys into
    those under ``previous_root`` (absent: first load). The facts become a new part;
    facts stored before are neither read nor written again.
    Returns the batch's audit row.
    """
    configure_session(spark)
    if previous_root and previous_root.rstrip("/") == target_root.rstrip("/"):
        raise ValueError("a merge must write a new silver folder, not the one it reads")
    survivors = read_table(spark, f"{target_root}/{SURVIVORS_TABLE}")
    batch = silver_tables(survivors, weights, (newest_first,) if newest_first else ())
    stored = {name: previous_root and read_table_if_exists(spark, f"{previous_root}/{name}") for name in batch}
    merged = {name: upsert(stored[name], rows, SILVER_KEYS[name], check_unique=False) for name, rows in batch.items()}
    writes = []
    if stored[FACTS_TABLE] or newest_first:
        del merged[FACTS_TABLE]
        target, previous = (f"{root}/{FACTS_TABLE}" for root in (target_root, previous_root))
        previous = previous if stored[FACTS_TABLE] else None
        known = read_table_if_exists(spark, f"{target_root}/{SURVIVORS_TABLE}_known") if previous and newest_first else None
        writes.append(lambda: merge_part(batch[FACTS_TABLE], SILVER_KEYS[FACTS_TABLE], target, previous, newest_first, known=known))
    # The batch tables are one row per key by construction; the check runs
    # beside the writes and still fails the build (a caller commits a batch
    # only after this returns).
    run_concurrently(
        lambda: assert_all_unique({name: (rows, SILVER_KEYS[name]) for name, rows in batch.items()}),
        lambda: write_tables({f"{target_root}/{name}": rows for name, rows in merged.items()}),
        *writes,
    )
    return read_audit_log(spark, f"{target_root}/{AUDIT_TABLE}")


def build_silver(
    spark: SparkSession,
    raw: DataFrame,
    weights: DataFrame | None,
    target_root: str,
    previous_root: str | None = None,
    newest_first: str | None = None,
) -> DataFrame:
    """Audit, cleanse and dedup one batch of raw reports and merge it into silver.

    The four tables are written under ``target_root``, each upserted by its key
    into the table of the same name under ``previous_root`` (absent: first
    load). The audit row is written as JSON and returned. ``newest_first``
    names a landing-time column when landings may come several at a time or out
    of order: the latest landing of an id wins whenever it arrives, and each
    landing has its own audit row.
    """
    if previous_root and previous_root.rstrip("/") == target_root.rstrip("/"):
        raise ValueError("a merge must write a new silver folder, not the one it reads")
    stage_batch(spark, raw, target_root, newest_first, previous_root)
    return merge_staged_batch(spark, weights, target_root, previous_root, newest_first)


def build_gold(spark: SparkSession, silver_root: str, gold_root: str) -> DataFrame:
    """Rebuild every gold table from all of silver, replacing the previous gold.

    The hourly index is aggregated from the stored flat hotspots rather than
    from their join plan, so the joins run once. Returns the stored index.
    """
    configure_session(spark)
    silver = read_layer(spark, silver_root, SILVER_TABLES)
    write_table(dim_location(silver["dim_administrative_units"]), f"{gold_root}/dim_location")
    gold = gold_tables({**silver, "dim_location": read_table(spark, f"{gold_root}/dim_location")})
    # Hotspots are served by time range: rows sorted by time inside each file
    # give row groups narrow time statistics, so pushed-down ranges skip most.
    gold["gold_flat_hotspots"] = gold["gold_flat_hotspots"].sortWithinPartitions("event_time")
    write_tables(
        {
            f"{gold_root}/{name}": gold[name]
            for name in ("dim_time", "dim_incident", "fact_security_events", "gold_flat_hotspots")
        }
    )
    hotspots = read_table(spark, f"{gold_root}/gold_flat_hotspots")
    write_table(hourly_security_index(hotspots), f"{gold_root}/gold_hourly_security_index")
    return read_table(spark, f"{gold_root}/gold_hourly_security_index")


GOLD_VERSIONS = T.StructType([T.StructField("published_at", T.StringType(), False), T.StructField("gold_root", T.StringType(), False)])


def current_gold(spark: SparkSession, root: str) -> str | None:
    """Folder of the gold version that readers should use; None before the first one."""
    versions = read_table_if_exists(spark, f"{root}/_versions", "json", GOLD_VERSIONS)
    newest = versions and versions.orderBy(F.desc("published_at")).first()
    return newest["gold_root"] if newest else None


def build_gold_version(spark: SparkSession, silver_root: str, root: str) -> str:
    """Rebuild gold in a folder of its own under ``root``, which readers don't see yet; returns that folder."""
    gold_root = f"{root}/version-{uuid.uuid4().hex[:12]}"
    build_gold(spark, silver_root, gold_root)
    return gold_root


def make_gold_current(spark: SparkSession, root: str, gold_root: str) -> None:
    """Switch readers to a complete version in one step."""
    record = spark.createDataFrame([(datetime.now(timezone.utc).isoformat(timespec="microseconds"), gold_root)], GOLD_VERSIONS)
    record.coalesce(1).write.mode("append").json(f"{root}/_versions")


def publish_gold(spark: SparkSession, silver_root: str, root: str) -> str:
    """Rebuild gold in a folder of its own and make it the current version; returns that folder.

    The version is recorded once all its tables are stored. Until then, and if
    the rebuild fails, readers keep the previous version, which is never written to again.
    """
    gold_root = build_gold_version(spark, silver_root, root)
    make_gold_current(spark, root, gold_root)
    return gold_root


def merge_silver_batch(
    spark: SparkSession,
    raw_batch: DataFrame,
    weights: DataFrame | None,
    previous_root: str,
    target_root: str,
) -> DataFrame:
    """Merge a later batch into stored silver; returns the merged fact table."""
    build_silver(spark, raw_batch, weights, target_root, previous_root)
    return read_table(spark, f"{target_root}/fact_extracted_incidents")


# --- batch-wise refresh with a commit log -------------------------------------

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.StringType(), False),
        T.StructField("silver_root", T.StringType(), False),
        T.StructField("committed_at", T.StringType(), False),
        T.StructField("raw_rows", T.LongType(), True),
    ]
)


def committed_batches(spark: SparkSession, root: str) -> dict[str, str]:
    """Batches already merged into silver, with the silver folder each produced last."""
    return {batch: folder for batch, (folder, _) in committed_with_rows(spark, root).items()}


def committed_with_rows(spark: SparkSession, root: str) -> dict[str, tuple[str, int | None]]:
    """Silver folder and number of raw rows of each batch as last committed."""
    log = read_table_if_exists(spark, f"{root}/_commits", "json", COMMIT_SCHEMA)
    if log is None:
        return {}
    return {r["batch"]: (r["silver_root"], r["raw_rows"]) for r in log.orderBy("committed_at").collect()}


def commit_batch(spark: SparkSession, root: str, batch: str, silver_root: str, raw_rows: int | None = None) -> None:
    """Record a merged batch; written only after all its tables are stored."""
    record = spark.createDataFrame(
        [(batch, silver_root, datetime.now(timezone.utc).isoformat(), raw_rows)], COMMIT_SCHEMA
    )
    record.coalesce(1).write.mode("append").json(f"{root}/_commits")


def month_batches(raw: DataFrame, column: str = "landed_at") -> dict[str, int]:
    """Landing months present in ``raw``, ascending, as 'yyyy-MM', with their row counts.

    Only the distinct months reach the driver: a handful of values.
    """
    months = raw.groupBy(F.date_format(F.col(column), "yyyy-MM").alias("m")).agg(F.count("*").alias("n")).orderBy("m").collect()
    return {r["m"]: r["n"] for r in months if r["m"] is not None}


def _month_filter(column: str, month: str):
    start = datetime.strptime(month, "%Y-%m")
    end = datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
    c = F.col(column)
    return (c >= F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast(T.TimestampNTZType())) & (
        c < F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast(T.TimestampNTZType())
    )


def merge_months(
    spark: SparkSession,
    raw: DataFrame,
    weights: DataFrame | None,
    root: str,
    column: str = "landed_at",
    stop_after: int | None = None,
    before_commit: Callable[[str, int, str, str | None], None] | None = None,
) -> str | None:
    """Merge each landing month into silver in order; returns the last silver folder.

    Progress is kept in a commit log under ``root``: a rerun skips committed
    months and resumes with the first uncommitted one. When a month is new or
    has grown, all later months are merged again on top of it, into new folders,
    so that their facts win as if it had come in order. ``before_commit`` is
    called with the month, its number of rows, its silver folder and the one
    before. ``stop_after`` stops after that many newly merged months (for
    controlled restarts) and returns None.
    """
    configure_session(spark)
    if weights is not None:
        weights = weights.cache()
    done = committed_with_rows(spark, root)
    previous = None
    merged_now = 0
    for month, rows in month_batches(raw, column).items():
        if month in done and not merged_now and done[month][1] == rows:
            previous = done[month][0]
            continue
        if stop_after is not None and merged_now >= stop_after:
            return None
        target = f"{root}/silver/batch={month}" + (f"-{uuid.uuid4().hex[:8]}" if month in done else "")
        build_silver(spark, raw.where(_month_filter(column, month)), weights, target, previous)
        if before_commit:
            before_commit(month, rows, target, previous)
        commit_batch(spark, root, month, target, rows)
        previous = target
        merged_now += 1
    if previous is None:
        raise ValueError("no batch to refresh from")
    return previous


def refresh_layers(
    spark: SparkSession,
    raw: DataFrame,
    weights: DataFrame | None,
    root: str,
    column: str = "landed_at",
    stop_after: int | None = None,
) -> DataFrame | None:
    """Merge each landing month into silver in order, then publish gold once.

    Returns the hourly index of the published version, or None if stopped; see
    ``merge_months``. Until the new version is complete, readers keep the old one.
    """
    silver = merge_months(spark, raw, weights, root, column, stop_after)
    if silver is None:
        return None
    return read_table(spark, f"{publish_gold(spark, silver, f'{root}/gold')}/gold_hourly_security_index")


MONTH_FIGURES = T.StructType(
    [T.StructField("landing_month", T.StringType())]
    + [T.StructField(name, T.LongType()) for name in ("reports", "inserted", "replaced", "unchanged", "silver_facts", "index_rows", "index_changes")]
)
MONTH_TABLE = "_month"


def incremental_refresh(
    spark: SparkSession, raw: DataFrame, weights: DataFrame | None, root: str, column: str = "landed_at", stop_after: int | None = None
) -> DataFrame | None:
    """Merge each landing month into silver and publish gold after each; returns one row of figures per month.

    ``inserted``, ``replaced`` and ``unchanged`` count the month's facts by what
    they did to silver, ``index_changes`` the rows of the hourly index that
    differ from the month before. The figures are stored with the month's
    silver, so a restart counts nothing twice. Months that are merged again
    because an earlier one came late don't take readers back: gold is switched
    once the newest month known before is reached again.
    """
    known = max(committed_batches(spark, root), default="")

    def publish(month: str, reports: int, silver: str, previous: str | None) -> None:
        gold = build_gold_version(spark, silver, f"{root}/gold")
        index = read_table(spark, f"{gold}/gold_hourly_security_index")
        n_changes = n_index = index.count()
        if previous:
            changes = merged_changes(spark, f"{silver}/{FACTS_TABLE}")
            before = read_table(spark, f"{previous}/{MONTH_TABLE}", "json", "gold_root string, silver_facts bigint").first()
            n_facts = before["silver_facts"] + changes[INSERTED]
            n_changes = index_changes(read_table(spark, f"{before['gold_root']}/gold_hourly_security_index"), index).count()
        else:
            n_facts = read_table(spark, f"{silver}/{FACTS_TABLE}").count()
            changes = {INSERTED: n_facts}
        figures = (month, reports, *(changes.get(c, 0) for c in (INSERTED, REPLACED, UNCHANGED)), n_facts, n_index, n_changes)
        record = spark.createDataFrame([figures], MONTH_FIGURES).withColumn("gold_root", F.lit(gold))
        record.coalesce(1).write.mode("overwrite").json(f"{silver}/{MONTH_TABLE}")
        if month >= known:
            make_gold_current(spark, f"{root}/gold", gold)

    if merge_months(spark, raw, weights, root, column, stop_after, publish) is None:
        return None
    folders = committed_batches(spark, root).values()
    return spark.read.schema(MONTH_FIGURES).json([f"{folder}/{MONTH_TABLE}" for folder in folders])
