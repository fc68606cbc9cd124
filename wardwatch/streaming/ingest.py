"""Stream landed report files into silver, merging each micro-batch by key.

Landed files are read with the file stream source in landing order (file
modification time). Each micro-batch goes through ``foreachBatch``: it is
audited, cleansed and deduplicated on its own, merged into the latest
committed silver as a new silver folder, and committed to a small log. Spark's
checkpoint keeps the stream's progress, so a restart resumes after the last
committed micro-batch; a replayed micro-batch rebuilds the same folder from the
same previous silver, so it changes nothing.

Late reports are merged like any other: nothing is dropped for arriving late,
and an undated report stays in silver with a NULL time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch.functions.labels import status_label
from wardwatch.operators.gold import HOUR_FORMAT, SCORE_PER_WEIGHT, dim_location
from wardwatch.plans.layers import (
    FACTS_TABLE,
    build_silver,
    commit_batch,
    committed_batches,
)
from wardwatch.session import configure_session
from wardwatch.sources.bronze import REPORT_FIELDS
from wardwatch.sources.parts import merged_rows, rows_replaced
from wardwatch.sources.tables import read_table, read_table_if_exists, write_table

# Landed report rows: the report fields as text plus feed and landing time.
LANDED_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in REPORT_FIELDS]
    + [
        T.StructField("feed_folder", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
)

INDEX_TABLE = "gold_hourly_security_index"
INDEX_STATE = "index_counts"
STATE_KEYS = ("district_unit_id", "category_id")
LANDING_COLUMN = "landed_at"
# Landed files taken per micro-batch; a file holds one landing whole.
FILES_PER_BATCH = 128
# By default the source skips files a week older than the newest; none is too old here.
MAX_FILE_AGE = "36500d"


def read_landed_stream(spark: SparkSession, landing_root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Landed Parquet files under ``landing_root`` as a stream, oldest first.

    The file source takes files in modification-time order; a file without a
    ``landed_at`` column is dated by that same time, so the order inside a
    micro-batch agrees with the order between micro-batches.
    """
    file_time = F.col("_metadata.file_modification_time").cast(T.TimestampNTZType())
    return (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(landing_root)
        .withColumn(LANDING_COLUMN, F.coalesce(F.col(LANDING_COLUMN), file_time))
    )


def latest_silver(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Folder of the newest committed micro-batch, optionally before ``before``."""
    done = {int(b): path for b, path in committed_batches(spark, root).items()}
    eligible = [b for b in done if before is None or b < before]
    return done[max(eligible)] if eligible else None


def _contributions(facts: DataFrame, sign: int) -> DataFrame:
    """Signed numbers of ``facts`` per hour, place and category."""
    hour = F.date_format("event_timestamp", HOUR_FORMAT).alias("calculation_hour")
    return facts.groupBy(hour, *STATE_KEYS).agg((F.count(F.lit(1)) * F.lit(sign)).alias("incidents"))


def _fold(parts: list[DataFrame]) -> DataFrame:
    stacked = reduce(DataFrame.unionByName, parts)
    counts = stacked.groupBy("calculation_hour", *STATE_KEYS).agg(F.sum("incidents").cast("bigint").alias("incidents"))
    return counts.where(F.col("incidents") > F.lit(0))


def index_from_state(state: DataFrame, categories: DataFrame, locations: DataFrame) -> DataFrame:
    """The hourly index from the number of incidents per place and category, by names and weights as they are now."""
    weight = F.col("severity_weight")
    places = locations.select(F.col("location_key").alias("district_unit_id"), "district_name")
    weighed = state.join(categories.select("category_id", weight), "category_id").join(places, "district_unit_id")
    counts = weighed.groupBy("calculation_hour", "district_name").agg(
        F.sum("incidents").alias("total_incidents"),
        F.sum(F.col("incidents") * weight).alias("weight_sum"),
        F.sum(F.when(weight.isNotNull(), F.col("incidents"))).alias("weighted"),
    )
    score = (F.col("weight_sum") * F.lit(SCORE_PER_WEIGHT)).cast("double") / F.col("weighted")
    return counts.select("calculation_hour", "district_name", "total_incidents", score.alias("security_score"), status_label(score).alias("status_label"))


def update_index_state(spark: SparkSession, previous_root: str | None, target_root: str) -> DataFrame:
    """Fold the micro-batch merged into ``target_root`` into the index state and store it there.

    The delta is the batch's facts minus the previous versions they replace,
    whose keys the merge has stored. The state is one row per hour, place and
    category, by their keys: no fact is joined to a dimension, and a changed
    weight also counts for incidents stored before.
    """
    facts = f"{target_root}/{FACTS_TABLE}"
    parts = [_contributions(merged_rows(spark, facts), 1)]
    if previous_root is not None:
        previous = read_table(spark, f"{previous_root}/{FACTS_TABLE}")
        parts.append(_contributions(rows_replaced(spark, facts, previous), -1))
        state = read_table_if_exists(spark, f"{previous_root}/{INDEX_STATE}")
        # A silver folder merged without the index starts the state from its facts.
        parts.append(state if state is not None else _contributions(previous, 1))
    write_table(_fold(parts), f"{target_root}/{INDEX_STATE}")
    return read_table(spark, f"{target_root}/{INDEX_STATE}")


def merge_micro_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    root: str,
    weights: DataFrame | None,
    keep_index: bool = False,
    previous: str | None = None,
) -> str:
    """Merge one micro-batch into the ``previous`` silver folder and commit it.

    Returns the new silver folder.
    """
    target = f"{root}/silver/batch={batch_id:09d}"
    build_silver(spark, batch, weights, target, previous, newest_first=LANDING_COLUMN)
    if keep_index:
        # The index reflects silver as it now stands. Committing the batch replaces the stored index.
        state = update_index_state(spark, previous, target)
        locations = dim_location(read_table(spark, f"{target}/dim_administrative_units"))
        write_table(index_from_state(state, read_table(spark, f"{target}/dim_incident_categories"), locations), f"{target}/{INDEX_TABLE}")
    commit_batch(spark, root, f"{batch_id:09d}", target)
    return target


def ingest(
    spark: SparkSession,
    landing_root: str,
    root: str,
    weights: DataFrame | None,
    keep_index: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
    max_batches: int | None = None,
) -> str:
    """Process every landed file available now; returns the final silver folder.

    ``max_batches`` stops the stream after that many micro-batches (to
    exercise restarts); a later call resumes where it stopped.
    """
    configure_session(spark)
    weights = weights.cache() if weights is not None else None
    processed = []
    # The commit log is read once per run; later commits are tracked here.
    committed: dict[int, str] = {}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if max_batches is not None and len(processed) >= max_batches:
            raise _Stop()
        if not processed:
            committed.update({int(b): path for b, path in committed_batches(spark, root).items()})
        # A replayed batch merges into the silver committed before it, as the first time.
        earlier = [b for b in committed if b < batch_id]
        previous = committed[max(earlier)] if earlier else None
        committed[batch_id] = merge_micro_batch(spark, batch, batch_id, root, weights, keep_index, previous)
        processed.append(batch_id)

    query = (
        read_landed_stream(spark, landing_root, files_per_batch)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{root}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception as err:
        if max_batches is None or not _stopped_on_purpose(err):
            raise
    latest = latest_silver(spark, root)
    if latest is None:
        raise ValueError("no landed files were ingested")
    return latest


class _Stop(RuntimeError):
    """Raised inside a micro-batch to stop the stream on purpose."""


def _stopped_on_purpose(err: Exception) -> bool:
    return "_Stop" in str(err)


def stream_silver_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact table of the latest committed silver."""
    latest = latest_silver(spark, root)
    if latest is None:
        raise ValueError(f"nothing committed under {root}")
    return read_table(spark, f"{latest}/fact_extracted_incidents")


def stored_index(spark: SparkSession, root: str) -> DataFrame:
    """The hourly index of the latest committed silver."""
    latest = latest_silver(spark, root)
    if latest is None:
        raise ValueError(f"nothing committed under {root}")
    return read_table(spark, f"{latest}/{INDEX_TABLE}")
