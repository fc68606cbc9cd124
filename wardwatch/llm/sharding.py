"""Shuffling a corpus into training shards in two passes.

The first pass scatters the rows into buckets small enough for memory, by a
seeded hash. The second permutes each bucket with Spark's ``shuffle``, which is
a Fisher-Yates shuffle of an array, and stores it. The shuffled buckets one
after the other are a random order of the corpus; dealing it out in turn gives
shards whose row counts differ by one at most. Only Spark SQL functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardwatch.session import scratch_root

BUCKET_BYTES = 16 << 20
#: The table of bucket sizes is broadcast, so there are never more buckets than this.
MAX_BUCKETS = 200_000
ROW_BYTES = 8


def stored_size(text: Column) -> Column:
    """UTF-8 bytes of a text, none for null, and eight for its length."""
    return F.octet_length(F.coalesce(text, F.lit(""))).cast("long") + ROW_BYTES


def shuffle_into_shards(docs: DataFrame, n_shards: int, text: str = "text", seed: int = 17, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every row of ``docs`` packed in the struct ``row``, with its ``shard`` and its ``slot`` there.

    Shards are numbered from 0 and so are the slots of a shard, without gaps.
    The hash takes in where a row was read, so repeated rows, null keys and
    large groups of copies spread over all buckets too. An empty table gives an
    empty result. The shuffled rows are stored in the shared scratch folder.
    """
    spark = docs.sparkSession
    folder = scratch_root(spark, "shards")
    total = docs.agg(F.sum(stored_size(F.col(text)))).first()[0] or 0
    n_buckets = min(MAX_BUCKETS, total // bucket_bytes + 1)

    bucket = F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(n_buckets)).cast("int")
    scattered = docs.select(F.struct("*").alias("row"), bucket.alias("bucket")).repartition(n_buckets, "bucket")
    shuffled = scattered.groupBy("bucket").agg(F.shuffle(F.collect_list("row"), F.lit(seed)).alias("rows"))
    shuffled.select("bucket", F.posexplode("rows").alias("place", "row")).write.parquet(f"{folder}/buckets")

    stored = spark.read.parquet(f"{folder}/buckets")
    before = F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = stored.groupBy("bucket").agg(F.count("*").alias("n")).select("bucket", F.coalesce(before, F.lit(0)).alias("before"))
    place = F.col("before") + F.col("place")
    return stored.join(F.broadcast(offsets), "bucket").select(
        "row", (place % n_shards).cast("int").alias("shard"), F.floor(place / n_shards).cast("long").alias("slot")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard to ``<folder>/shard=<n>``, its rows in slot order within each file."""
    sharded.select("shard", "slot", "row.*").repartition("shard", F.floor(F.col("slot") / 100_000)).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
