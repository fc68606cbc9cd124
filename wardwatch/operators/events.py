"""Reports of one real event, found by what their titles share.

Two reports belong together if they carry the same id, or if they name the same
district, are at most a day apart and their titles share at least half of all
three-word phrases of the two. Reports linked directly or through others form one
event.

Reports with the same phrases and district are first put together into episodes
without gaps of over a day, so copies cost one row. Two titles that share half of
their phrases share two among the rarer ones of each, so only such titles are
compared. What is shuffled to find them are a few numbers per rare phrase; the
phrases themselves only follow to the pairs that were found.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.parsing import event_timestamp
from wardwatch.functions.text import cleanse_text
from wardwatch.operators.components import connected_components
from wardwatch.sources.tables import read_table, write_table

WORD = r"[\p{L}\p{M}\p{Nd}]+"
PHRASE_WORDS = 3
GAP = "INTERVAL 24 HOURS"
GAP_HOURS = 24
#: Titles are looked for among those of the same stretch of so many hours.
STRETCH_HOURS = 96
#: Phrases are counted in so many buckets to tell common ones from rare ones.
COUNTED_BUCKETS = 1 << 16


def with_phrases(reports: DataFrame, title: str = "title", district: str = "district") -> DataFrame:
    """Replace title and district by ``phrases``, hashes of the title's distinct three-word phrases in that district; a NULL title has none."""
    words, n = F.col("_words"), F.size("_words") - (PHRASE_WORDS - 1)
    phrases = F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.col(district), F.slice(words, i, F.lit(PHRASE_WORDS))))
    split = reports.withColumn("_words", F.regexp_extract_all(F.lower(F.coalesce(F.col(title), F.lit(""))), F.lit(WORD), F.lit(0)))
    return split.withColumn("phrases", F.when(n > 0, F.array_sort(F.array_distinct(phrases))).otherwise(F.array().cast("array<bigint>"))).drop("_words", title, district)


def _episodes(reports: DataFrame) -> DataFrame:
    """Each distinct time of a title in a district with the ``node`` of its episode, a stretch without gaps of over a day."""
    times = reports.where("key IS NOT NULL").select("key", "time").distinct()
    order = Window.partitionBy("key").orderBy("time")
    before = F.lag("time").over(order)
    opens = before.isNull() | (F.col("time") > before + F.expr(GAP))
    begun = times.withColumn("opened", F.when(opens, F.col("time")))
    return begun.withColumn("node", F.xxhash64("key", F.max("opened").over(order))).drop("opened")


def _bucket(phrase: Column) -> Column:
    return F.pmod(phrase, F.lit(COUNTED_BUCKETS)).cast("int")


def _rarest_first(episodes: DataFrame) -> Column:
    """The phrases in an order that is the same for all titles and has common ones last.

    Counts per bucket of phrases are enough for that: a rare phrase that shares
    its bucket with a common one only comes later than it could.
    """
    counts = episodes.select(F.explode("phrases").alias("phrase")).groupBy(_bucket(F.col("phrase"))).count()
    levels = bytearray(COUNTED_BUCKETS)
    for bucket, n in counts.collect():
        levels[bucket] = min(255, int(8 * math.log2(n)))
    level = F.lit(bytes(levels))
    ranked = F.transform("phrases", lambda p: F.struct(F.substring(level, _bucket(p) + 1, F.lit(1)).alias("level"), p.alias("phrase")))
    return F.sort_array(ranked)["phrase"]


def _candidates(episodes: DataFrame) -> DataFrame:
    """Pairs of episodes (``high``, ``low``) that share as many rare phrases as titles that are alike must.

    Titles of m <= n phrases that are alike share at least 2m/3 and n/2 phrases.
    So two of these, or all if there are fewer, are among the m/3 + 2 rarest of the one
    and the n/2 + 2 rarest of the other.
    """
    hours = [F.floor(F.unix_seconds(c) / 3600).cast("int").alias(c) for c in ("start", "end")]
    rare = episodes.select("node", *hours, F.size("phrases").alias("n"), F.slice(_rarest_first(episodes), F.lit(1), F.floor(F.size("phrases") / 2).cast("int") + 2).alias("rare"))
    marks = rare.select("node", "start", "end", "n", F.posexplode("rare").alias("rank", "phrase"))
    stretches = F.explode(F.sequence(F.floor(F.col("start") / STRETCH_HOURS), F.floor((F.col("end") + GAP_HOURS) / STRETCH_HOURS)))
    marks = marks.withColumn("stretch", stretches).select(
        F.hash("phrase", "stretch").alias("mark"), "node", "start", "end", "n", (F.col("rank") >= F.floor(F.col("n") / 3) + 2).alias("deep")
    )
    a, b = marks.alias("a"), marks.alias("b")
    near = (F.col("a.start") <= F.col("b.end") + GAP_HOURS) & (F.col("b.start") <= F.col("a.end") + GAP_HOURS)
    sizes = (2 * F.col("a.n") >= F.col("b.n")) & (2 * F.col("b.n") >= F.col("a.n"))
    ranks = (~F.col("a.deep") | (F.col("a.n") > F.col("b.n"))) & (~F.col("b.deep") | (F.col("b.n") > F.col("a.n")))
    found = a.join(b, (F.col("a.mark") == F.col("b.mark")) & (F.col("a.node") < F.col("b.node")) & near & sizes & ranks)
    pairs = found.groupBy(F.col("b.node").alias("high"), F.col("a.node").alias("low")).agg(F.count("*").alias("shared"), F.min(F.least("a.n", "b.n")).alias("n"))
    return pairs.where(F.col("shared") >= F.least(F.lit(2), F.col("n"))).select("high", "low")


def _title_links(episodes: DataFrame) -> DataFrame:
    """Episodes (``high``, ``low``) of one district whose titles are alike and whose times are at most a day apart."""
    a, b = episodes.alias("a"), episodes.alias("b")
    near = (F.col("a.start") <= F.col("b.end") + F.expr(GAP)) & (F.col("b.start") <= F.col("a.end") + F.expr(GAP))
    alike = 3 * F.size(F.array_intersect("a.phrases", "b.phrases")) >= F.size("a.phrases") + F.size("b.phrases")
    pairs = _candidates(episodes).join(a, F.col("low") == F.col("a.node")).join(b, F.col("high") == F.col("b.node"))
    return pairs.where(near & alike).select("high", "low")


def event_coverage(reports: DataFrame, scratch: str) -> DataFrame:
    """One row per event: smallest id, first and last time, number of reports and of feeds.

    A report without a readable time counts as of its landing. Titles of fewer
    than three words have no phrases and match by id only; such a report without
    an id is an event of its own. Intermediate tables are stored under ``scratch``.
    """
    spark = reports.sparkSession
    time = F.coalesce(event_timestamp(F.col("timestamp")), F.col("landed_at").cast("timestamp"))
    rows = with_phrases(cleanse_text(reports).select("id", "feed_folder", "district", "title", time.alias("time")))
    key = F.when(F.size("phrases") > 0, F.xxhash64("phrases"))
    write_table(rows.withColumn("key", key), f"{scratch}/reports")
    rows = read_table(spark, f"{scratch}/reports")
    write_table(_episodes(rows), f"{scratch}/times")
    times = read_table(spark, f"{scratch}/times")

    nodes = rows.join(times.select("key", "time", "node"), ["key", "time"], "left")
    # A report without phrases stands for its id.
    nodes = nodes.select("id", "feed_folder", "time", F.coalesce("node", F.when(F.col("id").isNotNull(), F.xxhash64(F.lit("id"), "id"))).alias("node"))
    parts = nodes.groupBy("node", "id", "feed_folder").agg(F.min("time").alias("start"), F.max("time").alias("end"), F.count("*").alias("reports"))
    write_table(parts.where("node IS NOT NULL"), f"{scratch}/parts")
    parts = read_table(spark, f"{scratch}/parts")

    named = parts.where("id IS NOT NULL").select("id", "node").distinct()
    same_id = named.join(named.groupBy("id").agg(F.min("node").alias("low")), "id").select(F.col("node").alias("high"), "low")
    titles = rows.where("key IS NOT NULL").groupBy("key").agg(F.first("phrases").alias("phrases"))
    episodes = times.groupBy("key", "node").agg(F.min("time").alias("start"), F.max("time").alias("end"))
    write_table(episodes.join(titles, "key").drop("key"), f"{scratch}/episodes")
    links = _title_links(read_table(spark, f"{scratch}/episodes"))
    events = connected_components(links.unionByName(same_id), f"{scratch}/links")

    grouped = parts.join(events, "node", "left").groupBy(F.coalesce("component", "node").alias("event")).agg(
        F.min("id").alias("first_id"), F.min("start").alias("first_time"), F.max("end").alias("last_time"),
        F.sum("reports").alias("reports"), F.count_distinct("feed_folder").alias("feeds"),
    )
    alone = rows.where("id IS NULL AND size(phrases) = 0").select(
        F.lit(None).cast("string").alias("first_id"), F.col("time").alias("first_time"), F.col("time").alias("last_time"),
        F.lit(1).cast("bigint").alias("reports"), F.lit(1).cast("bigint").alias("feeds"),
    )
    return grouped.drop("event").unionByName(alone)
