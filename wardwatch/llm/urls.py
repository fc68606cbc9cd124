"""URL filter: explicit rules first, then what the link graph says about a host.

Rules name a host with all its subdomains and a path prefix. Seeds are the pages
that an allowing rule fits, those that a rule blocks with their whole host, and
hosts with a blocked word in their name; a block on part of a site says nothing
about the rest. Trust flows from allowed seeds along links to other hosts, since good
sites link to good ones. Distrust flows from blocked seeds against the links:
whoever links to bad sites is suspect. Both are personalised PageRanks, computed
beside the ranks that all pages alike would give, so their quotient is the share
of a host's rank that comes from seeds, between 0 and 1 whatever the host's size.

Only Spark SQL functions run here. Links are added up per pair of hosts before
anything is propagated, and each round of ranks is stored, so a lost executor
costs one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardwatch.operators.lookups import bounded_broadcast
from wardwatch.session import scratch_root

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Targets of absolute links in a page, up to the end of their host.
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
#: Words that make a host a blocked seed when they stand between dots and hyphens of its name.
BLOCKED_WORDS = ("adult", "ads", "bets", "betting", "casino", "gambling", "pills", "poker", "porn", "spam", "viagra", "warez", "xxx")
DAMPING = 0.85
ROUNDS = 12
#: A host is blocked if more than this share of its rank is distrust, and more than is trust.
MOST_DISTRUST = 0.2


def _lower(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path, of a URL; both empty for a null and without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return _lower(F.regexp_extract(url, ADDRESS, 1)), F.regexp_extract(url, ADDRESS, 2)


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``hosts`` with the array ``rules`` of those that fit the host or a domain above it, longest first."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.struct((-F.length(F.concat("domain", "path"))).alias("order"), F.concat("domain", "path").alias("name"), "path", "verdict")
    named = rules.select(_lower(F.col("host")).alias("domain"), "path", "verdict").where("domain <> ''")
    fitting = (
        hosts.select("host", F.explode(domains).alias("domain")).join(bounded_broadcast(named), "domain")
        .groupBy("host").agg(F.sort_array(F.collect_set(rule)).alias("rules"))
    )
    return hosts.join(fitting, "host", "left")


def _fitting_rule(path: Column) -> Column:
    return F.get(F.filter("rules", lambda rule: F.startswith(path, rule["path"])), F.lit(0))


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and number of links ``n`` for each pair of different hosts; ``pages`` has ``host`` and ``html``."""
    linked = F.explode(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1)))
    links = pages.select(F.col("host").alias("source"), linked.alias("target")).withColumn("target", _lower(F.col("target")))
    return links.where("source <> '' AND source <> target").groupBy("source", "target").agg(F.count("*").alias("n"))


def propagate(seeds: DataFrame, links: DataFrame, folder: str, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` of every host that ranks reach.

    ``seeds`` has ``host`` with its ``pages`` and how many of them are
    ``trusted`` and ``blocked``; ``links`` has ``source``, ``target``, ``n``.
    Each round passes a host's ranks on in proportion to its links: trust along
    them, distrust against them.
    """
    spark = seeds.sparkSession
    both_ways = [
        links.select(F.lit(way).alias("way"), F.col(near).alias("host"), F.col(far).alias("next"), "n")
        for way, near, far in ((ALLOW, "source", "target"), (BLOCK, "target", "source"))
    ]
    edges = both_ways[0].unionAll(both_ways[1])
    totals = edges.groupBy("way", "host").agg(F.sum("n").alias("total"))
    edges.join(totals, ["way", "host"]).select("way", "host", "next", (F.lit(damping) * F.col("n") / F.col("total")).alias("share")).write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")

    way = F.explode(F.array(F.struct(F.lit(ALLOW).alias("way"), F.col("trusted").alias("marked")), F.struct(F.lit(BLOCK).alias("way"), F.col("blocked").alias("marked"))))
    start = seeds.select("host", F.col("pages").cast("double").alias("whole"), way.alias("w")).select("w.way", "host", F.col("w.marked").cast("double").alias("marked"), "whole")
    start.write.parquet(f"{folder}/ranks-0")
    start = ranks = spark.read.parquet(f"{folder}/ranks-0")
    if not edges.isEmpty():
        for number in range(1, rounds + 1):
            passed = ranks.join(edges, ["way", "host"]).select("way", F.col("next").alias("host"), *((F.col(c) * F.col("share")).alias(c) for c in ("marked", "whole")))
            start.unionAll(passed).groupBy("way", "host").agg(F.sum("marked").alias("marked"), F.sum("whole").alias("whole")).write.parquet(f"{folder}/ranks-{number}")
            ranks = spark.read.parquet(f"{folder}/ranks-{number}")
    share = F.when(F.col("whole") > 0, F.col("marked") / F.col("whole")).otherwise(0.0)
    return ranks.groupBy("host").agg(*(F.max(F.when(F.col("way") == w, share)).alias(name) for w, name in ((ALLOW, "trust"), (BLOCK, "distrust"))))


def judge_urls(pages: DataFrame, rules: DataFrame, carry: list[str], url: str = "url", html: str = "html", blocked_words: tuple[str, ...] = BLOCKED_WORDS) -> DataFrame:
    """One row per page: the struct ``row`` of the ``carry`` columns, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits
    its host and all subdomains where the URL's path starts with the rule's; the
    longest wins. Pages without a rule get their host's verdict: blocked if over
    a fifth of the host's rank is distrust, and more than is trust.

    A null URL, or one without ``://``, has an empty host and is allowed, as
    nothing speaks against it. Repeated rows are judged one by one and count
    each for their host; an empty table gives an empty result.
    """
    spark = pages.sparkSession
    folder = scratch_root(spark, "urls")
    host, path = host_and_path(F.col("url"))
    named = pages.select(F.struct(*carry).alias("row"), F.col(url).alias("url"), F.col(html).alias("html")).withColumns({"host": host, "path": path})
    host_links(named).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    per_path = named.groupBy("host", "path").agg(F.count("*").alias("n"))
    per_path.write.parquet(f"{folder}/paths")
    per_path = spark.read.parquet(f"{folder}/paths")
    _rules_by_host(per_path.where("host <> ''").select("host").distinct(), rules).write.parquet(f"{folder}/rules")
    by_host = spark.read.parquet(f"{folder}/rules")

    bad_name = F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, blocked_words))) if blocked_words else F.lit(False)
    rule = F.col("fitting")
    sign = F.when(rule["verdict"] == ALLOW, ALLOW).when(bad_name | (F.length(rule["path"]) <= 1), BLOCK)
    marked = per_path.join(by_host, "host").withColumn("fitting", _fitting_rule(F.col("path"))).select("host", "n", sign.alias("verdict"))
    seeds = marked.groupBy("host").agg(
        F.sum("n").alias("pages"), *(F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0)).alias(name) for v, name in ((ALLOW, "trusted"), (BLOCK, "blocked")))
    )
    scores = propagate(seeds, links, folder)
    by_host.join(scores, "host", "left").write.parquet(f"{folder}/hosts")
    hosts = spark.read.parquet(f"{folder}/hosts")

    suspect = (F.col("distrust") > MOST_DISTRUST) & (F.col("distrust") > F.col("trust"))
    return (
        named.drop("html", "url").join(hosts, "host", "left").withColumn("fitting", _fitting_rule(F.col("path")))
        .select("row", "host", "path", F.col("fitting.name").alias("rule"), F.coalesce("fitting.verdict", F.when(suspect, BLOCK).otherwise(ALLOW)).alias("verdict"), "trust", "distrust")
    )
