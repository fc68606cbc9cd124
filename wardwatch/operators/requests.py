"""Batch answers to logged dashboard and API requests.

Each request selects stored hotspot rows by its endpoint and filters. Pairing
every request with every hotspot would grow with the product of both tables, so
answers are assembled from sums instead:

* requests with the same parameters are answered once;
* hotspots are pre-aggregated per (incident type, district key, time), where the
  district key may be "any" (NULL), so one row serves every request that shares it;
* a district filter is a substring match, resolved once between the distinct
  filter texts and the distinct district names;
* an inclusive time range is the difference of two prefix sums, computed once for
  each distinct bound. A prefix sum at time x is the running total of whole hours
  before x (a window over hours, partitioned by key, so bounded by the calendar)
  plus the running total within x's hour (a window partitioned by key and hour,
  so at most one row per millisecond of that hour however hot the key).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.epoch import EPOCH_TEXT, timestamp_literal
from wardwatch.functions.text import normalized_type
from wardwatch.operators.substring import substring_pairs
from wardwatch.sources.tables import read_table, run_concurrently, write_table

OK, INVALID = "ok", "invalid"
ALL, TYPE, RANGE = "all", "type", "range"

# Date bounds accepted in requests: a date, or a date and time with a space or
# T, optional milliseconds and an optional Z.
BOUND_TEXT = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})(?:\.(\d{1,3}))?Z?)?\z"

_KEY = ["scope", "incident_type", "dkey"]
_SUMS = ["incidents", "total_severity"]


def parse_bound(text: Column) -> Column:
    """A request's date bound as a UTC timestamp; NULL when unreadable."""
    day = F.regexp_extract(text, BOUND_TEXT, 1)
    clock = F.regexp_extract(text, BOUND_TEXT, 2)
    millis = F.regexp_extract(text, BOUND_TEXT, 3)
    normal = F.concat(
        day,
        F.lit(" "),
        F.when(clock == F.lit(""), F.lit("00:00:00")).otherwise(clock),
        F.lit("."),
        F.rpad(millis, 3, "0"),
    )
    return F.when(text.rlike(BOUND_TEXT), F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ss.SSS")))


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def _hotspot_sums(hotspots: DataFrame) -> DataFrame:
    """Rows and summed severity per (scope, incident type, district key, time); a NULL district key means "any"."""
    t = F.col("event_time")
    compared = F.coalesce(t, timestamp_literal(EPOCH_TEXT))
    in_all = compared.between(timestamp_literal("1900-01-01 00:00:00"), timestamp_literal("2099-12-31 00:00:00"))
    severity = F.col("severity_weight") if "severity_weight" in hotspots.columns else F.lit(0)
    sums = F.count(F.lit(1)).alias("incidents"), F.coalesce(F.sum(severity), F.lit(0)).cast("bigint").alias("total_severity")
    any_district = F.lit(None).cast("string")
    districts = F.when(F.col("dname").isNull(), F.array(any_district)).otherwise(F.array("dname", any_district))
    selection = (
        hotspots.where(in_all)
        .groupBy("incident_type", F.col("district_name").alias("dname"), t.alias("t"))
        .agg(*sums)
        .withColumn("dkey", F.explode(districts))
        .groupBy(F.lit(ALL).alias("scope"), "incident_type", "dkey", "t")
        .agg(*(F.sum(c).alias(c) for c in _SUMS))
    )
    ranged = hotspots.groupBy(F.lit(RANGE).alias("scope"), "incident_type", any_district.alias("dkey"), compared.alias("t")).agg(*sums)
    return selection.unionByName(ranged)


def _valid_requests(requests: DataFrame) -> DataFrame:
    """Valid requests with what they select; equal selections have the same ``selection``."""
    endpoint = F.col("endpoint")
    typed = requests.select(
        "request_id",
        endpoint.alias("endpoint"),
        F.when(endpoint == F.lit(TYPE), normalized_type(F.col("type_param"))).alias("tkey"),
        F.when(endpoint.isin(ALL, TYPE) & (F.col("district_param") != F.lit("")), F.col("district_param")).alias("dparam"),
        parse_bound(F.col("start_param")).alias("start"),
        parse_bound(F.col("end_param")).alias("end"),
    )
    valid = typed.where(_status(endpoint, F.col("tkey"), F.col("start"), F.col("end")) == F.lit(OK)).select(
        "request_id",
        F.when(endpoint == F.lit(RANGE), F.lit(RANGE)).otherwise(F.lit(ALL)).alias("scope"),
        "tkey",
        "dparam",
        (F.col("start").isNotNull() & F.col("end").isNotNull()).alias("timed"),
        "start",
        "end",
    )
    return valid.withColumn("selection", F.to_json(F.struct(*valid.columns[1:])))


def _selection_keys(valid: DataFrame, hotspots: DataFrame) -> DataFrame:
    """Each distinct selection with the district keys that it sums over."""
    distinct = valid.drop("request_id").distinct()
    # District filter texts matched to district names, distinct against distinct.
    params = distinct.select("dparam").where(F.col("dparam").isNotNull()).distinct()
    names = hotspots.select(F.col("district_name").alias("dkey"))
    filtered = distinct.join(substring_pairs(names, "dkey", params, "dparam"), "dparam")
    unfiltered = distinct.where(F.col("dparam").isNull()).withColumn("dkey", F.lit(None).cast("string"))
    return filtered.unionByName(unfiltered).drop("dparam")


def _prefix_sums(sums: DataFrame, bounds: DataFrame) -> DataFrame:
    """The distinct ``bounds`` (a key, time ``x`` and ``tie``) with the sums of the key's rows before x.

    ``tie`` 2 also takes rows at x (at or before x); 0 leaves them out (strictly before x).
    """
    dated = sums.where(F.col("t").isNotNull()).withColumn("bucket", F.date_trunc("hour", "t"))
    bounds = bounds.withColumn("bucket", F.date_trunc("hour", "x"))
    nothing = [F.lit(0).cast("bigint").alias(c) for c in _SUMS]

    def running(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return rows.withColumns({f"{name}_{c}": F.sum(c).over(window) for c in _SUMS}).where(F.col("tie") != F.lit(1)).drop(*_SUMS)

    # Whole hours before the bound's hour, per key: at most one row per calendar hour.
    hours = dated.groupBy(*_KEY, "bucket").agg(*(F.sum(c).alias(c) for c in _SUMS)).withColumn("tie", F.lit(1))
    bound_hours = bounds.select(*_KEY, "bucket").distinct().select(*_KEY, "bucket", *nothing, F.lit(0).alias("tie"))
    before = running(hours.unionByName(bound_hours), _KEY, ["bucket", "tie"], "before").drop("tie")

    # Rows earlier in the bound's own hour, per key and hour.
    in_hour = dated.withColumn("tie", F.lit(1)).unionByName(bounds.select(*_KEY, "bucket", F.col("x").alias("t"), *nothing, "tie"))
    within = running(in_hour, [*_KEY, "bucket"], ["t", "tie"], "within")
    joined = _null_safe(within, before, [*_KEY, "bucket"])
    return joined.select(*_KEY, F.col("t").alias("x"), "tie", *((F.col(f"before_{c}") + F.col(f"within_{c}")).alias(c) for c in _SUMS))


def _selected_by_type(valid: DataFrame, hotspots: DataFrame, scratch: str | None) -> DataFrame:
    """Incidents and summed severity of each distinct selection per exact incident type.

    The pre-aggregated hotspots and the selections feed several branches; with a
    ``scratch`` folder they are stored once and read back.
    """
    sums, keys = _hotspot_sums(hotspots), _selection_keys(valid, hotspots)
    if scratch is not None:
        spark = valid.sparkSession
        run_concurrently(lambda: write_table(sums, f"{scratch}/hotspot_sums"), lambda: write_table(keys, f"{scratch}/selection_keys"))
        sums, keys = read_table(spark, f"{scratch}/hotspot_sums"), read_table(spark, f"{scratch}/selection_keys")
    undated = F.col("t").isNull()
    totals = sums.groupBy(*_KEY).agg(
        *(F.sum(c).alias(c) for c in _SUMS), *(F.coalesce(F.sum(F.when(undated, F.col(c))), F.lit(0)).alias(f"undated_{c}") for c in _SUMS)
    )
    # NULL stands for any type in a selection, and for itself in a hotspot.
    wanted = _null_safe(keys, totals, ["scope", "dkey"]).where(F.col("tkey").isNull() | (F.col("tkey") == normalized_type(F.col("incident_type"))))

    # Without a time range a selection takes all rows of its keys.
    untimed = wanted.where(~F.col("timed")).select("selection", "incident_type", *_SUMS)
    # With one, the undated rows plus those up to its end, less those before its start.
    timed = wanted.where("timed").drop(*_SUMS)
    parts = [untimed, timed.select("selection", "incident_type", *(F.col(f"undated_{c}").alias(c) for c in _SUMS))]
    ranged = timed.where(F.col("start") <= F.col("end"))
    sides = [ranged.select("selection", *_KEY, F.col(c).alias("x"), F.lit(tie).alias("tie"), F.lit(sign).alias("sign")) for c, tie, sign in (("end", 2, 1), ("start", 0, -1))]
    bounded = sides[0].unionAll(sides[1])
    prefixes = _prefix_sums(sums, bounded.select(*_KEY, "x", "tie").distinct())
    parts.append(_null_safe(bounded, prefixes, [*_KEY, "x", "tie"]).select("selection", "incident_type", *((F.col("sign") * F.col(c)).alias(c) for c in _SUMS)))
    selected = reduce(DataFrame.unionAll, parts).groupBy("selection", "incident_type").agg(*(F.sum(c).cast("bigint").alias(c) for c in _SUMS))
    return selected.where(F.col("incidents") > F.lit(0))


def incidents_per_request(requests: DataFrame, hotspots: DataFrame, scratch: str | None = None) -> DataFrame:
    """One row per valid request and exact incident type among the hotspots it selects.

    ``incidents`` counts them, ``total_severity`` sums their weights. Invalid
    requests and those that select nothing have no row.
    """
    valid = _valid_requests(requests)
    return valid.select("request_id", "selection").join(_selected_by_type(valid, hotspots, scratch), "selection").drop("selection")


def answer_view_requests(requests: DataFrame, hotspots: DataFrame, scratch: str | None = None) -> DataFrame:
    """One row per request: status and the number of hotspot rows it selects.

    ``hotspots`` are stored rows with decoded ``event_time``. A 'type' request
    without a type or a 'range' request without two readable bounds is invalid
    (matched NULL). 'all' and 'type' apply the dashboard filters: district
    substring, then both bounds when readable, undated rows kept.
    """
    valid = _valid_requests(requests)
    matched = _selected_by_type(valid, hotspots, scratch).groupBy("selection").agg(F.sum("incidents").alias("matched"))
    matched = valid.select("request_id", "selection").join(matched, "selection")
    return _statuses(requests).join(matched, "request_id", "left").select(
        "request_id",
        "status",
        F.when(F.col("status") == F.lit(OK), F.coalesce(F.col("matched"), F.lit(0))).cast("bigint").alias("matched"),
    )


def _status(endpoint: Column, tkey: Column, start: Column, end: Column) -> Column:
    return (
        F.when((endpoint == F.lit(TYPE)) & (tkey.isNull() | (tkey == F.lit(""))), F.lit(INVALID))
        .when((endpoint == F.lit(RANGE)) & (start.isNull() | end.isNull()), F.lit(INVALID))
        .when(endpoint.isin(ALL, TYPE, RANGE), F.lit(OK))
        .otherwise(F.lit(INVALID))
    )


def _statuses(requests: DataFrame) -> DataFrame:
    status = _status(
        F.col("endpoint"),
        normalized_type(F.col("type_param")),
        parse_bound(F.col("start_param")),
        parse_bound(F.col("end_param")),
    )
    return requests.select("request_id", status.alias("status"))
