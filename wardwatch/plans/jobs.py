"""Runnable jobs over a folder of input tables.

Each function takes a Spark session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.
Jobs that store layers write them under a fresh folder inside the cluster's
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.epoch import decode_epoch, iso_text, raw_epoch_between, time_of_day
from wardwatch.functions.epoch import normalize_epoch as decode_times
from wardwatch.functions.keys import surrogate_keys as add_keys
from wardwatch.functions.parsing import cast_confidence as add_score
from wardwatch.functions.parsing import conform_coordinates as to_decimals
from wardwatch.functions.parsing import parse_event_timestamp as add_event_time
from wardwatch.functions.text import cleanse_text as cleanse
from wardwatch.operators import audit, classifier, display, events, geo, gold, history, inspect, kpi, places, requests, serving, silver, sketches
from wardwatch.operators.lookups import bounded_broadcast
from wardwatch.operators.dedup import dedup_incidents as dedup, prepare_reports
from wardwatch.operators.merge import upsert as upsert_rows
from wardwatch.plans import layers
from wardwatch.session import configure_session, scratch_root
from wardwatch.sources import tables

# Cut-over instant between the earlier and the later landed batch.
LATER_BATCH_FROM = "2026-04-01 00:00:00"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Input table ``name`` from ``folder``."""
    configure_session(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _reports(spark, folder):
    return load(spark, folder, "incident_reports")


def _weights(spark, folder):
    return load(spark, folder, "category_weights")


def _silver(spark, folder):
    """Silver of all reports, derived from deduplicated rows stored once."""
    return layers.staged_silver(
        spark, _reports(spark, folder), _weights(spark, folder), scratch_root(spark, "silver")
    )


def _gold(spark, folder):
    """Gold of all reports; the dimensions are stored first, so Spark knows how small they are when it joins them."""
    silver = layers.with_stored_dimensions(spark, _silver(spark, folder), scratch_root(spark, "dimensions"))
    return gold.gold_tables(silver)


def _hotspots(spark, folder):
    return _gold(spark, folder)["gold_flat_hotspots"]


def _stored_hotspots(spark, folder):
    """Flat hotspots stored once, for jobs that read them in several branches."""
    path = f"{scratch_root(spark, 'hotspots')}/gold_flat_hotspots"
    tables.write_table(_hotspots(spark, folder), path)
    return tables.read_table(spark, path)


def _exports(spark, folder):
    """Stored hotspot rows with their epoch times decoded."""
    return decode_times(load(spark, folder, "hotspot_exports"))


def _landed_before(spark, folder, before: bool):
    landed = F.col("landed_at") < F.lit(LATER_BATCH_FROM).cast("timestamp_ntz")
    return _reports(spark, folder).where(landed if before else ~landed)


def _built(spark, folder, purpose: str):
    """Silver and gold stored under a fresh folder; returns (silver_root, gold_root, audit)."""
    root = scratch_root(spark, purpose)
    audit_row = layers.build_silver(spark, _reports(spark, folder), _weights(spark, folder), f"{root}/silver")
    layers.build_gold(spark, f"{root}/silver", f"{root}/gold")
    return f"{root}/silver", f"{root}/gold", audit_row


# --- report-level transformations ---------------------------------------------


def parse_event_timestamp(spark, folder):
    return add_event_time(_reports(spark, folder)).select("id", "timestamp", "event_timestamp")


def cleanse_text(spark, folder):
    return cleanse(_reports(spark, folder)).select("id", "title", "summary", "source", "label", "city", "district")


def cast_confidence(spark, folder):
    return add_score(_reports(spark, folder)).select("id", "confidence", "confidence_score")


def conform_coordinates(spark, folder):
    return to_decimals(_reports(spark, folder)).select("id", "latitude", "longitude")


def surrogate_keys(spark, folder):
    keyed = add_keys(add_event_time(cleanse(_reports(spark, folder))))
    return keyed.select("id", "source_id", "category_id", "city_unit_id", "district_unit_id", "time_key")


def quality_audit(spark, folder):
    return audit.quality_audit(_reports(spark, folder))


def quality_audit_by_feed(spark, folder):
    return audit.quality_audit_by_feed(_reports(spark, folder))


def late_arrivals_by_feed(spark, folder):
    return audit.late_arrivals_by_feed(_reports(spark, folder))


def approx_distinct_incidents(spark, folder):
    return sketches.approx_distinct_incidents(_reports(spark, folder))


def confidence_quantiles(spark, folder):
    return sketches.confidence_quantiles(_reports(spark, folder))


def dedup_incidents(spark, folder):
    return dedup(prepare_reports(_reports(spark, folder)))


# --- silver ---------------------------------------------------------------------


def dim_sources(spark, folder):
    return _silver(spark, folder)["dim_sources"]


def dim_incident_categories(spark, folder):
    return _silver(spark, folder)["dim_incident_categories"]


def dim_administrative_units(spark, folder):
    return _silver(spark, folder)["dim_administrative_units"]


def fact_extracted_incidents(spark, folder):
    return _silver(spark, folder)["fact_extracted_incidents"]


def incident_details(spark, folder):
    return inspect.incident_details(_silver(spark, folder))


def latest_incidents(spark, folder, n: int = inspect.LATEST_N):
    return inspect.latest_incidents(_silver(spark, folder), n)


def upsert(spark, folder):
    """Facts of the later landed batch merged into facts of the earlier one."""
    # Both batches are deduplicated once and stored; the key check and the merge read the stored rows.
    root = scratch_root(spark, "upsert")
    target, updates = tables.run_concurrently(
        *(lambda before=before: layers.store_survivors(spark, _landed_before(spark, folder, before), f"{root}/before={before}") for before in (True, False))
    )
    facts = silver.fact_extracted_incidents
    return upsert_rows(facts(target), facts(updates), silver.SILVER_KEYS["fact_extracted_incidents"])


# --- gold -------------------------------------------------------------------------


def dim_location(spark, folder):
    return _gold(spark, folder)["dim_location"]


def dim_time(spark, folder):
    return _gold(spark, folder)["dim_time"]


def dim_incident(spark, folder):
    return _gold(spark, folder)["dim_incident"]


def fact_security_events(spark, folder):
    return _gold(spark, folder)["fact_security_events"]


def flat_hotspots(spark, folder):
    return _hotspots(spark, folder)


def hourly_security_index(spark, folder):
    return _gold(spark, folder)["gold_hourly_security_index"]


def status_label(spark, folder):
    return hourly_security_index(spark, folder).select(
        "calculation_hour", "district_name", "security_score", "status_label"
    )


def star_events(spark, folder):
    return inspect.star_events(_gold(spark, folder))


def star_rollup(spark, folder):
    """The gold star rolled up from districts and days to all cities and years."""
    return inspect.star_rollup(_gold(spark, folder))


def top_scored_events(spark, folder, n: int = inspect.TOP_SCORED_N):
    return inspect.top_scored_events(inspect.star_events(_gold(spark, folder)), n)


# --- serving over gold hotspots ---------------------------------------------------


def hotspots_in_range(spark, folder, start="2026-03-01 00:00:00", end="2026-03-31 23:59:59"):
    return serving.hotspots_in_range(_hotspots(spark, folder), start, end)


def hotspots_all(spark, folder):
    return serving.hotspots_all(_hotspots(spark, folder))


def hotspots_by_type(spark, folder, incident_type=" fire "):
    return serving.hotspots_by_type(_hotspots(spark, folder), incident_type)


def filter_by_district(spark, folder, name="Quận 1"):
    return serving.filter_by_district(_hotspots(spark, folder), name)


def filter_by_district_exact(spark, folder, name="Quận 1"):
    return serving.filter_by_district(_hotspots(spark, folder), name, exact=True)


def filter_incidents(
    spark, folder, incident_type="Crime", district="Quận 1", start="2026-02-01 00:00:00", end="2026-02-28 00:00:00"
):
    return serving.filter_incidents(_hotspots(spark, folder), incident_type, district, start, end)


def incident_total(spark, folder):
    return kpi.incident_total(filter_incidents(spark, folder))


def incidents_by_type(spark, folder, district="Quận 1"):
    return kpi.incidents_by_type(serving.filter_incidents(_hotspots(spark, folder), district=district))


def average_security_score(spark, folder):
    return kpi.average_security_score(hourly_security_index(spark, folder))


def dashboard_status(spark, folder):
    return kpi.with_dashboard_status(average_security_score(spark, folder))


def label_incident_types(spark, folder):
    labelled = display.label_incident_types(_hotspots(spark, folder), load(spark, folder, "type_labels"))
    return labelled.select("incident_id", "incident_type", "type_label")


def severity_tag(spark, folder):
    tagged = display.severity_tag(_hotspots(spark, folder), load(spark, folder, "severity_labels"))
    return tagged.select("incident_id", "severity_weight", "severity_tag")


def geocode_fallback(spark, folder):
    return geo.geocode_fallback(_stored_hotspots(spark, folder), load(spark, folder, "district_centroids"))


def geocode_longest_match(spark, folder):
    return geo.geocode_fallback(
        _stored_hotspots(spark, folder), load(spark, folder, "district_centroids"), geo.LONGEST_MATCH
    )


def jitter_positions(spark, folder):
    return geo.jitter_positions(geocode_fallback(spark, folder)).select("incident_id", "placement", "lat", "lon")


def heatmap_grid(spark, folder):
    return geo.heatmap_grid(_stored_hotspots(spark, folder), load(spark, folder, "district_centroids"))


# --- API over stored hotspot exports ------------------------------------------------


def normalize_epoch(spark, folder):
    raw = load(spark, folder, "hotspot_exports")
    return raw.select(
        "file_name", "incident_id", F.col("event_time").alias("raw_time"),
        decode_epoch(F.col("event_time")).alias("event_time"),
    )


def event_time_iso(spark, folder):
    return _exports(spark, folder).select("file_name", "incident_id", iso_text(F.col("event_time")).alias("event_time_iso"))


def event_time_of_day(spark, folder):
    return _exports(spark, folder).select("file_name", "incident_id", time_of_day(F.col("event_time")).alias("time_of_day"))


def api_hotspots_all(spark, folder):
    return serving.exports_all(load(spark, folder, "hotspot_exports"))


def api_hotspots_by_type(spark, folder, incident_type=" Fire "):
    return serving.match_type(serving.exports_all(load(spark, folder, "hotspot_exports")), incident_type)


def api_hotspots_range(spark, folder, start="2026-03-01", end="2026-03-31T23:59:59.999Z"):
    return serving.exports_in_range(load(spark, folder, "hotspot_exports"), start, end)


def dashboard_view(
    spark, folder, incident_type="Fire", district="Quận 1", start="2026-03-01 00:00:00", end="2026-03-31 00:00:00"
):
    """The dashboard's incident list for one selection of stored hotspots."""
    raw = load(spark, folder, "hotspot_exports")
    if start is not None and end is not None:
        # The date range, unknown times kept, applied to the raw numbers reaches the scan.
        raw = raw.where(
            raw_epoch_between(F.col("event_time"), serving.parse_bound(start), serving.parse_bound(end), True)
        )
    selection = serving.filter_incidents(decode_times(raw), incident_type, district, start, end)
    labelled = display.severity_tag(
        display.label_incident_types(selection, load(spark, folder, "type_labels")),
        load(spark, folder, "severity_labels"),
    )
    placed = geo.geocode(labelled, load(spark, folder, "district_centroids"))
    placed = placed.withColumn("base_lat", F.col("base_lat_dec").cast("double")).withColumn(
        "base_lon", F.col("base_lon_dec").cast("double")
    )
    return geo.jitter_positions(placed.drop("lat", "lon")).select(
        "incident_id",
        "event_time",
        time_of_day(F.col("event_time")).alias("time_of_day"),
        "incident_type",
        "type_label",
        "severity_tag",
        "lat",
        "lon",
    )


def dashboard_kpis(spark, folder):
    """Opening-view figures; the counts per type for the chart are stored alongside."""
    selection = serving.filter_incidents(_exports(spark, folder))
    tables.write_table(kpi.incidents_by_type(selection), f"{scratch_root(spark, 'dashboard')}/incidents_by_type")
    return kpi.dashboard_kpis(selection, hourly_security_index(spark, folder))


# --- stored layers ------------------------------------------------------------------


def build_silver(spark, folder):
    root = scratch_root(spark, "build_silver")
    return layers.build_silver(spark, _reports(spark, folder), _weights(spark, folder), f"{root}/silver")


def build_gold(spark, folder):
    _, gold_root, _ = _built(spark, folder, "build_gold")
    return tables.read_table(spark, f"{gold_root}/gold_hourly_security_index")


def api_security_hourly(spark, folder):
    _, gold_root, _ = _built(spark, folder, "api_security_hourly")
    return tables.read_table(spark, f"{gold_root}/gold_hourly_security_index").select(
        "calculation_hour", "district_name", "total_incidents", "security_score", "status_label"
    )


def read_table(spark, folder):
    _, gold_root, _ = _built(spark, folder, "read_table")
    return tables.read_table(spark, f"{gold_root}/gold_flat_hotspots")


def write_table(spark, folder):
    """Facts stored at a fresh path, then stored again at the same path."""
    silver_root = scratch_root(spark, "write_table")
    layers.build_silver(spark, _reports(spark, folder), _weights(spark, folder), silver_root)
    facts = tables.read_table(spark, f"{silver_root}/fact_extracted_incidents")
    target = f"{scratch_root(spark, 'write_table_copy')}/fact_extracted_incidents"
    tables.write_table(facts, target)
    tables.write_table(facts, target)
    return tables.read_table(spark, target)


def write_audit_log(spark, folder):
    """Audit written over an earlier audit at the same path, then read back."""
    path = f"{scratch_root(spark, 'write_audit_log')}/quality_audit_log"
    reports = _reports(spark, folder)
    tables.write_audit_log(audit.quality_audit(reports.where(F.lit(False))), path)
    tables.write_audit_log(audit.quality_audit(reports), path)
    return tables.read_audit_log(spark, path)


def preview_table(spark, folder, n: int = inspect.PREVIEW_N):
    _, gold_root, _ = _built(spark, folder, "preview_table")
    index = tables.read_table(spark, f"{gold_root}/gold_hourly_security_index")
    return inspect.preview_table(index, gold.GOLD_KEYS["gold_hourly_security_index"], n)


LAYER_SQL = """
SELECT c.category_name, count(*) AS incidents, avg(f.confidence_score) AS mean_confidence
FROM fact_extracted_incidents f
JOIN dim_incident_categories c ON f.category_id = c.category_id
GROUP BY c.category_name
"""


def query_layer(spark, folder, sql: str = LAYER_SQL):
    """Ad hoc SQL over the stored silver tables, registered by name."""
    silver_root = scratch_root(spark, "query_layer")
    layers.build_silver(spark, _reports(spark, folder), _weights(spark, folder), silver_root)
    return tables.query_layer(spark, {n: f"{silver_root}/{n}" for n in layers.SILVER_TABLES}, sql)


def inspect_silver(spark, folder):
    """Row counts of the stored silver tables; shows the newest incidents."""
    silver_root = scratch_root(spark, "inspect_silver")
    layers.build_silver(spark, _reports(spark, folder), _weights(spark, folder), silver_root)
    stored = layers.read_layer(spark, silver_root, layers.SILVER_TABLES)
    inspect.latest_incidents(stored).show(truncate=False)
    return inspect.table_row_counts(stored)


VERIFIED_GOLD = ["dim_location", "dim_incident", "fact_security_events", "gold_flat_hotspots", "gold_hourly_security_index"]


def verify_gold(spark, folder):
    """Row counts of the stored gold tables; shows top events, previews and integrity."""
    silver_root, gold_root, _ = _built(spark, folder, "verify_gold")
    stored = layers.read_layer(spark, gold_root, layers.GOLD_TABLES)
    inspect.top_scored_events(inspect.star_events(stored)).show(truncate=False)
    for name in layers.GOLD_TABLES:
        inspect.preview_table(stored[name], gold.GOLD_KEYS[name]).show(truncate=False)
    both = {**layers.read_layer(spark, silver_root, layers.SILVER_TABLES), **stored}
    inspect.referential_integrity(both).show(truncate=False)
    return inspect.table_row_counts({name: stored[name] for name in VERIFIED_GOLD})


def table_row_counts(spark, folder):
    silver_root, gold_root, _ = _built(spark, folder, "table_row_counts")
    silver_counts = inspect.table_row_counts(layers.read_layer(spark, silver_root, layers.SILVER_TABLES), "silver")
    gold_counts = inspect.table_row_counts(layers.read_layer(spark, gold_root, VERIFIED_GOLD), "gold")
    return silver_counts.unionByName(gold_counts)


def referential_integrity(spark, folder):
    silver_root, gold_root, _ = _built(spark, folder, "referential_integrity")
    stored = {
        **layers.read_layer(spark, silver_root, layers.SILVER_TABLES),
        **layers.read_layer(spark, gold_root, layers.GOLD_TABLES),
    }
    return inspect.referential_integrity(stored)


def silver_merge_batch(spark, folder):
    """Silver of the earlier landed batch, merged with the later batch."""
    root = scratch_root(spark, "silver_merge_batch")
    weights = _weights(spark, folder)
    layers.build_silver(spark, _landed_before(spark, folder, True), weights, f"{root}/previous")
    return layers.merge_silver_batch(
        spark, _landed_before(spark, folder, False), weights, f"{root}/previous", f"{root}/merged"
    )


def publish_gold(spark, folder):
    """What changes in the hourly index when gold is published again after the later batch."""
    root = scratch_root(spark, "publish_gold")
    weights = _weights(spark, folder)
    layers.build_silver(spark, _landed_before(spark, folder, True), weights, f"{root}/previous")
    first = layers.publish_gold(spark, f"{root}/previous", f"{root}/gold")
    layers.merge_silver_batch(spark, _landed_before(spark, folder, False), weights, f"{root}/previous", f"{root}/merged")
    second = layers.publish_gold(spark, f"{root}/merged", f"{root}/gold")
    return gold.index_changes(*(tables.read_table(spark, f"{version}/gold_hourly_security_index") for version in (first, second)))


def refresh_layers(spark, folder):
    root = scratch_root(spark, "refresh_layers")
    return layers.refresh_layers(spark, _reports(spark, folder), _weights(spark, folder), root)


def incremental_refresh(spark, folder):
    """What each landing month changed in silver and in the published hourly index."""
    root = scratch_root(spark, "incremental_refresh")
    return layers.incremental_refresh(spark, _reports(spark, folder), _weights(spark, folder), root)


# --- map, requests and classification --------------------------------------------


def map_layer(spark, folder):
    return geo.map_layer(_stored_hotspots(spark, folder), load(spark, folder, "district_centroids"))


def answer_view_requests(spark, folder):
    return requests.answer_view_requests(
        load(spark, folder, "view_requests"), _exports(spark, folder), scratch_root(spark, "requests")
    )


# Reports landed before this instant train the classifier; later ones test it.
CLASSIFIER_TEST_FROM = "2026-05-01 00:00:00"


def incident_type_classifier(spark, folder):
    """Category predicted from title and summary for reports landed after the cut-over."""
    categories = bounded_broadcast(_weights(spark, folder).select("label"))
    rows = cleanse(_reports(spark, folder)).join(categories, "label", "left_semi")
    later = F.col("landed_at") >= F.lit(CLASSIFIER_TEST_FROM).cast("timestamp_ntz")
    return classifier.classify_incident_types(rows.where(~later), rows.where(later))


def district_daily_trend(spark, folder):
    """Daily incidents per district with a trailing 7-day mean, for the trend chart."""
    return kpi.district_daily_trend(_hotspots(spark, folder))


def placement_coverage(spark, folder):
    """How each district's hotspots are placed on the map: own, centroid or default."""
    return geo.placement_coverage(_stored_hotspots(spark, folder), load(spark, folder, "district_centroids"))


def feed_overlap(spark, folder):
    """Duplicate coverage: reports that several feeds published."""
    return audit.feed_overlap(_reports(spark, folder))


def serve_stored_gold(spark, folder):
    """Each logged request's incidents per type, read from gold that an earlier build stored."""
    _, gold_root, _ = _built(spark, folder, "serve_stored_gold")
    return serve_requests(spark, load(spark, folder, "view_requests"), gold_root)


def serve_requests(spark, view_requests, gold_root: str):
    """Answer requests from the stored hotspots of a gold version; a missing table is an error."""
    hotspots = tables.read_table(spark, f"{gold_root}/gold_flat_hotspots")
    return requests.incidents_per_request(view_requests, hotspots, scratch_root(spark, "served"))


def event_coverage(spark, folder):
    """How many reports and feeds stand behind each real event."""
    return events.event_coverage(_reports(spark, folder), scratch_root(spark, "events"))


def incident_history(spark, folder):
    """Every version of each incident with the time for which it was valid."""
    return history.incident_history(_reports(spark, folder))


def resolve_districts(spark, folder):
    """Every spelling of a district in the reports with the name it stands for."""
    return places.resolve_districts(_reports(spark, folder), load(spark, folder, "district_centroids"))


def recover_districts(spark, folder):
    """The districts that reports without a known one name in their texts."""
    return places.recover_districts(_reports(spark, folder), load(spark, folder, "district_centroids"))


def weekly_district_report(spark, folder):
    """Each district's incidents, severity and place in the ranking, week by week."""
    return places.weekly_district_report(_stored_hotspots(spark, folder), load(spark, folder, "district_centroids"))
