"""Expected results stated as DuckDB SQL, one statement per job.

The statements run over views named after the input tables
(``incident_reports``, ``category_weights``, ``hotspot_exports`` ...). They are
an independent second statement of the same rules, used by the test suite to
check the Spark jobs; the jobs never run them.
"""

from __future__ import annotations

# Shared building blocks --------------------------------------------------------

_EVENT_TS = r"""CASE WHEN regexp_extract({c}, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') <> ''
       AND regexp_extract({c}, '\d{{1,2}}:\d{{2}}') <> ''
  THEN try_strptime(regexp_extract({c}, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') || ' '
       || regexp_extract({c}, '\d{{1,2}}:\d{{2}}'), '%d/%m/%Y %H:%M') END"""

_STRIP_CTRL = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

_SCORE = (
    r"CASE WHEN regexp_matches(" + _STRIP_CTRL + r", '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    r"THEN TRY_CAST(" + _STRIP_CTRL + " AS FLOAT) END"
)

_DECIMAL = (
    r"CASE WHEN regexp_matches(" + _STRIP_CTRL + r", '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') "
    r"THEN TRY_CAST(" + _STRIP_CTRL + " AS {t}) END"
)


def event_ts(c: str) -> str:
    return _EVENT_TS.format(c=c)


def score(c: str) -> str:
    return _SCORE.format(c=c)


def decimal(c: str, t: str) -> str:
    return _DECIMAL.format(c=c, t=t)


def missing(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') = '')"


PREPARED = f"""prepared AS (
  SELECT id,
    {event_ts('"timestamp"')} AS event_timestamp,
    trim(title, ' ') AS title, trim(summary, ' ') AS summary,
    coalesce(trim(source, ' '), 'unknown') AS source,
    coalesce(trim(label, ' '), 'Uncategorized') AS label,
    coalesce(trim(city, ' '), 'Unknown') AS city,
    coalesce(trim(district, ' '), 'Unknown') AS district,
    {score('confidence')} AS confidence_score,
    url,
    {decimal('latitude', 'DECIMAL(10,8)')} AS latitude,
    {decimal('longitude', 'DECIMAL(11,8)')} AS longitude,
    landed_at
  FROM incident_reports __WHERE__
)"""

SURVIVOR_ORDER = """event_timestamp DESC NULLS LAST, confidence_score DESC NULLS LAST,
  title ASC NULLS LAST, summary ASC NULLS LAST, source ASC NULLS LAST, label ASC NULLS LAST,
  city ASC NULLS LAST, district ASC NULLS LAST, url ASC NULLS LAST, latitude ASC NULLS LAST,
  longitude ASC NULLS LAST"""

SURVIVORS = f"""survivors AS (
  SELECT id, event_timestamp, title, summary, source, label, city, district, confidence_score, url, latitude, longitude
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY __FIRST__{SURVIVOR_ORDER}) AS rn FROM prepared)
  WHERE rn = 1
)"""

SILVER = """dim_sources AS (
  SELECT DISTINCT md5(source) AS source_id, source AS source_name, 'News' AS source_type FROM survivors
),
dim_incident_categories AS (
  SELECT md5(l.label) AS category_id, l.label AS category_name,
         CAST(coalesce(w.severity_weight, 1) AS INTEGER) AS severity_weight
  FROM (SELECT DISTINCT label FROM survivors) l LEFT JOIN category_weights w ON w.label = l.label
),
dim_administrative_units AS (
  SELECT md5(city) AS unit_id, city AS unit_name, 'City' AS unit_level, CAST(NULL AS VARCHAR) AS parent_unit_id FROM survivors
  UNION
  SELECT md5(concat_ws('-', city, district)), district, 'District', md5(city) FROM survivors
),
fact_extracted_incidents AS (
  SELECT id AS incident_id, md5(source) AS source_id, md5(label) AS category_id, md5(city) AS city_unit_id,
         md5(concat_ws('-', city, district)) AS district_unit_id, event_timestamp, title, summary,
         confidence_score, url, latitude, longitude
  FROM survivors
)"""

GOLD = """dim_location AS (
  SELECT d.unit_id AS location_key, d.unit_name AS district_name, c.unit_name AS city_name
  FROM (SELECT * FROM dim_administrative_units WHERE unit_level = 'District') d
  LEFT JOIN (SELECT * FROM dim_administrative_units WHERE unit_level = 'City') c ON d.parent_unit_id = c.unit_id
),
dim_time AS (
  SELECT event_timestamp, md5(strftime(event_timestamp, '%Y-%m-%d %H:%M:%S')) AS time_key,
    CAST(hour(event_timestamp) AS INTEGER) AS hour, CAST(day(event_timestamp) AS INTEGER) AS day,
    CAST(month(event_timestamp) AS INTEGER) AS month, CAST(year(event_timestamp) AS INTEGER) AS year,
    coalesce(dayofweek(event_timestamp) IN (0, 6), false) AS is_weekend
  FROM (SELECT DISTINCT event_timestamp FROM fact_extracted_incidents)
),
dim_incident AS (
  SELECT category_id AS incident_key, category_name, severity_weight FROM dim_incident_categories
),
fact_security_events AS (
  SELECT f.incident_id AS event_id, md5(strftime(f.event_timestamp, '%Y-%m-%d %H:%M:%S')) AS time_key,
    f.district_unit_id AS location_key, f.category_id AS incident_key, f.latitude AS lat, f.longitude AS lon,
    CAST(c.severity_weight * CAST(f.confidence_score AS DOUBLE) AS FLOAT) AS security_score_contribution
  FROM fact_extracted_incidents f JOIN dim_incident_categories c ON f.category_id = c.category_id
),
flat_hotspots AS (
  SELECT f.incident_id, f.event_timestamp AS event_time, l.district_name, c.category_name AS incident_type,
    c.severity_weight, f.latitude AS lat, f.longitude AS lon
  FROM fact_extracted_incidents f
  JOIN dim_incident_categories c ON f.category_id = c.category_id
  JOIN dim_location l ON l.location_key = f.district_unit_id
),
hourly_security_index AS (
  SELECT strftime(event_time, '%Y-%m-%d %H:00:00') AS calculation_hour, district_name,
    CAST(count(*) AS BIGINT) AS total_incidents, CAST(avg(severity_weight * 10) AS DOUBLE) AS security_score,
    CASE WHEN avg(severity_weight * 10) < 30 THEN 'Safe' WHEN avg(severity_weight * 10) < 70 THEN 'Warning'
         ELSE 'Dangerous' END AS status_label
  FROM flat_hotspots GROUP BY 1, 2
)"""


def chain(where: str = "", first: str = "", gold: bool = True) -> str:
    """WITH clause building prepared rows, survivors, silver and optionally gold."""
    parts = [PREPARED.replace("__WHERE__", where), SURVIVORS.replace("__FIRST__", first), SILVER]
    if gold:
        parts.append(GOLD)
    return "WITH " + ",\n".join(parts) + "\n"


ISO = "CASE WHEN {t} IS NULL OR {t} = TIMESTAMP '1970-01-01 00:00:00' THEN NULL ELSE strftime({t}, '%Y-%m-%dT%H:%M:%S.%g') || 'Z' END"
WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


def norm_type(c: str) -> str:
    return f"lower(regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g'))"


def in_range(t: str, start: str, end: str, epoch_in: bool) -> str:
    cond = f"({t} BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'"
    return cond + (f" OR {t} IS NULL)" if epoch_in else ")")


EXPORTS = """exports AS (
  SELECT file_name, incident_id,
    CASE WHEN event_time > 9999999999999 THEN epoch_ms(event_time // 1000)
         WHEN event_time <> 0 THEN epoch_ms(event_time) END AS event_time,
    district_name, incident_type, severity_weight, lat, lon
  FROM hotspot_exports
)"""

HOT_COLS = "incident_id, event_time, district_name, incident_type, severity_weight, lat, lon"
API_COLS = "file_name, " + HOT_COLS

# Report-level queries -------------------------------------------------------------

PARSE_EVENT_TIMESTAMP_SQL = f"""SELECT id, "timestamp", {event_ts('"timestamp"')} AS event_timestamp FROM incident_reports"""

CLEANSE_TEXT_SQL = """SELECT id, trim(title, ' ') AS title, trim(summary, ' ') AS summary,
  coalesce(trim(source, ' '), 'unknown') AS source, coalesce(trim(label, ' '), 'Uncategorized') AS label,
  coalesce(trim(city, ' '), 'Unknown') AS city, coalesce(trim(district, ' '), 'Unknown') AS district
FROM incident_reports"""

CAST_CONFIDENCE_SQL = f"SELECT id, confidence, {score('confidence')} AS confidence_score FROM incident_reports"

CONFORM_COORDINATES_SQL = f"""SELECT id, {decimal('latitude', 'DECIMAL(10,8)')} AS latitude,
  {decimal('longitude', 'DECIMAL(11,8)')} AS longitude FROM incident_reports"""

SURROGATE_KEYS_SQL = chain(gold=False) + """SELECT id, md5(source) AS source_id, md5(label) AS category_id,
  md5(city) AS city_unit_id, md5(concat_ws('-', city, district)) AS district_unit_id,
  md5(strftime(event_timestamp, '%Y-%m-%d %H:%M:%S')) AS time_key FROM prepared"""

QUALITY_AUDIT_SQL = f"""SELECT
  CAST(count(*) FILTER (WHERE {missing('"timestamp"')}) AS BIGINT) AS missing_timestamps,
  CAST(count(*) FILTER (WHERE {missing('city')}) AS BIGINT) AS missing_cities,
  CAST(count(*) FILTER (WHERE {missing('district')}) AS BIGINT) AS missing_districts,
  CAST(count(*) - count(DISTINCT id) - max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS duplicates_dropped,
  CAST(count(*) AS BIGINT) AS total_processed
FROM incident_reports"""

QUALITY_AUDIT_BY_FEED_SQL = f"""SELECT feed_folder,
  CAST(count(*) FILTER (WHERE {missing('"timestamp"')}) AS BIGINT) AS missing_timestamps,
  CAST(count(*) FILTER (WHERE NOT {missing('"timestamp"')} AND ({event_ts('"timestamp"')}) IS NULL) AS BIGINT) AS unparsed_timestamps,
  CAST(count(*) FILTER (WHERE {missing('city')}) AS BIGINT) AS missing_cities,
  CAST(count(*) FILTER (WHERE {missing('district')}) AS BIGINT) AS missing_districts,
  CAST(count(*) - count(DISTINCT id) - max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS duplicates_dropped,
  CAST(count(*) AS BIGINT) AS total_processed
FROM incident_reports GROUP BY feed_folder"""

LATE_ARRIVALS_BY_FEED_SQL = f"""WITH r AS (
  SELECT feed_folder, strftime(landed_at, '%Y-%m-%d') AS landing_date, landed_at, {event_ts('"timestamp"')} AS ev
  FROM incident_reports)
SELECT feed_folder, landing_date, CAST(count(*) AS BIGINT) AS reports, CAST(count(ev) AS BIGINT) AS dated,
  CAST(count(*) FILTER (WHERE ev IS NOT NULL AND epoch_us(landed_at) - epoch_us(ev) > 86400000000) AS BIGINT) AS late,
  CAST(max(floor((epoch_us(landed_at) - epoch_us(ev)) / 3600000000)) AS BIGINT) AS max_delay_hours
FROM r GROUP BY 1, 2"""

DEDUP_INCIDENTS_SQL = chain(gold=False) + "SELECT * FROM survivors"
DIM_SOURCES_SQL = chain(gold=False) + "SELECT * FROM dim_sources"
DIM_INCIDENT_CATEGORIES_SQL = chain(gold=False) + "SELECT * FROM dim_incident_categories"
DIM_ADMINISTRATIVE_UNITS_SQL = chain(gold=False) + "SELECT * FROM dim_administrative_units"
FACT_EXTRACTED_INCIDENTS_SQL = chain(gold=False) + "SELECT * FROM fact_extracted_incidents"

INCIDENT_DETAILS_BODY = """SELECT f.incident_id, f.event_timestamp, s.source_name, c.category_name,
  cu.unit_name AS city_name, du.unit_name AS district_name, f.title
FROM fact_extracted_incidents f
LEFT JOIN dim_sources s ON f.source_id = s.source_id
LEFT JOIN dim_incident_categories c ON f.category_id = c.category_id
LEFT JOIN dim_administrative_units cu ON f.city_unit_id = cu.unit_id
LEFT JOIN dim_administrative_units du ON f.district_unit_id = du.unit_id"""

INCIDENT_DETAILS_SQL = chain(gold=False) + INCIDENT_DETAILS_BODY

LATEST_INCIDENTS_SQL = chain(gold=False) + f"""SELECT CAST(row_number() OVER (ORDER BY event_timestamp DESC NULLS LAST,
  incident_id ASC NULLS LAST) AS INTEGER) AS rank, event_timestamp, source_name, category_name, city_name,
  district_name, title
FROM ({INCIDENT_DETAILS_BODY}) ORDER BY rank LIMIT 10"""

_LANDED_BEFORE = "WHERE landed_at < TIMESTAMP '2026-04-01 00:00:00'"
_LANDED_AFTER = "WHERE landed_at >= TIMESTAMP '2026-04-01 00:00:00'"

UPSERT_SQL = f"""WITH target AS (
  {chain(where=_LANDED_BEFORE, gold=False)} SELECT * FROM fact_extracted_incidents),
updates AS (
  {chain(where=_LANDED_AFTER, gold=False)} SELECT * FROM fact_extracted_incidents)
SELECT * FROM target t WHERE NOT EXISTS (SELECT 1 FROM updates u WHERE u.incident_id IS NOT DISTINCT FROM t.incident_id)
UNION ALL SELECT * FROM updates"""

SILVER_MERGE_BATCH_SQL = UPSERT_SQL

# Gold queries -----------------------------------------------------------------------

DIM_LOCATION_SQL = chain() + "SELECT * FROM dim_location"
DIM_TIME_SQL = chain() + "SELECT * FROM dim_time"
DIM_INCIDENT_SQL = chain() + "SELECT * FROM dim_incident"
FACT_SECURITY_EVENTS_SQL = chain() + "SELECT * FROM fact_security_events"
FLAT_HOTSPOTS_SQL = chain() + "SELECT * FROM flat_hotspots"
HOURLY_SECURITY_INDEX_SQL = chain() + "SELECT * FROM hourly_security_index"
BUILD_GOLD_SQL = HOURLY_SECURITY_INDEX_SQL
API_SECURITY_HOURLY_SQL = HOURLY_SECURITY_INDEX_SQL
READ_TABLE_SQL = FLAT_HOTSPOTS_SQL
WRITE_TABLE_SQL = FACT_EXTRACTED_INCIDENTS_SQL
STATUS_LABEL_SQL = chain() + "SELECT calculation_hour, district_name, security_score, status_label FROM hourly_security_index"

STAR_EVENTS_BODY = """SELECT f.event_id, t.hour, t.day, t.month, t.year, l.district_name, i.category_name,
  f.security_score_contribution
FROM fact_security_events f JOIN dim_time t ON f.time_key = t.time_key
JOIN dim_location l ON f.location_key = l.location_key JOIN dim_incident i ON f.incident_key = i.incident_key"""

STAR_EVENTS_SQL = chain() + STAR_EVENTS_BODY

STAR_ROLLUP_SQL = chain() + """SELECT
  CASE WHEN grouping(l.district_name) = 0 THEN 'district' WHEN grouping(l.city_name) = 0 THEN 'city' ELSE 'all' END AS place_level,
  CASE WHEN grouping(t.day) = 0 THEN 'day' WHEN grouping(t.month) = 0 THEN 'month' WHEN grouping(t.year) = 0 THEN 'year' ELSE 'all' END AS time_level,
  l.city_name, l.district_name, t.year, t.month, t.day, i.category_name,
  count(*) AS events, CAST(sum(f.security_score_contribution) AS DOUBLE) AS total_score
FROM fact_security_events f JOIN dim_time t ON f.time_key = t.time_key
JOIN dim_location l ON f.location_key = l.location_key JOIN dim_incident i ON f.incident_key = i.incident_key
GROUP BY GROUPING SETS ((), (l.city_name), (l.city_name, l.district_name)),
  GROUPING SETS ((), (t.year), (t.year, t.month), (t.year, t.month, t.day)), GROUPING SETS ((), (i.category_name))"""

TOP_SCORED_EVENTS_SQL = chain() + f"""SELECT CAST(row_number() OVER (ORDER BY security_score_contribution DESC NULLS LAST,
  event_id ASC NULLS LAST) AS INTEGER) AS rank, * FROM ({STAR_EVENTS_BODY}) ORDER BY rank LIMIT 20"""

PREVIEW_TABLE_SQL = chain() + """SELECT CAST(row_number() OVER (ORDER BY calculation_hour ASC NULLS FIRST,
  district_name ASC NULLS FIRST) AS INTEGER) AS rank, * FROM hourly_security_index ORDER BY rank LIMIT 20"""

BUILD_SILVER_SQL = QUALITY_AUDIT_SQL
WRITE_AUDIT_LOG_SQL = QUALITY_AUDIT_SQL

TABLE_ROW_COUNTS_SQL = chain() + """SELECT 'silver' AS layer, 'dim_sources' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_sources
UNION ALL SELECT 'silver', 'dim_incident_categories', count(*) FROM dim_incident_categories
UNION ALL SELECT 'silver', 'dim_administrative_units', count(*) FROM dim_administrative_units
UNION ALL SELECT 'silver', 'fact_extracted_incidents', count(*) FROM fact_extracted_incidents
UNION ALL SELECT 'gold', 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'gold', 'dim_incident', count(*) FROM dim_incident
UNION ALL SELECT 'gold', 'fact_security_events', count(*) FROM fact_security_events
UNION ALL SELECT 'gold', 'gold_flat_hotspots', count(*) FROM flat_hotspots
UNION ALL SELECT 'gold', 'gold_hourly_security_index', count(*) FROM hourly_security_index"""

INSPECT_SILVER_SQL = chain(gold=False) + """SELECT 'dim_sources' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_sources
UNION ALL SELECT 'dim_incident_categories', count(*) FROM dim_incident_categories
UNION ALL SELECT 'dim_administrative_units', count(*) FROM dim_administrative_units
UNION ALL SELECT 'fact_extracted_incidents', count(*) FROM fact_extracted_incidents"""

VERIFY_GOLD_SQL = chain() + """SELECT 'dim_location' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_location
UNION ALL SELECT 'dim_incident', count(*) FROM dim_incident
UNION ALL SELECT 'fact_security_events', count(*) FROM fact_security_events
UNION ALL SELECT 'gold_flat_hotspots', count(*) FROM flat_hotspots
UNION ALL SELECT 'gold_hourly_security_index', count(*) FROM hourly_security_index"""


def _integrity(fact: str, key: str, dim: str, dim_key: str) -> str:
    return f"""SELECT '{fact}' AS fact_table, '{key}' AS key_column, '{dim}' AS dimension,
  CAST(count(*) FILTER (WHERE {key} IS NULL) AS BIGINT) AS null_keys,
  CAST(count(*) FILTER (WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {dim_key} FROM {dim} WHERE {dim_key} IS NOT NULL)) AS BIGINT) AS orphan_keys
FROM {fact}"""


REFERENTIAL_INTEGRITY_SQL = chain() + "\nUNION ALL\n".join(
    _integrity(*fk)
    for fk in [
        ("fact_extracted_incidents", "source_id", "dim_sources", "source_id"),
        ("fact_extracted_incidents", "category_id", "dim_incident_categories", "category_id"),
        ("fact_extracted_incidents", "city_unit_id", "dim_administrative_units", "unit_id"),
        ("fact_extracted_incidents", "district_unit_id", "dim_administrative_units", "unit_id"),
        ("fact_security_events", "time_key", "dim_time", "time_key"),
        ("fact_security_events", "location_key", "dim_location", "location_key"),
        ("fact_security_events", "incident_key", "dim_incident", "incident_key"),
    ]
)

# Latest landing month wins, then the survivor order within it.
REFRESH_LAYERS_SQL = chain(first="strftime(landed_at, '%Y-%m') DESC, ") + "SELECT * FROM hourly_security_index"

# Serving over gold hotspots ----------------------------------------------------------

_ALL = in_range("event_time", "1900-01-01 00:00:00", "2099-12-31 00:00:00", True)
_ISO_COL = ISO.format(t="event_time") + " AS event_time_iso"

HOTSPOTS_IN_RANGE_SQL = chain() + f"""SELECT {HOT_COLS}, {_ISO_COL} FROM flat_hotspots
WHERE {in_range('event_time', '2026-03-01 00:00:00', '2026-03-31 23:59:59', False)}"""

HOTSPOTS_ALL_SQL = chain() + f"SELECT {HOT_COLS}, {_ISO_COL} FROM flat_hotspots WHERE {_ALL}"

HOTSPOTS_BY_TYPE_SQL = chain() + f"""SELECT {HOT_COLS}, {_ISO_COL} FROM flat_hotspots
WHERE {_ALL} AND {norm_type('incident_type')} = {norm_type("' fire '")}"""

FILTER_BY_DISTRICT_SQL = chain() + "SELECT * FROM flat_hotspots WHERE contains(district_name, 'Quận 1')"
FILTER_BY_DISTRICT_EXACT_SQL = chain() + "SELECT * FROM flat_hotspots WHERE district_name = 'Quận 1'"

_SELECTION = f"""SELECT {HOT_COLS}, {_ISO_COL} FROM flat_hotspots
WHERE {_ALL} AND {norm_type('incident_type')} = 'crime' AND contains(district_name, 'Quận 1')
  AND (event_time IS NULL OR event_time BETWEEN TIMESTAMP '2026-02-01 00:00:00' AND TIMESTAMP '2026-02-28 00:00:00')"""

FILTER_INCIDENTS_SQL = chain() + _SELECTION

INCIDENT_TOTAL_SQL = chain() + f"SELECT CAST(count(*) AS BIGINT) AS total, count(*) > 10 AS alert FROM ({_SELECTION})"

INCIDENTS_BY_TYPE_SQL = chain() + f"""SELECT incident_type, CAST(count(*) AS BIGINT) AS incidents FROM flat_hotspots
WHERE {_ALL} AND contains(district_name, 'Quận 1') GROUP BY incident_type"""

_AVERAGE = "CAST(coalesce(round(avg(coalesce(security_score, 0)), 1), 0.0) AS DOUBLE)"

AVERAGE_SECURITY_SCORE_SQL = chain() + f"SELECT {_AVERAGE} AS average_security_score FROM hourly_security_index"

_DASH = """CASE WHEN average_security_score >= 8.5 THEN 'Safe' WHEN average_security_score >= 7 THEN 'Warning'
  ELSE 'Dangerous' END"""

DASHBOARD_STATUS_SQL = chain() + f"""SELECT average_security_score, {_DASH} AS dashboard_status
FROM (SELECT {_AVERAGE} AS average_security_score FROM hourly_security_index)"""

LABEL_INCIDENT_TYPES_SQL = chain() + """SELECT h.incident_id, h.incident_type, coalesce(t.label, h.incident_type) AS type_label
FROM flat_hotspots h LEFT JOIN type_labels t ON t.type = h.incident_type"""

SEVERITY_TAG_SQL = chain() + """SELECT h.incident_id, h.severity_weight, s.label AS severity_tag
FROM flat_hotspots h LEFT JOIN severity_labels s ON s.weight =
  CASE WHEN h.severity_weight BETWEEN 2 AND 5 THEN h.severity_weight WHEN h.severity_weight > 5 THEN 2 END"""


def _geocode(rank: str) -> str:
    return f"""matched AS (
  SELECT n.district_name, arg_min(c.lat, {rank}) AS c_lat, arg_min(c.lon, {rank}) AS c_lon
  FROM (SELECT DISTINCT district_name FROM flat_hotspots WHERE district_name IS NOT NULL) n
  JOIN district_centroids c ON contains(n.district_name, c.name)
  GROUP BY n.district_name
),
placed AS (
  SELECT h.incident_id, h.district_name, h.severity_weight,
    CASE WHEN h.lat IS NOT NULL AND h.lon IS NOT NULL AND h.lat <> 0 AND h.lon <> 0 THEN 'own'
         WHEN m.c_lat IS NOT NULL THEN 'centroid' ELSE 'default' END AS placement,
    CASE WHEN h.lat IS NOT NULL AND h.lon IS NOT NULL AND h.lat <> 0 AND h.lon <> 0 THEN CAST(h.lat AS DECIMAL(20,10))
         WHEN m.c_lat IS NOT NULL THEN CAST(CAST(m.c_lat AS VARCHAR) AS DECIMAL(20,10))
         ELSE CAST('10.7769' AS DECIMAL(20,10)) END AS base_lat,
    CASE WHEN h.lat IS NOT NULL AND h.lon IS NOT NULL AND h.lat <> 0 AND h.lon <> 0 THEN CAST(h.lon AS DECIMAL(20,10))
         WHEN m.c_lat IS NOT NULL THEN CAST(CAST(m.c_lon AS VARCHAR) AS DECIMAL(20,10))
         ELSE CAST('106.6923' AS DECIMAL(20,10)) END AS base_lon
  FROM flat_hotspots h LEFT JOIN matched m ON h.district_name = m.district_name
)"""


GEOCODE_FALLBACK_SQL = chain() + "," + _geocode("c.ordinal") + """
SELECT incident_id, district_name, placement, CAST(base_lat AS DOUBLE) AS base_lat, CAST(base_lon AS DOUBLE) AS base_lon
FROM placed"""

GEOCODE_LONGEST_MATCH_SQL = chain() + "," + _geocode("(-length(c.name), c.ordinal)") + """
SELECT incident_id, district_name, placement, CAST(base_lat AS DOUBLE) AS base_lat, CAST(base_lon AS DOUBLE) AS base_lon
FROM placed"""

HEATMAP_GRID_SQL = chain() + "," + _geocode("c.ordinal") + """
SELECT CAST(floor(base_lat * 100) AS BIGINT) AS cell_lat, CAST(floor(base_lon * 100) AS BIGINT) AS cell_lon,
  CAST(count(*) AS BIGINT) AS incidents, CAST(sum(severity_weight) AS BIGINT) AS total_severity
FROM placed GROUP BY 1, 2"""

# API over stored hotspot exports --------------------------------------------------------

NORMALIZE_EPOCH_SQL = f"""WITH {EXPORTS}
SELECT e.file_name, e.incident_id, h.event_time AS raw_time, e.event_time
FROM hotspot_exports h POSITIONAL JOIN exports e"""

EVENT_TIME_ISO_SQL = f"WITH {EXPORTS} SELECT file_name, incident_id, {_ISO_COL} FROM exports"

EVENT_TIME_OF_DAY_SQL = f"""WITH {EXPORTS} SELECT file_name, incident_id,
  coalesce(strftime(event_time, '%H:%M:%S'), 'N/A') AS time_of_day FROM exports"""

API_HOTSPOTS_ALL_SQL = f"WITH {EXPORTS} SELECT {API_COLS}, {_ISO_COL} FROM exports WHERE {_ALL}"

API_HOTSPOTS_BY_TYPE_SQL = f"""WITH {EXPORTS} SELECT {API_COLS}, {_ISO_COL} FROM exports
WHERE {_ALL} AND {norm_type('incident_type')} = {norm_type("' Fire '")}"""

API_HOTSPOTS_RANGE_SQL = f"""WITH {EXPORTS} SELECT {API_COLS}, {_ISO_COL} FROM exports
WHERE {in_range('event_time', '2026-03-01 00:00:00', '2026-03-31 23:59:59.999', False)}"""

DASHBOARD_KPIS_SQL = chain() + f""", {EXPORTS},
sel AS (SELECT CAST(count(*) AS BIGINT) AS selection_total FROM exports WHERE {_ALL}),
avg_score AS (SELECT {_AVERAGE} AS average_security_score FROM hourly_security_index)
SELECT selection_total, selection_total > 10 AS alert, average_security_score, {_DASH} AS dashboard_status
FROM sel, avg_score"""

_BOUND_RE = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})(?:\.(\d{1,3}))?Z?)?$"


def _bound(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '{_BOUND_RE}') THEN try_strptime(regexp_extract({c}, '{_BOUND_RE}', 1) || ' ' "
        f"|| coalesce(nullif(regexp_extract({c}, '{_BOUND_RE}', 2), ''), '00:00:00') || '.' "
        f"|| rpad(regexp_extract({c}, '{_BOUND_RE}', 3), 3, '0'), '%Y-%m-%d %H:%M:%S.%g') END"
    )


ANSWER_VIEW_REQUESTS_SQL = f"""WITH {EXPORTS},
r AS (SELECT request_id, endpoint, type_param, district_param, {_bound('start_param')} AS s, {_bound('end_param')} AS e
      FROM view_requests),
st AS (SELECT *, CASE WHEN endpoint = 'type' AND (type_param IS NULL OR {norm_type('type_param')} = '') THEN 'invalid'
                      WHEN endpoint = 'range' AND (s IS NULL OR e IS NULL) THEN 'invalid'
                      WHEN endpoint IN ('all', 'type', 'range') THEN 'ok' ELSE 'invalid' END AS status FROM r)
SELECT request_id, status,
  CASE WHEN status = 'ok' THEN (SELECT CAST(count(*) AS BIGINT) FROM exports h WHERE
    CASE WHEN st.endpoint = 'range' THEN coalesce(h.event_time, TIMESTAMP '1970-01-01 00:00:00') BETWEEN st.s AND st.e
    ELSE {_ALL.replace('event_time', 'h.event_time')}
      AND (st.endpoint <> 'type' OR {norm_type('h.incident_type')} = {norm_type('st.type_param')})
      AND (st.district_param IS NULL OR st.district_param = '' OR coalesce(contains(h.district_name, st.district_param), false))
      AND (st.s IS NULL OR st.e IS NULL OR h.event_time IS NULL OR h.event_time BETWEEN st.s AND st.e) END) END AS matched
FROM st"""

DISTRICT_DAILY_TREND_SQL = chain() + """, daily AS (
  SELECT district_name, CAST(event_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS incidents
  FROM flat_hotspots WHERE event_time IS NOT NULL GROUP BY 1, 2)
SELECT district_name, strftime(day, '%Y-%m-%d') AS event_date, incidents,
  CAST(sum(incidents) OVER (PARTITION BY district_name ORDER BY day
       RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE) / 7.0 AS trailing_mean
FROM daily"""

PLACEMENT_COVERAGE_SQL = chain() + "," + _geocode("c.ordinal") + """
SELECT district_name, CAST(count(*) AS BIGINT) AS hotspots,
  CAST(count(*) FILTER (WHERE placement = 'own') AS BIGINT) AS own,
  CAST(count(*) FILTER (WHERE placement = 'centroid') AS BIGINT) AS centroid,
  CAST(count(*) FILTER (WHERE placement = 'default') AS BIGINT) AS fallback_default
FROM placed GROUP BY district_name"""

FEED_OVERLAP_SQL = """
WITH landed AS (SELECT id, feed_folder, min(landed_at) AS landed FROM incident_reports WHERE id IS NOT NULL GROUP BY ALL)
SELECT a.feed_folder AS feed_a, b.feed_folder AS feed_b,
       strftime(date_trunc('week', greatest(a.landed, b.landed)), '%Y-%m-%d') AS landing_week, count(*) AS shared_reports
FROM landed a JOIN landed b ON a.id = b.id AND a.feed_folder < b.feed_folder
GROUP BY ALL
"""


def spelling(c: str) -> str:
    """What the spellings of one district have in common."""
    return f"regexp_replace(lower(regexp_replace(split_part(nfc_normalize({c}), ',', 1), '^{WS}+|{WS}+$', '', 'g')), '^q\\.', 'quận ')"


CANONICAL = f"""canonical AS (SELECT spelling, arg_min(name, ordinal) AS canonical_name
  FROM (SELECT {spelling('name')} AS spelling, name, ordinal FROM district_centroids) WHERE spelling <> '' GROUP BY spelling)"""

RESOLVE_DISTRICTS_SQL = f"""WITH {CANONICAL}
SELECT district, canonical_name, count(*) AS reports FROM incident_reports LEFT JOIN canonical ON {spelling('district')} = spelling
GROUP BY district, canonical_name"""

WEEKLY_DISTRICT_REPORT_SQL = f"""WITH base AS ({FLAT_HOTSPOTS_SQL}), {CANONICAL},
incidents AS (SELECT canonical_name AS name, date_trunc('week', event_time)::DATE AS week, incident_type, severity_weight
  FROM base JOIN canonical ON {spelling('district_name')} = spelling WHERE event_time IS NOT NULL),
types AS (SELECT name, week, incident_type, count(*) AS n, sum(severity_weight) AS severity FROM incidents GROUP BY ALL),
weeks AS (SELECT unnest(range(min(week), max(week) + 1, INTERVAL 7 DAYS))::DATE AS week FROM incidents),
report AS (SELECT n.name, w.week, CAST(coalesce(sum(t.n), 0) AS BIGINT) AS incidents, CAST(coalesce(sum(t.severity), 0) AS BIGINT) AS total_severity,
  first(t.incident_type ORDER BY t.severity DESC, t.incident_type) AS worst_type
  FROM (SELECT DISTINCT name FROM district_centroids) n CROSS JOIN weeks w LEFT JOIN types t ON t.name = n.name AND t.week = w.week GROUP BY n.name, w.week),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY week ORDER BY total_severity DESC) AS INTEGER) AS place FROM report)
SELECT name AS district_name, strftime(week, '%Y-%m-%d') AS week_start, incidents, total_severity,
  CASE WHEN incidents > 0 THEN 10.0::DOUBLE * total_severity / incidents END AS security_score, worst_type, place,
  lag(place) OVER (PARTITION BY name ORDER BY week) AS previous_place FROM ranked"""
