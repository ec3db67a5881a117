"""DuckDB reference queries for tests: the expected batch job outputs, given the input tables."""

from gustline.operators import sql as shared
from gustline.reports import sql as reports
from gustline.schema import CONDITIONS, SERVING_COLUMNS

_SERVING_SELECT_LIST = ", ".join(SERVING_COLUMNS)

LANDED_FILE_ROWS = f"""
SELECT path, airport_code, fetch_id, count(*) OVER (PARTITION BY path) - 1 AS overwritten,
       body AS content
FROM (SELECT *, 'raw/onecall/' || airport_code
                || strftime(timezone('UTC', fetched_at), '_%Y%m%d_%H%M%S.json') AS path
      FROM ({shared.CALL_ROWS}) WHERE outcome = 'served')
QUALIFY row_number() OVER (PARTITION BY path ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

LAND_RAW_RESPONSES = f"""
SELECT * EXCLUDE (content), coalesce(json_array_length(content, '$.hourly'), 0)::INT AS hour_count
FROM ({LANDED_FILE_ROWS})"""

CURATE_ALL_HOURS = (
    f"SELECT {_SERVING_SELECT_LIST} FROM ({shared.curated(shared.SELECTED_FILE_ROWS)})"
)

_NULL_COUNTS = ", ".join(f"count(*) - count({name})" for name in SERVING_COLUMNS)

CREATE_SERVING_TABLE = f"""
SELECT unnest({list(SERVING_COLUMNS)}) AS column_name, unnest(range(1, 19))::INT AS column_no,
       unnest(['double', 'double', 'string', 'double', 'double', 'int', 'double', 'int', 'string',
               'string', 'timestamp', 'string', 'string', 'int', 'int', 'boolean', 'string',
               'string']) AS data_type,
       row_count, unnest(null_counts) AS null_count
FROM (SELECT count(*) AS row_count, [{_NULL_COUNTS}] AS null_counts FROM served_hours)"""

PUBLISH_LATEST_RUN = f"""
SELECT {_SERVING_SELECT_LIST} FROM curated_runs WHERE run_ts = (SELECT max(run_ts) FROM curated_runs)
UNION ALL
SELECT {_SERVING_SELECT_LIST} FROM served_hours WHERE NOT EXISTS (FROM curated_runs)"""

PUBLISH_TO_DATABASE = """
SELECT airport_code, delay_bucket, count(*) AS row_count,
       count(*) FILTER (is_delayed) AS delayed_count, sum(delay_minutes)::BIGINT AS total_delay,
       count(*) - count(humidity) AS null_humidity,
       coalesce(sum(strlen(weather_description)), 0)::BIGINT AS description_bytes,
       max(obs_time_utc) AS last_time
FROM curated_runs
WHERE run_ts = (SELECT min(run_ts)
                FROM (SELECT DISTINCT run_ts FROM curated_runs ORDER BY run_ts DESC LIMIT 2))
GROUP BY ALL"""

INGEST_CURATE_PUBLISH = f"""
WITH calls AS ({shared.CALL_ROWS}),
landed AS ({LANDED_FILE_ROWS}),
files AS (SELECT path, content FROM landed UNION ALL
          SELECT path, content FROM ({shared.SELECTED_FILE_ROWS}) ANTI JOIN landed USING (path)),
hours AS (SELECT count(*) AS n FROM ({shared.explode_hourly_entries("FROM files")}))
SELECT 'responses' AS metric, count(*) AS amount FROM calls
UNION ALL SELECT 'responses_rejected', count(*) FROM calls WHERE outcome != 'served'
UNION ALL SELECT 'files_landed', count(*) FROM landed
UNION ALL SELECT 'files_selected', count(*) FROM files
UNION ALL SELECT 'hours_read', n FROM hours
UNION ALL SELECT 'real_published', least(n, 100000) FROM hours
UNION ALL SELECT 'synthetic_published', IF(n = 0, 0, greatest(100000 - n, 0)) FROM hours"""

REFRESH_DASHBOARDS = f"""
SELECT panel, label, delay_bucket, count(*) AS row_count,
       count(*) FILTER (is_delayed) AS delayed_count, sum(delay_minutes)::BIGINT AS total_delay,
       sum(severity_score)::BIGINT AS total_severity
FROM (SELECT 'airport' AS panel, airport_code AS label, * FROM served_hours
      UNION ALL SELECT 'weather', weather_main, * FROM served_hours
      UNION ALL SELECT 'wind', {shared.WIND_BAND}, * FROM served_hours)
GROUP BY ALL"""


def _has_type_mismatch(json_column: str, *fields: str) -> str:
    non_numeric_types = "('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT')"
    return " OR ".join(
        f"json_type({json_column}, '$.{name}') IN {non_numeric_types}"
        for name in fields
    )


QUARANTINE_BAD_DOCUMENTS = f"""
WITH files AS ({shared.SELECTED_FILE_ROWS}),
by_document AS (
    SELECT path, bool_or({_has_type_mismatch("document", "lat", "lon")}) AS mistyped,
           bool_or({shared.json_number("document", "lat")} IS NULL
                   OR {shared.json_number("document", "lon")} IS NULL) AS unplaced
    FROM ({shared.explode_documents("FROM files")}) GROUP BY ALL),
by_entry AS (
    SELECT path, count(*) AS entry_count,
           bool_or({_has_type_mismatch("entry", "dt", "temp", "feels_like", "humidity")}
                   OR {_has_type_mismatch("entry", "wind_speed", "clouds")}) AS mistyped
    FROM ({shared.explode_hourly_entries("FROM files")}) GROUP BY ALL)
SELECT f.path,
       CASE WHEN d.path IS NULL AND NOT regexp_full_match(content, '\\s*\\[\\s*\\]\\s*')
                THEN 'corrupt'
            WHEN e.path IS NULL THEN 'no_hours'
            WHEN d.mistyped OR e.mistyped THEN 'wrong_type'
            WHEN unplaced THEN 'no_position' END AS reason,
       coalesce(entry_count, 0)::INT AS hour_count, strlen(content) AS size_bytes
FROM files f LEFT JOIN by_document d ON f.path = d.path LEFT JOIN by_entry e ON f.path = e.path
WHERE reason IS NOT NULL"""

COMPACT_LANDING_ZONE = f"""
SELECT path, {shared.utc_date("modified_at")} AS arrival_date, strlen(content) AS size_bytes,
       sha256(content) AS content_sha256,
       nullif(first(path) OVER (PARTITION BY content ORDER BY modified_at, path), path) AS copy_of
FROM ({shared.SELECTED_FILE_ROWS})"""

VALIDATE_HOURLY_ROWS = """
SELECT forecast_id, hour_pos,
       concat_ws(',',
           IF(obs_time_utc IS NULL, 'no_time', NULL),
           IF(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, NULL, 'bad_position'),
           IF(temp_c NOT BETWEEN -90 AND 60, 'bad_temp', NULL),
           IF(humidity NOT BETWEEN 0 AND 100, 'bad_humidity', NULL),
           IF(wind_speed < 0 OR NOT isfinite(wind_speed), 'bad_wind', NULL),
           IF(clouds NOT BETWEEN 0 AND 100, 'bad_clouds', NULL)) AS faults
FROM weather_hours WHERE faults != ''"""

REPAIR_HOURLY_ROWS = f"""
WITH moved AS (
    SELECT n.lat, n.lon, a.lat AS true_lat, a.lon AS true_lon
    FROM ({reports.NEAREST_AIRPORT_RECOVERY}) n JOIN airports a ON nearest_code = airport_code),
marked AS (
    SELECT *, isfinite(temp_c) AND temp_c - 273.15 BETWEEN -90 AND 60 AS temp_k,
           isfinite(feels_like_c) AND feels_like_c - 273.15 BETWEEN -90 AND 60 AS feels_k
    FROM weather_hours LEFT JOIN moved USING (lat, lon)
    LEFT JOIN unnest({list(CONDITIONS)}) AS c(proper) ON lower(trim(weather_main)) = lower(proper))
SELECT * EXCLUDE (true_lat, true_lon, proper, temp_k, feels_k)
         REPLACE (coalesce(true_lat, lat) AS lat, coalesce(true_lon, lon) AS lon,
                  coalesce(proper, weather_main) AS weather_main,
                  IF(temp_k, temp_c - 273.15, temp_c) AS temp_c,
                  IF(feels_k, feels_like_c - 273.15, feels_like_c) AS feels_like_c),
       concat_ws(',', IF(true_lat IS NULL, NULL, 'position'),
                 IF(proper != weather_main, 'condition', NULL),
                 IF(temp_k OR feels_k, 'kelvin', NULL)) AS repairs
FROM marked"""

UPSERT_SERVING_HOURS = f"""
WITH updates AS (
    SELECT *, 'real_api' AS data_source FROM ({shared.with_scores(shared.LATEST_FORECAST_ROWS)}))
SELECT {_SERVING_SELECT_LIST} FROM updates
UNION ALL
SELECT {_SERVING_SELECT_LIST} FROM served_hours s
WHERE NOT EXISTS (FROM updates u
                  WHERE u.data_source = s.data_source AND u.airport_code = s.airport_code
                    AND u.hour_utc = {shared.utc_hour("s.obs_time_utc")})"""

BACKFILL_LATE_FILES = f"""
SELECT {shared.utc_date("obs_time_utc")} AS obs_date, airport_code,
       count(*) FILTER (modified_at < TIMESTAMPTZ '2025-11-01 00:00:00+00') AS first_count,
       count(*) FILTER (modified_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00') AS added_count,
       sum(delay_minutes)::BIGINT AS total_delay
FROM ({shared.curated(shared.SELECTED_FILE_ROWS)}) GROUP BY ALL"""

FORECAST_VERSION_HISTORY = f"""
WITH placed AS (
    SELECT *, row_number() OVER in_time AS place, lag(severity_score) OVER in_time AS former,
           count(*) OVER (PARTITION BY airport_code, hour_utc) AS places
    FROM (SELECT *, {shared.SEVERITY} AS severity_score FROM ({shared.AIRPORT_HOUR_ROWS}))
    WINDOW in_time AS (PARTITION BY airport_code, hour_utc
                       ORDER BY fetched_at, forecast_id, hour_pos))
SELECT airport_code, hour_utc, (row_number() OVER versions)::INT AS version_no, severity_score,
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to,
       coalesce(lead(place) OVER versions, places + 1) - place AS forecast_count
FROM placed WHERE severity_score IS DISTINCT FROM former
WINDOW versions AS (PARTITION BY airport_code, hour_utc ORDER BY place)"""

FORECAST_REVISIONS_SINCE = f"""
WITH forecasts AS (
    SELECT *, fetched_at <= TIMESTAMPTZ '2025-10-29 00:00:00+00' AS known,
           severity != lead(severity) OVER (PARTITION BY airport_code, hour_utc
                                            ORDER BY {shared.NEWEST_FIRST}) AS revises
    FROM (SELECT *, {shared.SEVERITY} AS severity FROM ({shared.AIRPORT_HOUR_ROWS})))
SELECT airport_code, hour_utc,
       first(severity ORDER BY {shared.NEWEST_FIRST}) FILTER (known) AS severity_then,
       first(severity ORDER BY {shared.NEWEST_FIRST}) AS severity_now,
       max(fetched_at) FILTER (revises) AS revised_at,
       count(*) FILTER (revises AND NOT known) AS revisions
FROM forecasts GROUP BY airport_code, hour_utc HAVING severity_then != severity_now"""

_NEWEST_RUN_READINGS = f"""
SELECT {", ".join(SERVING_COLUMNS[: SERVING_COLUMNS.index("airport_code")])}
FROM curated_runs WHERE run_ts = (SELECT max(run_ts) FROM curated_runs)"""

RESCORE_SNAPSHOT = f"""
SELECT {_SERVING_SELECT_LIST} FROM ({shared.with_scores(shared.with_airport(_NEWEST_RUN_READINGS))})"""


def _unpivot_report(
    report: str, query: str, label: str, detail: str | None = None
) -> str:
    keys = f"{label}, {detail}" if detail else label
    return f"""
    SELECT '{report}' AS report, {label} AS label, {detail or "NULL"}::VARCHAR AS detail,
           measure, amount
    FROM (SELECT {keys}, COLUMNS(* EXCLUDE ({keys}))::DOUBLE FROM ({query}))
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE ({keys}))))"""


_MAIN_REPORTS = (
    (
        "delay_distribution_by_airport",
        reports.DELAY_DISTRIBUTION_BY_AIRPORT,
        "airport_code",
        "delay_bucket",
    ),
    ("delay_summary_by_airport", reports.DELAY_SUMMARY_BY_AIRPORT, "airport_code"),
    (
        "cumulative_delay_by_weather",
        reports.CUMULATIVE_DELAY_BY_WEATHER,
        "weather_main",
    ),
    (
        "running_delay_by_weather",
        reports.RUNNING_DELAY_BY_WEATHER,
        "weather_main",
        "obs_date",
    ),
    ("wind_band_severity", reports.WIND_BAND_SEVERITY, "wind_band"),
    ("wind_delay_correlation", reports.WIND_DELAY_CORRELATION, "airport_code"),
)
_MAIN_METRICS = " UNION ALL ".join(_unpivot_report(*report) for report in _MAIN_REPORTS)

DASHBOARDS_AFTER_PUBLISH = f"""
WITH published AS ({PUBLISH_LATEST_RUN})
{_MAIN_METRICS.replace("served_hours", "published")}"""

EXPIRE_SNAPSHOTS = f"""
WITH runs AS (
    SELECT run_ts, count(*) AS rows_before, row_number() OVER (ORDER BY run_ts DESC) <= 2 AS kept
    FROM curated_runs GROUP BY run_ts),
last_held AS (
    SELECT run_ts, count(*) AS saved_rows, sum(delay_minutes)::BIGINT AS saved_delay
    FROM (SELECT DISTINCT * FROM curated_runs WHERE data_source = 'real_api') r
    ANTI JOIN curated_runs later ON later.run_ts > r.run_ts
         AND {" AND ".join(f"later.{c} IS NOT DISTINCT FROM r.{c}" for c in SERVING_COLUMNS)}
    GROUP BY run_ts)
SELECT r.run_ts, IF(kept, 'kept', 'expired') AS status, rows_before,
       IF(kept, rows_before, 0) AS rows_after, coalesce(saved_rows, 0) AS saved_rows,
       coalesce(saved_delay, 0) AS saved_delay
FROM runs r LEFT JOIN last_held h ON r.run_ts = h.run_ts AND NOT kept"""

# The run log without its previews, which are nondeterministic.
DAILY_RUN_COUNTS = f"""
WITH runs AS (SELECT unnest([1, 2, 3]) AS run_no),
calls AS (
    SELECT *, 1 + (fetched_at >= TIMESTAMPTZ '2025-11-03 00:00:00+00')::INT
                + (fetched_at >= TIMESTAMPTZ '2025-11-04 00:00:00+00')::INT AS fetched_in
    FROM ({shared.CALL_ROWS})),
landed AS ({LANDED_FILE_ROWS}),
files AS (
    SELECT fetch_id, path, fetched_in, coalesce(n, 0) AS hour_count
    FROM landed JOIN calls USING (fetch_id)
    LEFT JOIN (SELECT path, count(*) AS n FROM ({shared.explode_hourly_entries("FROM landed")}) GROUP BY path)
         USING (path)),
curated AS (
    SELECT run_no, count(path) AS selected, count(*) FILTER (hour_count = 0) AS unused,
           coalesce(sum(hour_count), 0)::BIGINT AS written
    FROM runs LEFT JOIN files ON fetched_in <= run_no GROUP BY run_no)
SELECT run_no, 'ingest' AS stage, count(c.fetch_id) AS read_count,
       count(*) FILTER (outcome != 'served') AS unused_count, count(path) AS written_count
FROM runs LEFT JOIN calls c ON c.fetched_in = run_no LEFT JOIN files f ON f.fetch_id = c.fetch_id
GROUP BY run_no
UNION ALL SELECT run_no, 'curate', selected, unused, written FROM curated
UNION ALL SELECT run_no, 'publish', written, 0, written FROM curated"""
