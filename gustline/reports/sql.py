"""DuckDB reference SQL for the exact reports. Tests compare the Spark output against it."""

from gustline.operators import sql as shared

_OBS_DATE = shared.utc_date("obs_time_utc")
_OBS_HOUR = "floor(epoch(obs_time_utc) / 3600)::BIGINT"

_REAL_AIRPORT_HOUR_ROWS = f"""
SELECT *, {_OBS_HOUR} AS hour_no FROM served_hours
WHERE data_source = 'real_api' AND airport_code != 'UNK' AND obs_time_utc IS NOT NULL"""

_DISTANCE_A_TO_B = """
2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))"""


def _correlation(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


SELECT_LANDING_FILES = """
SELECT path,
       CASE WHEN NOT starts_with(path, 'raw/onecall/') THEN 'outside_prefix'
            WHEN NOT ends_with(lower(path), '.json') THEN 'not_json'
            WHEN content = '' THEN 'empty' ELSE 'selected' END AS status,
       strlen(content) AS size_bytes, IF(stamp IS NULL, NULL, parts.code) AS name_code,
       timezone('UTC', stamp) AS name_time
FROM (SELECT *, regexp_extract(path, '(?:^|/)([A-Z]+)_([0-9]{8}_[0-9]{6})[.](?i:json)$',
                               ['code', 'digits']) AS parts,
             try_strptime(parts['digits'], '%Y%m%d_%H%M%S') AS stamp
      FROM landing_files)"""

LANDING_LATENESS_BY_DAY = f"""
SELECT {shared.utc_date("name_time")} AS fetch_date, count(*) AS file_count,
       count(*) FILTER (waited >= 1) AS an_hour_late, count(*) FILTER (waited >= 24) AS a_day_late,
       quantile_cont(waited, 0.99) AS p99_hours_late, max(waited)::BIGINT AS max_hours_late
FROM (SELECT *, greatest(floor((epoch(modified_at) - epoch(name_time)) / 3600), 0) AS waited
      FROM ({SELECT_LANDING_FILES}) JOIN landing_files USING (path))
WHERE status = 'selected' AND name_time IS NOT NULL GROUP BY ALL"""

LANDING_SCHEMA_DRIFT = f"""
WITH RECURSIVE walk AS (
    SELECT path, modified_at, NULL::VARCHAR AS field_path, document AS node
    FROM ({shared.explode_documents(shared.SELECTED_FILE_ROWS)})
    UNION ALL
    SELECT path, modified_at,
           unnest(IF(json_type(node) = 'OBJECT',
                     [concat_ws('.', field_path, k) FOR k IN json_keys(node)],
                     [field_path || '[]' FOR item IN json_extract(node, '$[*]')])),
           unnest(IF(json_type(node) = 'OBJECT', json_extract(node, '$.*'),
                     json_extract(node, '$[*]')))
    FROM walk WHERE json_type(node) IN ('OBJECT', 'ARRAY'))
SELECT field_path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(node)) END AS json_type,
       count(*) AS value_count, count(DISTINCT path) AS file_count,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM walk WHERE field_path IS NOT NULL GROUP BY ALL"""

FETCH_HEALTH_BY_DAY = f"""
SELECT airport_code, {shared.utc_date("fetched_at")} AS fetch_date, count(*) AS call_count,
       count(*) FILTER (outcome = 'no_answer') AS no_answer,
       count(*) FILTER (outcome = 'http_error') AS http_errors,
       count(*) FILTER (outcome = 'bad_body') AS bad_bodies,
       count(*) FILTER (outcome = 'served') AS good_calls,
       avg((outcome = 'served')::INT) AS good_rate,
       max(fetched_at) FILTER (outcome = 'served') AS last_good_at
FROM ({shared.CALL_ROWS}) GROUP BY ALL"""

AIRPORTS_DUE_FOR_FETCH = f"""
SELECT airport_code, lat, lon, max(fetched_at) AS last_call_at,
       max(fetched_at) FILTER (outcome = 'served') AS last_good_at
FROM airports LEFT JOIN ({shared.CALL_ROWS}) USING (airport_code)
GROUP BY airport_code, lat, lon
HAVING last_good_at IS NULL
    OR last_good_at < TIMESTAMPTZ '2025-11-04 18:00:00+00'"""

HIDDEN_WEATHER_CONDITIONS = f"""
WITH conditions AS (
    SELECT path, doc_pos, hour_pos, entry ->> '$.weather[0].main' AS first_main,
           unnest(json_extract_string(entry, '$.weather[*].main')) AS other
    FROM ({shared.explode_hourly_entries(shared.SELECTED_FILE_ROWS)})),
worst AS (
    SELECT first_main, arg_max(other, {shared.condition_points("other")}) AS worst_main,
           max({shared.condition_points("other")})
           - {shared.condition_points("first_main")} AS missed
    FROM conditions GROUP BY path, doc_pos, hour_pos, first_main)
SELECT first_main, worst_main, count(*) AS hour_count, sum(missed)::BIGINT AS missed_points
FROM worst WHERE missed > 0 GROUP BY ALL"""

RAW_TO_DELAY_DISTRIBUTION = f"""
SELECT airport_code, delay_bucket, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY airport_code) AS share,
       sum(delay_minutes)::BIGINT AS total_delay, avg(severity_score) AS mean_severity
FROM ({shared.curated(shared.SELECTED_FILE_ROWS)}) GROUP BY airport_code, delay_bucket"""

NEAREST_AIRPORT_RECOVERY = f"""
WITH listed AS (FROM airports WHERE abs(lat) <= 90 AND abs(lon) <= 180),
unmatched AS (
    SELECT lat, lon, count(*) AS row_count FROM weather_hours ANTI JOIN listed USING (lat, lon)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY ALL)
SELECT a.lat, a.lon, row_count, b.airport_code AS nearest_code,
       IF(b.lat IS NULL, NULL, round({_DISTANCE_A_TO_B}))::INT AS distance_m
FROM unmatched a LEFT JOIN listed b ON {_DISTANCE_A_TO_B} <= 5000
QUALIFY row_number() OVER (PARTITION BY a.lat, a.lon
                           ORDER BY round({_DISTANCE_A_TO_B}, 6), b.airport_code) = 1"""

_SHIFTED_WIND_ROWS = """
SELECT * REPLACE (IF(wind_speed + wind_shift < 0, 0, wind_speed + wind_shift) AS wind_speed)
FROM (SELECT *, unnest(range(-3, 4))::INT AS wind_shift FROM weather_hours)"""

WIND_SENSITIVITY = f"""
SELECT airport_code, wind_shift, count(*) AS row_count,
       count(*) FILTER (is_delayed) AS delayed_count, sum(delay_minutes)::BIGINT AS total_delay,
       count(*) FILTER (delay_bucket != unshifted) AS changed_count
FROM (SELECT *, max(IF(wind_shift = 0, delay_bucket, NULL))
                OVER (PARTITION BY forecast_id, hour_pos) AS unshifted
      FROM ({shared.with_scores(shared.with_airport(_SHIFTED_WIND_ROWS))}))
GROUP BY ALL"""

SYNTHETIC_FIDELITY = """
WITH measures AS (
    SELECT ['temp_c', 'feels_like_c', 'humidity', 'wind_speed', 'clouds', 'severity_score',
            'delay_minutes'] AS listed),
readings AS (
    SELECT data_source = 'real_api' AS is_real, unnest((FROM measures)) AS measure,
           unnest([temp_c, feels_like_c, humidity, wind_speed, clouds, severity_score,
                   delay_minutes]) AS x
    FROM served_hours WHERE data_source IN ('real_api', 'synthetic')),
shares AS (
    SELECT *, sum(is_real::INT) OVER up_to / nullif(sum(is_real::INT) OVER whole, 0)
              - sum(1 - is_real::INT) OVER up_to / nullif(sum(1 - is_real::INT) OVER whole, 0)
              AS gap
    FROM readings WHERE isfinite(x)
    WINDOW whole AS (PARTITION BY measure), up_to AS (PARTITION BY measure ORDER BY x))
SELECT measure, count(x) FILTER (is_real) AS real_count,
       count(x) FILTER (NOT is_real) AS synthetic_count, avg(x) FILTER (is_real) AS real_mean,
       avg(x) FILTER (NOT is_real) AS synthetic_mean, max(abs(gap)) AS ks_distance
FROM (SELECT unnest(listed) AS measure FROM measures) LEFT JOIN shares USING (measure)
GROUP BY ALL"""

PROVENANCE_BY_RUN = """
SELECT run_ts, data_source, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY run_ts) AS share,
       count(DISTINCT nullif(airport_code, 'UNK')) AS airport_count,
       count(*) FILTER (airport_code = 'UNK') AS unknown_count, min(obs_time_utc) AS first_time,
       max(obs_time_utc) AS last_time, run_ts = max(run_ts) OVER () AS is_latest
FROM curated_runs GROUP BY run_ts, data_source"""

DIFF_LATEST_RUNS = """
WITH aged AS (
    SELECT * EXCLUDE (run_ts), dense_rank() OVER (ORDER BY run_ts DESC) AS age FROM curated_runs
    QUALIFY age <= 2 AND data_source = 'real_api'),
newer AS (SELECT * EXCLUDE (age) FROM aged WHERE age = 1),
older AS (SELECT * EXCLUDE (age) FROM aged WHERE age = 2),
differing AS ((FROM newer EXCEPT ALL FROM older) UNION ALL (FROM older EXCEPT ALL FROM newer))
SELECT airport_code, obs_time_utc,
       CASE WHEN max(age) = 1 THEN 'added' WHEN min(age) = 2 THEN 'removed'
            ELSE 'changed' END AS change_kind,
       count(*) FILTER (age = 2) AS old_count, count(*) FILTER (age = 1) AS new_count,
       sum(IF(age = 1, delay_minutes, -delay_minutes))::BIGINT AS delay_change
FROM aged a
WHERE EXISTS (FROM differing d WHERE d.airport_code = a.airport_code
                                 AND d.obs_time_utc IS NOT DISTINCT FROM a.obs_time_utc)
GROUP BY ALL"""

AUDIT_CURATED_RUNS = f"""
SELECT run_ts, airport_code, count(*) AS row_count, count(*) FILTER (severity) AS bad_severity,
       count(*) FILTER (delay) AS bad_delay, count(*) FILTER (flag) AS bad_flag,
       count(*) FILTER (bucket) AS bad_bucket,
       count(*) FILTER (NOT (severity OR delay OR flag OR bucket)) AS clean_count
FROM (SELECT run_ts, airport_code, severity_score != {shared.SEVERITY} AS severity,
             delay_minutes - floor(severity_score / 2) NOT BETWEEN 0 AND 12 AS delay,
             is_delayed != (delay_minutes >= 15) AS flag,
             delay_bucket != {shared.DELAY_BUCKET} AS bucket
      FROM curated_runs)
GROUP BY ALL"""

VET_LATEST_RUN = f"""
WITH aged AS (SELECT *, dense_rank() OVER (ORDER BY run_ts DESC) AS age FROM curated_runs),
real_rows AS (FROM aged WHERE data_source = 'real_api' AND age <= 2),
checks(check_name, amount, allowed) AS (
    SELECT 'rule_breaking_share', sum(row_count - clean_count) / sum(row_count), 0.01
    FROM ({AUDIT_CURATED_RUNS}) WHERE run_ts = (SELECT max(run_ts) FROM curated_runs)
    UNION ALL
    SELECT 'unknown_airport_share', avg((airport_code = 'UNK')::INT), 0.1 FROM aged WHERE age = 1
    UNION ALL
    SELECT 'lost_row_share', sum(IF(age = 1, -1, 1)) / nullif(count(*) FILTER (age = 2), 0), 0.05
    FROM real_rows
    UNION ALL
    SELECT 'lost_airport_share', avg(youngest - 1), 0.02
    FROM (SELECT min(age) AS youngest FROM real_rows WHERE airport_code != 'UNK'
          GROUP BY airport_code HAVING max(age) = 2)
    UNION ALL
    SELECT 'lost_hour_share', avg(youngest - 1), 0.02
    FROM (SELECT min(age) AS youngest FROM real_rows
          WHERE airport_code != 'UNK' AND obs_time_utc IS NOT NULL
          GROUP BY airport_code, {_OBS_HOUR} HAVING max(age) = 2)
    UNION ALL
    SELECT 'lost_horizon_hours',
           max({_OBS_HOUR}) FILTER (age = 2)
           - coalesce(max({_OBS_HOUR}) FILTER (age = 1), '-inf'::DOUBLE), 0
    FROM real_rows)
SELECT check_name, greatest(amount, 0)::DOUBLE AS found, allowed::DOUBLE AS allowed,
       found <= allowed AS passed
FROM checks"""

DELAY_DISTRIBUTION_BY_AIRPORT = """
SELECT airport_code, delay_bucket, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY airport_code) AS share
FROM served_hours GROUP BY airport_code, delay_bucket"""

DELAY_SUMMARY_BY_AIRPORT = """
SELECT airport_code, count(*) AS row_count, avg(delay_minutes) AS mean_delay,
       min(delay_minutes) AS min_delay, max(delay_minutes) AS max_delay,
       quantile_cont(delay_minutes::DOUBLE, 0.5) AS median_delay,
       quantile_cont(delay_minutes::DOUBLE, 0.9) AS p90_delay, avg(is_delayed::INT) AS delayed_rate
FROM served_hours GROUP BY ALL"""

CUMULATIVE_DELAY_BY_WEATHER = """
SELECT *, (row_number() OVER ranking)::INT AS delay_rank,
       total_delay / nullif(sum(total_delay) OVER (), 0) AS share,
       sum(total_delay) OVER ranking / nullif(sum(total_delay) OVER (), 0) AS cumulative_share
FROM (SELECT weather_main, count(*) AS row_count, sum(delay_minutes)::BIGINT AS total_delay
      FROM served_hours GROUP BY ALL)
WINDOW ranking AS (ORDER BY total_delay DESC, weather_main NULLS LAST)"""

RUNNING_DELAY_BY_WEATHER = f"""
SELECT *, (sum(daily_delay) OVER days_so_far)::BIGINT AS running_delay
FROM (SELECT weather_main, {_OBS_DATE} AS obs_date, count(*) AS row_count,
             sum(delay_minutes)::BIGINT AS daily_delay
      FROM served_hours WHERE obs_time_utc IS NOT NULL GROUP BY ALL)
WINDOW days_so_far AS (PARTITION BY weather_main ORDER BY obs_date)"""

WIND_BAND_SEVERITY = f"""
SELECT {shared.WIND_BAND} AS wind_band, count(*) AS row_count, avg(severity_score) AS mean_severity,
       avg(delay_minutes) AS mean_delay, avg(is_delayed::INT) AS delayed_rate
FROM served_hours GROUP BY ALL"""

WIND_DELAY_CORRELATION = f"""
SELECT airport_code, count(*) AS row_count,
       {_correlation("wind_speed", "severity_score")} AS severity_corr,
       {_correlation("wind_speed", "delay_minutes")} AS delay_corr,
       CASE WHEN min(wind_speed) < max(wind_speed)
            THEN regr_slope(delay_minutes, wind_speed) END AS delay_slope,
       CASE WHEN min(wind_speed) < max(wind_speed)
            THEN regr_intercept(delay_minutes, wind_speed) END AS delay_intercept
FROM served_hours WHERE isfinite(wind_speed) GROUP BY ROLLUP (airport_code) HAVING count(*) > 0"""

WIND_DELAY_DENSITY = """
SELECT *, row_count / sum(row_count) OVER (PARTITION BY data_source, wind_from) AS share
FROM (SELECT data_source, floor(least(wind_speed, 30))::INT AS wind_from,
             (floor(delay_minutes / 5) * 5)::INT AS delay_from, count(*) AS row_count,
             avg(severity_score) AS mean_severity
      FROM served_hours WHERE isfinite(wind_speed) AND wind_speed >= 0 GROUP BY ALL)"""

DASHBOARD_CUBE = f"""
SELECT grouping(airport_code, weather_main, obs_date, data_source)::INT AS rolled_up,
       airport_code, weather_main, obs_date, data_source, count(*) AS row_count,
       count(*) FILTER (is_delayed) AS delayed_count, sum(delay_minutes)::BIGINT AS total_delay,
       max(severity_score) AS max_severity
FROM (SELECT *, {_OBS_DATE} AS obs_date FROM served_hours)
GROUP BY CUBE (airport_code, weather_main, obs_date, data_source) HAVING count(*) > 0"""

LOCAL_HOUR_DELAY_PROFILE = f"""
SELECT airport_code, hour(timezone(z.name, obs_time_utc))::INT AS local_hour, count(*) AS row_count,
       avg(delay_minutes) AS mean_delay, avg(is_delayed::INT) AS delayed_rate
FROM ({shared.SCORED_HOUR_ROWS}) h LEFT JOIN pg_timezone_names() z ON h.timezone = z.name
GROUP BY ALL"""

WORST_AIRPORTS_PER_DAY = f"""
WITH dated AS (
    SELECT *, {_OBS_DATE} AS obs_date,
           sum(delay_minutes) OVER (PARTITION BY obs_date, airport_code, weather_main) AS blame
    FROM ({_REAL_AIRPORT_HOUR_ROWS}))
SELECT obs_date,
       (row_number() OVER (PARTITION BY obs_date
                           ORDER BY avg(delay_minutes) DESC, airport_code))::INT AS delay_rank,
       airport_code, count(*) AS row_count, avg(delay_minutes) AS mean_delay,
       first(weather_main ORDER BY weather_main IS NULL, blame DESC, weather_main) AS top_weather
FROM dated GROUP BY obs_date, airport_code QUALIFY delay_rank <= 10"""

COVERAGE_GAPS = f"""
WITH covered AS (
    SELECT DISTINCT airport_code, {_OBS_HOUR} AS hour_no
    FROM weather_hours JOIN airports USING (lat, lon)
    WHERE obs_time_utc IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
expected AS (
    SELECT airport_code,
           unnest((SELECT range(min(hour_no), max(hour_no) + 1) FROM covered)) AS hour_no
    FROM airports),
missing AS (
    SELECT *, hour_no - row_number() OVER (PARTITION BY airport_code ORDER BY hour_no) AS gap
    FROM expected ANTI JOIN covered USING (airport_code, hour_no))
SELECT airport_code, to_timestamp(min(hour_no) * 3600) AS gap_start,
       to_timestamp(max(hour_no) * 3600) AS gap_end, count(*) AS missing_hours
FROM missing GROUP BY airport_code, gap"""

DELAY_SPELLS = f"""
SELECT airport_code, to_timestamp(min(hour_no) * 3600) AS spell_start,
       to_timestamp(max(hour_no) * 3600) AS spell_end, count(DISTINCT hour_no) AS hour_count,
       max(delay_minutes) AS peak_delay,
       to_timestamp(first(hour_no ORDER BY delay_minutes DESC, hour_no) * 3600) AS peak_hour
FROM (SELECT *, hour_no - dense_rank() OVER (PARTITION BY airport_code ORDER BY hour_no) AS spell
      FROM ({_REAL_AIRPORT_HOUR_ROWS}) WHERE is_delayed)
GROUP BY airport_code, spell"""

ROLLING_DELAY_24H = f"""
WITH hourly AS (
    SELECT airport_code, hour_no, avg(delay_minutes) AS hour_delay, max(severity_score) AS peak
    FROM ({_REAL_AIRPORT_HOUR_ROWS}) GROUP BY ALL)
SELECT h.airport_code, to_timestamp(h.hour_no * 3600) AS hour_utc, h.hour_delay,
       count(*)::INT AS hours_present, avg(w.hour_delay) AS rolling_delay,
       max(w.peak) AS rolling_peak
FROM hourly h JOIN hourly w
  ON h.airport_code = w.airport_code AND w.hour_no BETWEEN h.hour_no - 23 AND h.hour_no
GROUP BY ALL"""

FILL_MISSING_WIND = f"""
WITH series AS (
    SELECT airport_code, hour_utc, epoch(hour_utc) / 3600 AS hour_no,
           IF(isfinite(wind_speed) AND wind_speed >= 0, wind_speed, NULL) AS wind
    FROM ({shared.LATEST_FORECAST_ROWS})),
usable AS (FROM series WHERE wind IS NOT NULL)
SELECT s.airport_code, s.hour_utc, b.hour_utc AS before_hour, a.hour_utc AS after_hour,
       CASE WHEN a.hour_no - b.hour_no <= 12
            THEN b.wind + (a.wind - b.wind) * (s.hour_no - b.hour_no) / (a.hour_no - b.hour_no)
       END AS filled_wind
FROM (FROM series WHERE wind IS NULL) s
ASOF LEFT JOIN usable b ON s.airport_code = b.airport_code AND s.hour_no > b.hour_no
ASOF LEFT JOIN usable a ON s.airport_code = a.airport_code AND s.hour_no < a.hour_no"""

_ENTRY_READINGS = f"""
floor({shared.json_number("entry", "dt")} / 3600) AS hour_no,
unnest(['temp', 'wind_speed']) AS measure,
unnest([{shared.json_number("entry", "temp")}, {shared.json_number("entry", "wind_speed")}]) AS x"""

FORECAST_ERROR_BY_LEAD = f"""
WITH current_entries AS (
    SELECT {shared.json_number("document", "lat")} AS lat,
           {shared.json_number("document", "lon")} AS lon,
           json_extract(document, '$.current') AS entry
    FROM ({shared.explode_documents(shared.SELECTED_FILE_ROWS)})),
observed AS (
    SELECT lat, lon, hour_no, measure, avg(x) AS seen
    FROM (SELECT lat, lon, {_ENTRY_READINGS} FROM current_entries) WHERE isfinite(x) GROUP BY ALL),
forecast AS (
    SELECT lat, lon, hour_pos, {_ENTRY_READINGS} FROM ({shared.explode_hourly_entries(shared.SELECTED_FILE_ROWS)}))
SELECT measure, hour_pos AS lead_hours, count(*) AS pair_count, avg(x) AS mean_forecast,
       avg(seen) AS mean_observed, avg(abs(x - seen)) AS mean_abs_error
FROM forecast JOIN observed USING (lat, lon, hour_no, measure) WHERE isfinite(x) GROUP BY ALL"""

DAY_AHEAD_WARNING_SKILL = f"""
SELECT airport_code, count(*) AS hour_count, count(*) FILTER (early AND final) AS hits,
       count(*) FILTER (final > early) AS misses, count(*) FILTER (early > final) AS false_alarms,
       count(*) FILTER (NOT (early OR final)) AS quiet_hours,
       avg(early::INT) FILTER (final) AS hit_rate
FROM ({shared.pair_early_and_final(shared.with_scores(shared.AIRPORT_HOUR_ROWS), "is_delayed")})
GROUP BY ALL"""

NEIGHBOUR_DELAY_OVERLAP = f"""
WITH hourly AS (
    SELECT airport_code, hour_no, max(severity_score) AS severity, bool_or(is_delayed) AS delayed
    FROM ({_REAL_AIRPORT_HOUR_ROWS}) GROUP BY ALL),
pairs AS (
    SELECT a.airport_code AS airport_a, b.airport_code AS airport_b
    FROM airports a JOIN airports b
      ON a.airport_code < b.airport_code AND {_DISTANCE_A_TO_B} <= 50000),
shared AS (
    SELECT airport_a, airport_b, x.delayed::INT + y.delayed::INT AS delays,
           x.severity AS severity_a, y.severity AS severity_b
    FROM pairs JOIN hourly x ON x.airport_code = airport_a
               JOIN hourly y ON y.airport_code = airport_b AND x.hour_no = y.hour_no)
SELECT airport_a, airport_b, count(delays) AS shared_hours,
       count(*) FILTER (delays = 2) AS both_delayed, count(*) FILTER (delays = 1) AS one_delayed,
       {_correlation("severity_a", "severity_b")} AS severity_corr
FROM pairs LEFT JOIN shared USING (airport_a, airport_b) GROUP BY ALL"""

DIVERSION_ALTERNATES = f"""
WITH hourly AS (
    FROM (SELECT airport_code, hour_no, max(delay_minutes) AS delay, bool_or(is_delayed) AS delayed
          FROM ({_REAL_AIRPORT_HOUR_ROWS}) GROUP BY ALL)
    LEFT JOIN airports USING (airport_code))
SELECT a.airport_code, to_timestamp(a.hour_no * 3600) AS hour_utc, a.delay AS delay_minutes,
       first(b.airport_code ORDER BY round({_DISTANCE_A_TO_B}, 6), b.airport_code)
           AS alternate_code,
       round(min({_DISTANCE_A_TO_B}) FILTER (NOT b.delayed))::INT AS distance_m
FROM hourly a
LEFT JOIN hourly b ON a.hour_no = b.hour_no AND NOT b.delayed AND {_DISTANCE_A_TO_B} <= 50000
WHERE a.delayed GROUP BY ALL"""

STORM_SYSTEMS = f"""
WITH RECURSIVE cells AS (
    SELECT *, row_number() OVER (ORDER BY hour_no, airport_code) AS id
    FROM (SELECT airport_code, hour_no, max(delay_minutes) AS delay
          FROM ({_REAL_AIRPORT_HOUR_ROWS}) WHERE severity_score >= 40 GROUP BY ALL)
    JOIN airports USING (airport_code)),
touching AS (
    SELECT a.id, b.id AS other FROM cells a JOIN cells b
      ON b.hour_no BETWEEN a.hour_no - 1 AND a.hour_no + 1 AND {_DISTANCE_A_TO_B} <= 50000),
reached AS (
    SELECT id, id AS origin FROM cells
    UNION
    SELECT other, origin FROM reached JOIN touching USING (id) WHERE origin < other)
SELECT to_timestamp(min(hour_no) * 3600) AS first_hour, arg_min(airport_code, id) AS first_airport,
       to_timestamp(max(hour_no) * 3600) AS last_hour, count(*) AS cell_count,
       count(DISTINCT airport_code) AS airport_count, sum(delay)::BIGINT AS total_delay,
       max(delay) AS peak_delay
FROM cells JOIN (SELECT id, min(origin) AS first_cell FROM reached GROUP BY id) USING (id)
GROUP BY first_cell"""
