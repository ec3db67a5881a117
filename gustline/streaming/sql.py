"""DuckDB reference queries for testing each stream's output after all input is processed."""

from gustline.operators import sql as shared
from gustline.schema import SERVING_COLUMNS

STREAM_CURATE_LANDING = f"""
SELECT path, doc_pos, hour_pos, {", ".join(SERVING_COLUMNS)}
FROM ({shared.curated(shared.SELECTED_FILE_ROWS)})"""

STREAM_RESPONSES_TO_SERVING = f"""
WITH calls AS ({shared.CALL_ROWS}),
good AS (SELECT fetch_id, body AS content FROM calls WHERE outcome = 'served')
SELECT fetch_id, outcome, count(hour_pos) AS hour_count,
       count(*) FILTER (is_delayed) AS delayed_count,
       coalesce(sum(delay_minutes), 0)::BIGINT AS total_delay
FROM calls LEFT JOIN ({shared.curated("FROM good")}) USING (fetch_id) GROUP BY ALL"""

STREAM_DELAY_DISTRIBUTION = f"""
SELECT airport_code, delay_bucket, count(*) AS row_count, sum(delay_minutes)::BIGINT AS total_delay,
       count(*) / sum(count(*)) OVER (PARTITION BY airport_code) AS share,
       max(fetched_at) AS last_fetched_at
FROM ({shared.SCORED_HOUR_ROWS}) GROUP BY airport_code, delay_bucket"""

STREAM_LATEST_FORECAST = f"""
SELECT * EXCLUDE (candidate_count) FROM ({shared.LATEST_FORECAST_PER_HOUR})"""

STREAM_SLIDING_SEVERITY = f"""
SELECT airport_code,
       to_timestamp((floor(epoch(obs_time_utc) / 10800) - steps_back) * 10800) AS window_start,
       count(*) AS row_count, avg(severity) AS mean_severity, max(severity) AS max_severity,
       max(wind_speed) FILTER (isfinite(wind_speed)) AS max_wind
FROM (SELECT *, {shared.SEVERITY} AS severity, unnest([0, 1]) AS steps_back
      FROM ({shared.AIRPORT_HOUR_ROWS}))
GROUP BY ALL"""

STREAM_DELAY_ALERTS = f"""
SELECT airport_code, hour_utc, min(fetched_at) FILTER (delay_minutes >= 30) AS first_warned_at,
       max(delay_minutes) AS peak_delay,
       first(delay_minutes ORDER BY {shared.NEWEST_FIRST}) AS latest_delay,
       IF(latest_delay >= 30, 'active', 'withdrawn') AS status
FROM ({shared.with_scores(shared.AIRPORT_HOUR_ROWS)})
GROUP BY airport_code, hour_utc HAVING peak_delay >= 30"""

STREAM_FEED_OUTAGES = f"""
SELECT airport_code, last_good_at, resumed_at, silent // 1000000 AS silent_seconds
FROM (SELECT *, epoch_us(coalesce(resumed_at, (SELECT max(fetched_at) FROM api_responses)))
                - epoch_us(last_good_at) AS silent
      FROM (SELECT airport_code, fetched_at AS last_good_at,
                   lead(fetched_at) OVER (PARTITION BY airport_code ORDER BY fetched_at)
                       AS resumed_at
            FROM ({shared.CALL_ROWS}) WHERE outcome = 'served'))
WHERE silent > 12 * 3600000000"""
