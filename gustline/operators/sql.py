"""DuckDB reference queries over the input tables, used by tests to verify the Spark operators.

The lower-case functions and the constants ending in ``_ROWS`` are subqueries, which are reused by
the queries in other packages.
"""

# The five primes of the XXH64 hash.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5


def _wrap_uint64(value: str) -> str:
    return f"(({value})::UHUGEINT % {1 << 64}::UHUGEINT)"


def _multiply_add(value: str, factor: int, addend: int = 0) -> str:
    return _wrap_uint64(
        f"({value})::UHUGEINT * {factor}::UHUGEINT + {addend}::UHUGEINT"
    )


def _rotate_left(value: str, bits: int) -> str:
    """Rotate left by concatenating the value with itself and extracting 64 bits."""
    return _wrap_uint64(
        f"{value} * {(1 << 64) + 1}::UHUGEINT // {1 << (64 - bits)}::UHUGEINT"
    )


def _update_xxh64(rows_sql: str, hex_bytes: str) -> str:
    """Set ``h`` to the XXH64 of under 32 bytes, seeded with ``h``. Null input leaves it unchanged."""

    def read_lane(num_bytes: int) -> str:
        hex_pairs = (
            f"substr(data, 2 * i::INT + {2 * byte + 1}, 2)"
            for byte in reversed(range(num_bytes))
        )
        return f"('0x' || {' || '.join(hex_pairs)})::UBIGINT"

    def mix(value: str, bits: int, factor: int, addend: int = 0) -> str:
        return _multiply_add(_rotate_left(f"xor(state, {value})", bits), factor, addend)

    word = mix(
        _multiply_add(_rotate_left(_multiply_add(read_lane(8), _P2), 31), _P1),
        27,
        _P1,
        _P4,
    )
    half_word = mix(_multiply_add(read_lane(4), _P1), 23, _P2, _P3)
    accumulator = f"""list_reduce(
        range(n)::UHUGEINT[],
        lambda state, i: CASE WHEN i::INT < n - n % 8 THEN IF(i::INT % 8 = 0, {word}, state)
                              WHEN i::INT < n - n % 4 THEN IF(i::INT % 4 = 0, {half_word}, state)
                              ELSE {mix(_multiply_add(read_lane(1), _P5), 11, _P1)} END,
        {_wrap_uint64(f"h + {_P5}::UHUGEINT + n::UHUGEINT")})"""
    factor = (
        f"(CASE bits::INT WHEN 33 THEN {_P2} WHEN 29 THEN {_P3} ELSE 1 END)::UHUGEINT"
    )
    avalanche = (
        f"lambda state, bits: {_wrap_uint64(f'xor(state, state >> bits) * {factor}')}"
    )
    return f"""
    SELECT * EXCLUDE (data, n, h),
           IF(data IS NULL, h, list_reduce([33, 29, 32]::UHUGEINT[], {avalanche}, {accumulator})) AS h
    FROM (SELECT *, {hex_bytes} AS data, length(data) // 2 AS n FROM ({rows_sql}))"""


def utc_hour(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to its UTC hour."""
    return f"to_timestamp(floor(epoch({timestamp}) / 3600) * 3600)"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"timezone('UTC', {timestamp})::DATE"


def json_number(value: str, field: str) -> str:
    """Return SQL that extracts a field from a JSON object, or null if it is not a number."""
    is_number = f"json_type({value}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN json_extract({value}, '$.{field}')::DOUBLE END"


def condition_points(condition: str) -> str:
    """Return SQL that maps a weather condition to its severity points."""
    return f"""CASE {condition} WHEN 'Thunderstorm' THEN 45 WHEN 'Snow' THEN 35 WHEN 'Rain' THEN 25
                                WHEN 'Fog' THEN 18 WHEN 'Drizzle' THEN 15 ELSE 0 END"""


_WIND_POINTS = """CASE WHEN wind_speed >= 14 THEN 30 WHEN wind_speed >= 10 THEN 18
                       WHEN wind_speed >= 7 THEN 8 ELSE 0 END"""
_CLOUD_POINTS = "CASE WHEN clouds >= 90 THEN 10 WHEN clouds >= 70 THEN 5 ELSE 0 END"

SEVERITY = f"5 + {condition_points('weather_main')} + {_WIND_POINTS} + {_CLOUD_POINTS}"

DELAY_BUCKET = """CASE WHEN delay_minutes < 15 THEN 'On-time' WHEN delay_minutes < 30 THEN '15–29'
                       WHEN delay_minutes < 60 THEN '30–59' ELSE '60+' END"""

WIND_BAND = """CASE WHEN wind_speed IS NULL OR NOT isfinite(wind_speed) THEN 'unknown'
                    WHEN wind_speed < 7 THEN '<7' WHEN wind_speed < 10 THEN '7-10'
                    WHEN wind_speed < 14 THEN '10-14' ELSE '14+' END"""

NEWEST_FIRST = "fetched_at DESC, forecast_id DESC, hour_pos DESC"


def with_airport(rows_sql: str) -> str:
    """Return SQL that adds ``airport_code`` to ``rows_sql`` by joining on coordinates."""
    return f"""
    SELECT r.*, coalesce(s.code, 'UNK') AS airport_code
    FROM ({rows_sql}) r
    LEFT JOIN (SELECT lat, lon, min(airport_code) AS code FROM airports
               WHERE NOT isnan(lat) AND NOT isnan(lon) GROUP BY ALL) s
           ON r.lat = s.lat AND r.lon = s.lon"""


def with_scores(rows_sql: str) -> str:
    """Return SQL that adds noise and scores to ``rows_sql``, which must include ``airport_code``."""
    micros_hex = "printf('%016x', epoch_us(obs_time_utc))"
    little_endian = " || ".join(
        f"substr({micros_hex}, {15 - 2 * byte}, 2)" for byte in range(8)
    )
    hashed = """SELECT DISTINCT airport_code, obs_time_utc, weather_main, 42::UHUGEINT AS h
                FROM given"""
    for hex_bytes in ("hex(airport_code)", little_endian, "hex(weather_main)"):
        hashed = _update_xxh64(hashed, hex_bytes)
    signed_hash = f"h::HUGEINT - IF(h::HUGEINT >= {1 << 63}, {1 << 64}, 0)"
    return f"""
    WITH given AS MATERIALIZED ({rows_sql})
    SELECT *, delay_minutes >= 15 AS is_delayed, {DELAY_BUCKET} AS delay_bucket,
           'simulated' AS delay_source
    FROM (SELECT g.*, ((({signed_hash}) % 100 + 100) % 100)::INT AS noise,
                 noise // 8 + severity_score // 2 AS delay_minutes
          FROM (SELECT *, {SEVERITY} AS severity_score FROM given) g
          JOIN ({hashed}) k ON g.airport_code = k.airport_code
                           AND g.obs_time_utc IS NOT DISTINCT FROM k.obs_time_utc
                           AND g.weather_main IS NOT DISTINCT FROM k.weather_main)"""


def explode_documents(files_sql: str) -> str:
    """Return SQL for one row per ``document`` in files holding an object or an array of objects."""
    return f"""
    SELECT * EXCLUDE (content, items), unnest(range(len(items)))::INT AS doc_pos,
           unnest(items) AS document
    FROM (SELECT *, CASE WHEN NOT json_valid(content) THEN NULL
                         WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]')
                         ELSE [content::JSON] END AS items
          FROM ({files_sql}))
    WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN items])"""


def explode_hourly_entries(files_sql: str) -> str:
    """Return SQL that explodes ``files_sql`` into one row per hourly ``entry``."""
    return f"""
    SELECT * EXCLUDE (hourly), unnest(range(len(hourly)))::INT AS hour_pos, unnest(hourly) AS entry
    FROM (SELECT * EXCLUDE (document), {json_number("document", "lat")} AS lat,
                 {json_number("document", "lon")} AS lon, document ->> '$.timezone' AS timezone,
                 json_extract(document, '$.hourly[*]') AS hourly
          FROM ({explode_documents(files_sql)}))"""


def flatten_readings(files_sql: str) -> str:
    """Return SQL that flattens ``files_sql`` into one row of readings per hourly entry."""
    return f"""
    SELECT * EXCLUDE (entry), {json_number("entry", "temp")} AS temp_c,
           {json_number("entry", "feels_like")} AS feels_like_c,
           try_cast(trunc({json_number("entry", "humidity")}) AS INT) AS humidity,
           {json_number("entry", "wind_speed")} AS wind_speed,
           try_cast(trunc({json_number("entry", "clouds")}) AS INT) AS clouds,
           entry ->> '$.weather[0].main' AS weather_main,
           entry ->> '$.weather[0].description' AS weather_description,
           to_timestamp({json_number("entry", "dt")}) AS obs_time_utc, 'real_api' AS data_source
    FROM ({explode_hourly_entries(files_sql)})"""


def curated(files_sql: str) -> str:
    """Return SQL for the hourly rows of ``files_sql`` with airport codes and scores."""
    return with_scores(with_airport(flatten_readings(files_sql)))


def pair_early_and_final(rows_sql: str, column: str) -> str:
    """Return SQL pairing the day-ahead and final ``column`` for each airport hour that has both."""
    return f"""
    WITH newest AS (
        SELECT *, epoch_us(hour_utc) - epoch_us(fetched_at) >= 86400000000 AS is_early
        FROM ({rows_sql})
        QUALIFY row_number() OVER (PARTITION BY airport_code, hour_utc, is_early
                                   ORDER BY {NEWEST_FIRST}) = 1)
    SELECT airport_code, hour_utc, e.{column} AS early, f.{column} AS final
    FROM newest e JOIN newest f USING (airport_code, hour_utc)
    WHERE e.is_early AND NOT f.is_early"""


SELECTED_FILE_ROWS = """
SELECT * FROM landing_files
WHERE starts_with(path, 'raw/onecall/') AND ends_with(lower(path), '.json') AND content != ''"""

CALL_ROWS = """
SELECT DISTINCT *, CASE WHEN http_status IS NULL THEN 'no_answer'
                        WHEN http_status >= 400 THEN 'http_error'
                        WHEN json_valid(body) THEN 'served' ELSE 'bad_body' END AS outcome
FROM api_responses"""

SCORED_HOUR_ROWS = with_scores(with_airport("FROM weather_hours"))

AIRPORT_HOUR_ROWS = f"""
SELECT DISTINCT *, {utc_hour("obs_time_utc")} AS hour_utc
FROM ({with_airport("FROM weather_hours")})
WHERE airport_code != 'UNK' AND obs_time_utc IS NOT NULL"""

LATEST_FORECAST_ROWS = f"""
SELECT *, count(*) OVER (PARTITION BY airport_code, hour_utc) AS candidate_count
FROM ({AIRPORT_HOUR_ROWS})
QUALIFY row_number() OVER (PARTITION BY airport_code, hour_utc ORDER BY {NEWEST_FIRST}) = 1"""

FLATTEN_HOURLY = (
    f"SELECT * EXCLUDE (modified_at) FROM ({flatten_readings(SELECTED_FILE_ROWS)})"
)

AIRPORT_LOOKUP = f"""
SELECT forecast_id, hour_pos, lat, lon, airport_code FROM ({with_airport("FROM weather_hours")})"""

SCORE_SEVERITY = f"""
SELECT forecast_id, hour_pos, {condition_points("weather_main")} AS condition_points,
       {_WIND_POINTS} AS wind_points, {_CLOUD_POINTS} AS cloud_points, {SEVERITY} AS severity_score
FROM weather_hours"""

SCORE_DELAYS = f"""
SELECT forecast_id, hour_pos, airport_code, noise, severity_score, delay_minutes, is_delayed,
       delay_bucket, delay_source
FROM ({SCORED_HOUR_ROWS})"""

CAP_TO_TARGET = """
SELECT *, 'real_api' AS data_source FROM weather_hours
QUALIFY row_number() OVER (ORDER BY forecast_id, hour_pos) <= count(*) OVER () // 2"""

LATEST_FORECAST_PER_HOUR = f"""
SELECT airport_code, hour_utc, forecast_id, hour_pos, fetched_at, temp_c, wind_speed, clouds,
       weather_main, candidate_count
FROM ({LATEST_FORECAST_ROWS})"""
