"""Scoring rules that derive a severity score and a simulated delay from hourly weather."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, pmod, when, xxhash64

from gustline.functions.numeric import is_finite

# Severity points: a base score, points per exact condition name, and (lower bound, points)
# thresholds for wind speed in m/s and cloud cover in percent.
BASE_POINTS = 5
CONDITION_POINTS = {
    "Thunderstorm": 45,
    "Snow": 35,
    "Rain": 25,
    "Fog": 18,
    "Drizzle": 15,
}
WIND_POINTS = ((14, 30), (10, 18), (7, 8))
CLOUD_POINTS = ((90, 10), (70, 5))

# Delay: one minute per two severity points, plus one per eight points of noise in 0..99.
SEVERITY_PER_MINUTE = 2
NOISE_PER_MINUTE = 8
NOISE_LEVELS = 100
MAX_NOISE_MINUTES = (NOISE_LEVELS - 1) // NOISE_PER_MINUTE
DELAYED_FROM_MINUTES = 15

# Dashboard labels as (lower bound, label). Delay buckets use en dashes; wind bands use hyphens.
DELAY_BUCKETS = ((60, "60+"), (30, "30–59"), (15, "15–29"))
ON_TIME = "On-time"
WIND_BANDS = ((14, "14+"), (10, "10-14"), (7, "7-10"))
CALM_WIND_BAND = "<7"


def _first_match(
    cases: Iterable[tuple[Column, int | str]], default: int | str
) -> Column:
    first, *rest = cases
    case_expr = when(*first)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def _map_thresholds(
    value: Column, thresholds: Iterable[tuple[int, int | str]], default: int | str
) -> Column:
    return _first_match(
        ((value >= bound, result) for bound, result in thresholds), default
    )


def condition_points(condition: Column) -> Column:
    """Score a weather condition by exact name. Unknown names and null score 0."""
    return _first_match(
        ((condition == name, p) for name, p in CONDITION_POINTS.items()), 0
    )


def wind_points(wind_speed: Column) -> Column:
    """Score wind speed. Null scores 0; NaN compares above every number and scores the maximum."""
    return _map_thresholds(wind_speed, WIND_POINTS, 0)


def cloud_points(clouds: Column) -> Column:
    """Score cloud cover. Null scores 0."""
    return _map_thresholds(clouds, CLOUD_POINTS, 0)


def severity_score(condition: Column, wind_speed: Column, clouds: Column) -> Column:
    """Compute the weather severity score, from 5 to 90. Never null."""
    points = (
        condition_points(condition) + wind_points(wind_speed) + cloud_points(clouds)
    )
    return points + BASE_POINTS


def delay_noise(airport_code: Column, obs_time: Column, condition: Column) -> Column:
    """Simulate non-weather delay causes as noise in 0..99, using a hash for reproducibility."""
    return pmod(xxhash64(airport_code, obs_time, condition), lit(NOISE_LEVELS)).cast(
        "int"
    )


def weather_minutes(severity: Column) -> Column:
    """Compute the weather component of the delay, in minutes."""
    return floor(severity / SEVERITY_PER_MINUTE)


def delay_minutes(noise: Column, severity: Column) -> Column:
    """Compute the simulated delay, from 2 to 57 minutes."""
    return (floor(noise / NOISE_PER_MINUTE) + weather_minutes(severity)).cast("int")


def is_delayed(delay: Column) -> Column:
    """Check whether a delay is at least ``DELAYED_FROM_MINUTES``."""
    return delay >= DELAYED_FROM_MINUTES


def delay_bucket(delay: Column) -> Column:
    """Map a delay to its dashboard label."""
    return _map_thresholds(delay, DELAY_BUCKETS, ON_TIME)


def wind_band(wind_speed: Column) -> Column:
    """Map a wind speed to its dashboard label, or 'unknown' if null or non-finite."""
    return when(
        is_finite(wind_speed), _map_thresholds(wind_speed, WIND_BANDS, CALM_WIND_BAND)
    ).otherwise("unknown")
