"""Date and time expressions that are independent of the session time zone.

``date_trunc`` and ``to_date`` use the session time zone. These functions use epoch arithmetic
instead, so their results are the same in every session.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_replace,
    replace,
    timestamp_seconds,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000

# Inclusive range of epoch seconds covering the years 1 to 9999.
_CALENDAR_RANGE = (-62_135_596_800, 253_402_300_799)

# IANA names missing from the JVM's zone list, mapped to listed zones with the same rules.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    return when(seconds.between(*_CALENDAR_RANGE), timestamp_seconds(seconds))


def hour_number(timestamp: Column | str) -> Column:
    """Return whole hours since the epoch. Consecutive UTC hours have consecutive numbers."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def hour_start(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of the given epoch hour."""
    return timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return hour_start(hour_number(timestamp))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_stamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYYMMDD_HHMMSS`` in UTC, dropping fractional seconds."""
    second_of_day = pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))
    return format_string(
        "%s_%02d%02d%02d",
        replace(utc_date(timestamp).cast("string"), lit("-")),
        floor(second_of_day / SECONDS_PER_HOUR),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )


def from_utc_stamp(text: Column) -> Column:
    """Parse a ``YYYYMMDD_HHMMSS`` string as a UTC timestamp, returning null if it is invalid."""
    iso = regexp_replace(
        text, r"^(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z"
    )
    return when(text.rlike(r"^(?!0000)\d{8}_\d{6}\z"), iso.try_cast("timestamp"))


def local_hour(spark: SparkSession, ts_col: str, tz_col: str) -> Column:
    """Return the local hour (0..23) of ``ts_col`` in the time zone given by ``tz_col``.

    Returns null unless the zone is an exact IANA name. Spark would otherwise also accept offsets
    and abbreviations, and fail the job on anything else.
    """
    java = spark._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    zones_sql = ", ".join(
        f"'{name}'" for name in sorted(zone_ids) if not name.startswith("SystemV/")
    )
    aliases_sql = " ".join(
        f"WHEN {tz_col} = '{a}' THEN '{name}'" for a, name in _ZONE_ALIASES.items()
    )
    valid_zone = expr(
        f"CASE WHEN {tz_col} IN ({zones_sql}) THEN {tz_col} {aliases_sql} END"
    )
    return pmod(hour_number(from_utc_timestamp(ts_col, valid_zone)), lit(24)).cast(
        "int"
    )
