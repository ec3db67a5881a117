"""Explicit schemas and label constants. Types are never inferred from the data."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Labels stored in data_source, delay_source and airport_code.
REAL = "real_api"
SYNTHETIC = "synthetic"
SIMULATED = "simulated"
UNKNOWN_AIRPORT = "UNK"

# Condition names used by the weather API.
CONDITIONS = (
    "Clear",
    "Clouds",
    "Drizzle",
    "Rain",
    "Snow",
    "Thunderstorm",
    "Fog",
    "Mist",
    "Haze",
    "Squall",
)

# Plausible (min, max) ranges for readings, in degrees Celsius, m/s and percent respectively.
PLAUSIBLE_TEMPERATURE = (-90, 60)
PLAUSIBLE_WIND = (0, 60)
PLAUSIBLE_PERCENTAGE = (0, 100)


def _struct_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_READING_FIELDS = _struct_fields(
    lat=DoubleType(),
    lon=DoubleType(),
    timezone=StringType(),
    temp_c=DoubleType(),
    feels_like_c=DoubleType(),
    humidity=IntegerType(),
    wind_speed=DoubleType(),
    clouds=IntegerType(),
    weather_main=StringType(),
    weather_description=StringType(),
    obs_time_utc=TimestampType(),
)

SERVING_SCHEMA = StructType(
    _READING_FIELDS
    + _struct_fields(
        data_source=StringType(),
        airport_code=StringType(),
        severity_score=IntegerType(),
        delay_minutes=IntegerType(),
        is_delayed=BooleanType(),
        delay_bucket=StringType(),
        delay_source=StringType(),
    )
)
SERVING_COLUMNS = tuple(SERVING_SCHEMA.fieldNames())

AIRPORTS_SCHEMA = StructType(
    _struct_fields(airport_code=StringType(), lat=DoubleType(), lon=DoubleType())
)

RESPONSES_SCHEMA = StructType(
    _struct_fields(
        fetch_id=LongType(),
        airport_code=StringType(),
        fetched_at=TimestampType(),
        http_status=IntegerType(),
        body=StringType(),
    )
)

RAW_FILES_SCHEMA = StructType(
    _struct_fields(path=StringType(), modified_at=TimestampType(), content=StringType())
)

FORECAST_HOURS_SCHEMA = StructType(
    _struct_fields(
        forecast_id=LongType(), hour_pos=IntegerType(), fetched_at=TimestampType()
    )
    + _READING_FIELDS
)

SNAPSHOTS_SCHEMA = StructType(
    _struct_fields(run_ts=StringType()) + SERVING_SCHEMA.fields
)

# The API may serialize the same value as 80 or 80.0, so all numbers are read as doubles.
_CONDITION_SCHEMA = StructType(
    _struct_fields(main=StringType(), description=StringType())
)
_ENTRY_SCHEMA = StructType(
    _struct_fields(
        dt=DoubleType(),
        temp=DoubleType(),
        feels_like=DoubleType(),
        humidity=DoubleType(),
        wind_speed=DoubleType(),
        clouds=DoubleType(),
        weather=ArrayType(_CONDITION_SCHEMA),
    )
)

# Two projections of a weather document: the hourly forecast and the reading at request time.
FORECAST_DOCUMENT_SCHEMA = StructType(
    _struct_fields(
        lat=DoubleType(),
        lon=DoubleType(),
        timezone=StringType(),
        hourly=ArrayType(_ENTRY_SCHEMA),
    )
)
CURRENT_DOCUMENT_SCHEMA = StructType(
    _struct_fields(lat=DoubleType(), lon=DoubleType(), current=_ENTRY_SCHEMA)
)


class MissingColumnsError(ValueError):
    """Raised when data for a snapshot or the serving table is missing serving columns."""


def require_serving_columns(df: DataFrame) -> None:
    """Raise ``MissingColumnsError`` unless ``df`` has every serving column."""
    missing = [name for name in SERVING_COLUMNS if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing serving columns: {', '.join(missing)}")


def cast_to_serving_schema(df: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns``, then the serving columns by name, cast to their declared types."""
    require_serving_columns(df)
    casts = [
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in SERVING_SCHEMA
    ]
    return df.selectExpr(*leading_columns, *casts)
