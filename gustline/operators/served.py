"""Serving table filters shared by several reports and models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gustline.functions.clock import hour_number
from gustline.schema import REAL, UNKNOWN_AIRPORT


def real_rows(serving_df: DataFrame) -> DataFrame:
    """Keep rows from the weather service, excluding synthetic copies."""
    return serving_df.filter(col("data_source") == REAL)


def filter_known_airports(serving_df: DataFrame) -> DataFrame:
    """Keep rows whose coordinates matched an airport."""
    return serving_df.filter(col("airport_code") != UNKNOWN_AIRPORT)


def with_hour(serving_df: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp and add the UTC ``hour`` number."""
    return serving_df.filter("obs_time_utc IS NOT NULL").withColumn(
        "hour", hour_number("obs_time_utc")
    )


def filter_real_airport_hours(serving_df: DataFrame) -> DataFrame:
    """Keep real rows with a known airport and a timestamp, and add the UTC ``hour`` number."""
    return with_hour(filter_known_airports(real_rows(serving_df)))
