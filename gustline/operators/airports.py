"""Match forecasts to airports by the coordinates returned by the weather API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from gustline.functions.clock import truncate_to_utc_hour
from gustline.operators.joins import lookup_join
from gustline.schema import UNKNOWN_AIRPORT
from gustline.sources.tables import read_table

POSITION_COLUMNS = ["lat", "lon"]


def drop_nan_positions(airports_df: DataFrame) -> DataFrame:
    """Drop rows with NaN coordinates, because Spark treats NaN join keys as equal."""
    return airports_df.filter("NOT isnan(lat) AND NOT isnan(lon)")


def sites(airports_df: DataFrame) -> DataFrame:
    """Deduplicate airports by position, keeping the smallest airport code."""
    return (
        drop_nan_positions(airports_df)
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min("airport_code").alias("airport_code"))
    )


def with_airport(hours_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Add ``airport_code`` by exact position, or 'UNK' if unmatched. Keeps each row exactly once."""
    joined_df = lookup_join(
        hours_df, sites(airports_df), POSITION_COLUMNS, "left", bounded_by=airports_df
    )
    airport_code = coalesce("airport_code", lit(UNKNOWN_AIRPORT))
    return joined_df.select(*hours_df.columns, airport_code.alias("airport_code"))


def to_airport_hours(hours_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Add ``airport_code`` and ``hour_utc``, dropping rows with no matching airport or timestamp."""
    timestamped_df = hours_df.filter("obs_time_utc IS NOT NULL").withColumn(
        "hour_utc", truncate_to_utc_hour("obs_time_utc")
    )
    return lookup_join(
        timestamped_df, sites(airports_df), POSITION_COLUMNS, bounded_by=airports_df
    )


def read_airport_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forecasts in ``data_dir`` and apply ``to_airport_hours``."""
    return to_airport_hours(
        read_table(spark, data_dir, "weather_hours"),
        read_table(spark, data_dir, "airports"),
    )


def airport_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the airport for every forecast hour by exact position."""
    hours_df = read_table(spark, data_dir, "weather_hours")
    airports_df = read_table(spark, data_dir, "airports")
    return with_airport(
        hours_df.select("forecast_id", "hour_pos", *POSITION_COLUMNS), airports_df
    )
