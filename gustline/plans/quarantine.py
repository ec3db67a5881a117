"""Data quality checks that quarantine invalid raw files and hourly rows with a failure reason."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, isnull, octet_length, when

from gustline.functions.geo import is_valid_position
from gustline.functions.numeric import is_finite
from gustline.operators.documents import entry_count, has_type_mismatch, parse_documents
from gustline.schema import PLAUSIBLE_PERCENTAGE, PLAUSIBLE_TEMPERATURE
from gustline.sources.counting import RowCounter, write_parquet
from gustline.sources.landing import read_selected_files
from gustline.sources.tables import read_table
from gustline.sources.workspace import new_temp_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuarantineReport:
    """Counts of files or rows that were checked, accepted and quarantined."""

    checked: int
    accepted: int
    faulty: int


def _file_validation_error() -> Column:
    """Return a parsed file's first validation error, or null if it is valid."""
    return (
        when(col("documents").isNull(), "corrupt")
        .when(entry_count() == 0, "no_hours")
        .when(has_type_mismatch(), "wrong_type")
        .when(
            expr("exists(documents, d -> d.lat IS NULL OR d.lon IS NULL)"),
            "no_position",
        )
    )


def quarantine_files(files: DataFrame, quarantine_dir: str) -> QuarantineReport:
    """Copy raw files whose hours curation would drop or corrupt to a new Parquet directory."""
    counter = RowCounter(
        parse_documents(files).select(
            "path",
            _file_validation_error().alias("reason"),
            entry_count().alias("hour_count"),
            octet_length("content").cast("long").alias("size_bytes"),
            "content",
        )
    )
    invalid_count = write_parquet(
        counter.rows.filter("reason IS NOT NULL"), quarantine_dir
    )
    report = QuarantineReport(
        counter.count, counter.count - invalid_count, invalid_count
    )
    log.info("checked raw files: %s", report)
    return report


def hour_validation_errors() -> Column:
    """Return a row's comma-separated validation errors. Null readings are valid; NaN is not."""
    wind = col("wind_speed")
    error_conditions = {
        "no_time": isnull("obs_time_utc"),
        "bad_position": ~is_valid_position(col("lat"), col("lon")),
        "bad_temp": ~col("temp_c").between(*PLAUSIBLE_TEMPERATURE),
        "bad_humidity": ~col("humidity").between(*PLAUSIBLE_PERCENTAGE),
        "bad_wind": (wind < 0) | ~is_finite(wind),
        "bad_clouds": ~col("clouds").between(*PLAUSIBLE_PERCENTAGE),
    }
    return concat_ws(
        ",", *(when(condition, name) for name, condition in error_conditions.items())
    )


def quarantine_hours(
    hours: DataFrame, accepted_dir: str, quarantine_dir: str
) -> QuarantineReport:
    """Split ``hours`` by validity into two new Parquet directories. Invalid rows get ``faults``."""
    validated = hours.withColumn("faults", hour_validation_errors())
    valid_count = write_parquet(
        validated.filter("faults = ''").drop("faults"), accepted_dir
    )
    invalid_count = write_parquet(validated.filter("faults != ''"), quarantine_dir)
    report = QuarantineReport(valid_count + invalid_count, valid_count, invalid_count)
    log.info("checked hours: %s", report)
    return report


def quarantine_bad_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid raw files in ``data_dir`` and list them with their failure reason."""
    quarantine_dir = new_temp_path(spark, "faulty-files")
    quarantine_files(read_selected_files(spark, data_dir), quarantine_dir)
    output_schema = "path string, reason string, hour_count int, size_bytes long"
    return spark.read.schema(output_schema).parquet(quarantine_dir)


def validate_hourly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the forecast hours in ``data_dir`` and list the quarantined rows."""
    accepted_dir = new_temp_path(spark, "hours")
    quarantine_dir = new_temp_path(spark, "faulty-hours")
    quarantine_hours(
        read_table(spark, data_dir, "weather_hours"), accepted_dir, quarantine_dir
    )
    output_schema = "forecast_id long, hour_pos int, faults string"
    return spark.read.schema(output_schema).parquet(quarantine_dir)
