"""Repair data quality issues that have an unambiguous fix, before forecast hours are scored.

Scoring does not clean its input: rounded coordinates match no airport, and 'RAIN' scores no points.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    initcap,
    trim,
    when,
)

from gustline.operators.airports import POSITION_COLUMNS
from gustline.operators.joins import lookup_join
from gustline.reports.spatial import find_nearest_airports
from gustline.schema import CONDITIONS, PLAUSIBLE_TEMPERATURE
from gustline.sources.tables import read_table
from gustline.sources.workspace import new_temp_path, staged

log = logging.getLogger(__name__)

_KELVIN_AT_FREEZING = 273.15

# Maps each repair name to the columns it may change.
_REPAIRS = {
    "position": ("lat", "lon"),
    "condition": ("weather_main",),
    "kelvin": ("temp_c", "feels_like_c"),
}


@dataclass(frozen=True)
class RepairReport:
    """Counts of rows written and of rows changed by each repair type."""

    rows: int
    repaired: dict[str, int]


def _find_position_corrections(hours: DataFrame, airports: DataFrame) -> DataFrame:
    """Map each position slightly offset from an airport to that airport's exact coordinates."""
    airport_positions = airports.selectExpr(
        "airport_code AS nearest_code", "lat AS true_lat", "lon AS true_lon"
    )
    matched = lookup_join(
        find_nearest_airports(hours, airports), airport_positions, ["nearest_code"]
    )
    return matched.select(*POSITION_COLUMNS, "true_lat", "true_lon")


def _kelvin_to_celsius(column: str) -> Column:
    celsius = col(column) - _KELVIN_AT_FREEZING
    return when(celsius.between(*PLAUSIBLE_TEMPERATURE), celsius)


def _column_corrections() -> dict[str, Column]:
    """Return each column's corrected value, null where it is already correct or unrepairable."""
    normalized = initcap(trim("weather_main"))
    return {
        "lat": col("true_lat"),
        "lon": col("true_lon"),
        "weather_main": when(
            normalized.isin(*CONDITIONS) & (normalized != col("weather_main")),
            normalized,
        ),
        **{column: _kelvin_to_celsius(column) for column in _REPAIRS["kelvin"]},
    }


def _apply_repairs(hours: DataFrame, position_corrections: DataFrame) -> DataFrame:
    corrections = _column_corrections()
    applied_repairs = (
        when(coalesce(*(corrections[column] for column in columns)).isNotNull(), name)
        for name, columns in _REPAIRS.items()
    )
    return (
        lookup_join(hours, position_corrections, POSITION_COLUMNS, "left")
        .withColumn("repairs", concat_ws(",", *applied_repairs))
        .withColumns(
            {column: coalesce(expr, column) for column, expr in corrections.items()}
        )
        .select(*hours.columns, "repairs")
    )


def repair_hours(
    hours: DataFrame, airports: DataFrame, repaired_dir: str
) -> RepairReport:
    """Write all rows to a new Parquet directory, with any applied fixes listed in ``repairs``.

    Positions within 5 km of an airport are snapped to the nearest one, weather conditions are
    normalized for case and whitespace, and Kelvin temperatures are converted to Celsius.
    """
    observation = Observation()
    repair_counts = (
        count_if(col("repairs").contains(name)).alias(name) for name in _REPAIRS
    )
    with staged(
        _find_position_corrections(hours, airports), "positions"
    ) as position_corrections:
        repaired = _apply_repairs(hours, position_corrections).observe(
            observation, count("*").alias("rows"), *repair_counts
        )
        repaired.write.parquet(repaired_dir)
    counts = observation.get
    report = RepairReport(counts.pop("rows"), counts)
    log.info("repaired into %s: %s", repaired_dir, report)
    return report


def repair_hourly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hours in ``data_dir`` with positions, conditions and temperatures repaired."""
    repaired_dir = new_temp_path(spark, "repaired-hours")
    hours = read_table(spark, data_dir, "weather_hours")
    repair_hours(hours, read_table(spark, data_dir, "airports"), repaired_dir)
    return spark.read.parquet(repaired_dir)
