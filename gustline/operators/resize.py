"""Resize an hourly table to an exact row count by downsampling or adding synthetic copies.

Each row's ``row_id`` breaks ties in the sort order and seeds the jitter of its copies, so the
result is deterministic regardless of partitioning and task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from gustline.functions.numeric import deterministic_uniform
from gustline.operators.airports import with_airport
from gustline.operators.ranks import build_bottom_n_filter
from gustline.operators.scoring import with_scores
from gustline.schema import REAL, SERVING_COLUMNS, SYNTHETIC, cast_to_serving_schema
from gustline.sources.tables import ROW_ID, read_table, with_row_id

# Maximum jitter in either direction, in °C, m/s and percentage points.
TEMPERATURE_JITTER = 2
WIND_JITTER = 3
HUMIDITY_JITTER = 10
CLOUD_JITTER = 15

# With at least this many copies per row, a shuffle is cheap relative to generating the copies.
_MIN_COPIES_TO_REPARTITION = 8
COPIES_PER_BLOCK = 64
_OUTPUT_ROWS_PER_TASK = 2_000_000

_FORECAST_KEY = ("forecast_id", "hour_pos")

# Sentinel that marks the original row during replication. Copies are numbered from 0.
_ORIGINAL_REP_ID = -1


def _jittered_readings(seed: int) -> dict[str, Column]:
    """Build the jittered readings. Null temperatures stay null; clamping turns other nulls into 0."""
    replica_seed = xxhash64(lit(seed), ROW_ID, "rep_id")

    def sample_uniform(column: str) -> Column:
        return deterministic_uniform(replica_seed, lit(SERVING_COLUMNS.index(column)))

    def jitter(column: str, max_jitter: int) -> Column:
        return col(column) + (sample_uniform(column) * (2 * max_jitter) - max_jitter)

    def jitter_percentage(column: str, max_jitter: int) -> Column:
        value = col(column) + (
            floor(sample_uniform(column) * (2 * max_jitter + 1)) - max_jitter
        )
        return least(greatest(value, lit(0)), lit(100)).cast("int")

    return {
        "temp_c": jitter("temp_c", TEMPERATURE_JITTER),
        "feels_like_c": jitter("feels_like_c", TEMPERATURE_JITTER),
        "wind_speed": greatest(jitter("wind_speed", WIND_JITTER), lit(0.0)),
        "humidity": jitter_percentage("humidity", HUMIDITY_JITTER),
        "clouds": jitter_percentage("clouds", CLOUD_JITTER),
    }


def _explode_copies(
    hours: DataFrame, first_rep_id: Column, last_rep_id: Column, seed: int
) -> DataFrame:
    """Explode each row into one per ``rep_id`` from ``first_rep_id`` through ``last_rep_id``."""
    is_copy = col("rep_id") != _ORIGINAL_REP_ID
    readings = {
        name: when(is_copy, jittered).otherwise(col(name))
        for name, jittered in _jittered_readings(seed).items()
    }
    labels = {
        "data_source": when(is_copy, SYNTHETIC).otherwise(REAL),
        "rep_id": when(is_copy, col("rep_id")),
    }
    exploded = hours.withColumn("rep_id", explode(sequence(first_rep_id, last_rep_id)))
    return exploded.withColumns(readings | labels)


def replicate(hours: DataFrame, copies: int, seed: int = 0) -> DataFrame:
    """Replace each row with ``copies`` jittered rows, numbered by ``rep_id``. Score them afterwards."""
    if copies < 1:
        raise ValueError("copies must be at least 1")
    return _explode_copies(hours, lit(0), lit(copies - 1), seed)


def downsample(
    hours: DataFrame, row_count: int, target: int, order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the lowest ``target`` of ``row_count`` rows by ``order_by``, or a uniform sample if empty."""
    if target < 0:
        raise ValueError("the target must not be negative")
    if target < row_count:
        hours = hours.filter(build_bottom_n_filter(hours, [*order_by, ROW_ID], target))
    return hours.withColumn("data_source", lit(REAL))


def upsample(
    hours: DataFrame,
    row_count: int,
    target: int,
    order_by: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Keep all ``row_count`` rows and add jittered copies to reach ``target`` rows.

    Every row gets the same number of copies, and the lowest rows get one extra to cover the
    remainder. Original rows have a null ``rep_id``. Score the result afterwards.
    """
    if target < row_count:
        raise ValueError("the target must not be below the row count")
    copies_per_row, remainder = (
        divmod(target - row_count, row_count) if row_count else (0, 0)
    )
    extra_copy = build_bottom_n_filter(hours, [*order_by, ROW_ID], remainder).cast(
        "int"
    )
    rows_to_copy = hours.withColumn("_last", extra_copy + (copies_per_row - 1))
    first_rep_id = lit(_ORIGINAL_REP_ID)
    last_rep_id = col("_last")
    if copies_per_row >= _MIN_COPIES_TO_REPARTITION:
        # The fan-out is high, so distribute the copies across the cluster in blocks.
        parallelism = hours.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, math.ceil(target / _OUTPUT_ROWS_PER_TASK))
        block_starts = explode(
            sequence(first_rep_id, last_rep_id, lit(COPIES_PER_BLOCK))
        )
        rows_to_copy = rows_to_copy.withColumn("_first", block_starts).repartition(
            num_partitions, ROW_ID, "_first"
        )
        first_rep_id = col("_first")
        last_rep_id = least(last_rep_id, first_rep_id + (COPIES_PER_BLOCK - 1))
    return _explode_copies(rows_to_copy, first_rep_id, last_rep_id, seed).drop(
        "_first", "_last"
    )


def resize(hours: DataFrame, row_count: int, target: int) -> DataFrame:
    """Downsample or upsample ``row_count`` rows to exactly ``target``. Empty input stays empty."""
    if row_count >= target:
        return downsample(hours, row_count, target)
    return upsample(hours, row_count, target).drop("rep_id")


def jitter_replicas(spark: SparkSession, data_dir: str, copies: int = 3) -> DataFrame:
    """Generate synthetic copies of the hourly rows with jittered readings and recomputed scores."""
    hours = with_row_id(read_table(spark, data_dir, "weather_hours"))
    airport_hours = with_airport(hours, read_table(spark, data_dir, "airports"))
    return cast_to_serving_schema(
        with_scores(replicate(airport_hours, copies)), *_FORECAST_KEY, "rep_id"
    )


def expand_to_target(
    spark: SparkSession, data_dir: str, target: int | None = None
) -> DataFrame:
    """Upsample the hourly table to exactly ``target`` rows (default: 2.5x) and score the result."""
    hours = with_row_id(read_table(spark, data_dir, "weather_hours"))
    row_count = hours.count()
    target = row_count * 5 // 2 if target is None else target
    airport_hours = with_airport(hours, read_table(spark, data_dir, "airports"))
    upsampled = upsample(airport_hours, row_count, target, _FORECAST_KEY)
    return cast_to_serving_schema(with_scores(upsampled), *_FORECAST_KEY, "rep_id")


def cap_to_target(
    spark: SparkSession, data_dir: str, target: int | None = None
) -> DataFrame:
    """Downsample the hourly table to the ``target`` rows with the lowest keys (default: half)."""
    hours = with_row_id(read_table(spark, data_dir, "weather_hours"))
    row_count = hours.count()
    target = row_count // 2 if target is None else target
    return downsample(hours, row_count, target, _FORECAST_KEY).drop(ROW_ID)
