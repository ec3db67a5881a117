"""Deduplicate overlapping forecasts for the same airport and hour.

Each task deduplicates locally first, so even an hour with millions of forecasts sends only one
row per task to the final stage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    floor,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from gustline.functions.clock import MICROS_PER_SECOND, SECONDS_PER_DAY, hour_number
from gustline.operators.airports import read_airport_hours
from gustline.session import shuffle_partitions

AIRPORT_HOUR_KEY = ["airport_code", "hour_utc"]

# Columns that order forecasts by recency, most significant first.
RECENCY_COLUMNS = ("fetched_at", "forecast_id", "hour_pos")

FORECAST_SUMMARY_COLUMNS = (
    "forecast_id",
    "hour_pos",
    "fetched_at",
    "temp_c",
    "wind_speed",
    "clouds",
    "weather_main",
)

# Longer spans barely improve compression and would increase partition skew for busy airports.
SPAN_HOURS = 8
# Maximum partition count at which Spark streams shuffle writes without buffering rows in memory.
_STREAMED_PARTITIONS = 200


def repartition_by_airport_hour(hours: DataFrame, in_spans: bool = False) -> DataFrame:
    """Rebalance rows by airport and hour into partitions of the session's advisory size.

    Partitions on a hash of the key, since Spark would not split a skewed key that a later step
    groups by.

    ``in_spans`` partitions by airport and span of ``SPAN_HOURS`` instead, which Spark can also
    split. Rows then need no hash column, and adjacent hours of a forecast, which share most
    values, are compressed together. A partition of the same size may thus hold twice the rows.
    """
    if not in_spans:
        hashed = hours.withColumn("_share", xxhash64(*AIRPORT_HOUR_KEY))
        return hashed.hint("rebalance", "_share").drop("_share")
    spans = hours.withColumn("_span", floor(hour_number("hour_utc") / SPAN_HOURS))
    # Coalescing small partitions is free, but splitting a large one scatters an hour's forecasts.
    num_partitions = max(shuffle_partitions(hours.sparkSession), _STREAMED_PARTITIONS)
    return spans.hint("rebalance", num_partitions, "airport_code", "_span").drop(
        "_span"
    )


def newest_rows(hours: DataFrame, in_spans: bool = False) -> DataFrame:
    """Return the latest row for each airport and hour.

    ``in_spans`` is passed to ``repartition_by_airport_hour``. Each task sorts a balanced partition
    and emits only its latest row per key. Without rebalancing, a task would sort a whole file
    split, which is many times larger in memory than in Parquet.
    """
    recency_window = Window.partitionBy(*AIRPORT_HOUR_KEY).orderBy(
        *map(desc, RECENCY_COLUMNS)
    )
    ranked = repartition_by_airport_hour(hours, in_spans).withColumn(
        "_rank", row_number().over(recency_window)
    )
    return ranked.filter("_rank = 1").drop("_rank")


def latest_struct(columns: Sequence[str], condition: Column | None = None) -> Column:
    """Aggregate the latest row's ``columns`` into a struct, filtering by ``condition`` if given."""
    row = struct(
        *RECENCY_COLUMNS, *(name for name in columns if name not in RECENCY_COLUMNS)
    )
    return F.max(row if condition is None else when(condition, row))


def get_latest_forecasts(
    hours: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row's ``columns`` and ``aggregates`` over all rows, per airport and hour."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped = hours.groupBy(*AIRPORT_HOUR_KEY).agg(
        latest_struct(columns).alias("newest"), *agg_exprs
    )
    return grouped.select(
        *AIRPORT_HOUR_KEY, *(f"newest.{name}" for name in columns), *aggregates
    )


def pair_early_and_final(hours: DataFrame, column: str) -> DataFrame:
    """Pair the day-ahead and final forecasts for each airport and hour that has both.

    ``early`` is ``column`` from the latest row fetched at least 24 hours before the hour begins,
    and ``final`` is ``column`` from the latest row fetched after that cutoff.
    """
    lead_time_micros = unix_micros("hour_utc") - unix_micros("fetched_at")
    is_early = lead_time_micros >= SECONDS_PER_DAY * MICROS_PER_SECOND
    return (
        hours.groupBy(*AIRPORT_HOUR_KEY)
        .agg(
            latest_struct([column], is_early).alias("early"),
            latest_struct([column], ~is_early).alias("final"),
        )
        .filter("early IS NOT NULL AND final IS NOT NULL")
        .selectExpr(
            *AIRPORT_HOUR_KEY, f"early.{column} AS early", f"final.{column} AS final"
        )
    )


def latest_forecast_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast and the number of distinct candidates per airport and hour."""
    forecasts = read_airport_hours(spark, data_dir).select(
        *AIRPORT_HOUR_KEY, *FORECAST_SUMMARY_COLUMNS
    )
    return get_latest_forecasts(
        forecasts.distinct(), FORECAST_SUMMARY_COLUMNS, candidate_count=count("*")
    )
