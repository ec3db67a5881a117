"""Hourly time series reports per airport.

Rows are reduced to one per airport and hour before any window function runs, so window partition
size is bounded by the time range rather than by the number of forecasts for a busy airport.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    expr,
    inline,
    isnull,
    lag,
    last,
    lead,
    struct,
    when,
)

from gustline.functions.clock import hour_number, hour_start, local_hour
from gustline.functions.numeric import is_finite, true_rate
from gustline.operators.airports import (
    POSITION_COLUMNS,
    drop_nan_positions,
    read_airport_hours,
)
from gustline.operators.forecasts import newest_rows
from gustline.operators.runs import hour_streak_id
from gustline.operators.scoring import read_scored_hours
from gustline.operators.served import filter_real_airport_hours, with_hour
from gustline.sources.tables import read_table

MAX_FILL_SPAN_HOURS = 12
ROLLING_HOURS = 24


def delay_by_local_hour(scored: DataFrame) -> DataFrame:
    """Aggregate delay by airport and local hour, which is null if the time or zone is missing."""
    hour_of_day = local_hour(scored.sparkSession, "obs_time_utc", "timezone")
    return scored.groupBy("airport_code", hour_of_day.alias("local_hour")).agg(
        count("*").alias("row_count"),
        avg("delay_minutes").alias("mean_delay"),
        true_rate("is_delayed").alias("delayed_rate"),
    )


def _coverage_gap_bounds(covered_hours: DataFrame) -> DataFrame:
    """Return the covered hours ``since`` and ``until`` around each site's gaps; null if unbounded."""
    site_window = Window.partitionBy(*POSITION_COLUMNS).orderBy("hour")
    gap_before = expr("struct(previous AS since, hour AS until)")
    gap_after = expr("struct(hour AS since, next AS until)")
    intervals = when(isnull("next"), array(gap_before, gap_after)).otherwise(
        array(gap_before)
    )
    return (
        covered_hours.withColumn("previous", lag("hour").over(site_window))
        .withColumn("next", lead("hour").over(site_window))
        .select(*POSITION_COLUMNS, inline(intervals))
        .filter("since IS NULL OR until IS NULL OR until - since > 1")
    )


def forecast_gaps(hours: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per airport and run of consecutive hours without a forecast.

    The period spans the first to the last covered hour across all airports. Airports at the same
    position share forecasts, and an airport with no forecasts has one gap over the whole period.
    """
    site_hours = with_hour(hours).select(*POSITION_COLUMNS, "hour").distinct()
    covered_hours = site_hours.join(
        drop_nan_positions(airports), POSITION_COLUMNS, "semi"
    )
    period = covered_hours.selectExpr(
        "struct(min(hour) AS first, max(hour) AS last)"
    ).scalar()
    gaps = (
        airports.join(_coverage_gap_bounds(covered_hours), POSITION_COLUMNS, "left")
        .withColumn("period", period)
        .selectExpr(
            "airport_code",
            "coalesce(since + 1, period.first) AS first",
            "coalesce(until - 1, period.last) AS last",
        )
    )
    return gaps.filter("first <= last").select(
        "airport_code",
        hour_start(col("first")).alias("gap_start"),
        hour_start(col("last")).alias("gap_end"),
        expr("last - first + 1 AS missing_hours"),
    )


def delayed_spells(served: DataFrame) -> DataFrame:
    """Return each airport's runs of consecutive delayed real hours, with length and first peak."""
    delayed_hours = (
        filter_real_airport_hours(served)
        .filter("is_delayed")
        .groupBy("airport_code", "hour")
        .agg(F.max("delay_minutes").alias("delay"))
    )
    return (
        delayed_hours.withColumn("spell", hour_streak_id("airport_code"))
        .groupBy("airport_code", "spell")
        .agg(
            hour_start(F.min("hour")).alias("spell_start"),
            hour_start(F.max("hour")).alias("spell_end"),
            count("*").alias("hour_count"),
            F.max("delay").alias("peak_delay"),
            hour_start(expr("max_by(hour, struct(delay, -hour))")).alias("peak_hour"),
        )
        .drop("spell")
    )


def rolling_delay(served: DataFrame, window_hours: int = ROLLING_HOURS) -> DataFrame:
    """Compute mean real delay, its rolling mean and rolling peak severity per airport and hour.

    Hours are weighted equally regardless of forecast count. Missing hours are not counted as zero.
    """
    hourly = (
        filter_real_airport_hours(served)
        .groupBy("airport_code", "hour")
        .agg(
            avg("delay_minutes").alias("hour_delay"),
            F.max("severity_score").alias("peak"),
        )
    )
    rolling_window = (
        Window.partitionBy("airport_code")
        .orderBy("hour")
        .rangeBetween(1 - window_hours, 0)
    )
    return hourly.select(
        "airport_code",
        hour_start(col("hour")).alias("hour_utc"),
        "hour_delay",
        count("*").over(rolling_window).cast("int").alias("hours_present"),
        avg("hour_delay").over(rolling_window).alias("rolling_delay"),
        F.max("peak").over(rolling_window).alias("rolling_peak"),
    )


def interpolated_winds(
    hours: DataFrame, max_span_hours: int = MAX_FILL_SPAN_HOURS
) -> DataFrame:
    """Estimate wind speed for each airport hour whose latest forecast has no valid value.

    Interpolates linearly between the nearest valid values before and after the hour. The estimate
    is null if they are over ``max_span_hours`` apart. ``hours`` comes from ``to_airport_hours``.
    """
    wind = col("wind_speed")
    valid_reading = when(
        is_finite(wind) & (wind >= 0), struct("hour", wind.alias("wind"))
    )
    series = (
        newest_rows(hours)
        .withColumn("hour", hour_number("hour_utc"))
        .withColumn("usable", valid_reading)
    )
    # Use expanding frames in both directions, as Spark rescans a shrinking frame for every row.
    expanding_window = Window.partitionBy("airport_code").rowsBetween(
        Window.unboundedPreceding, 0
    )
    last_valid = last("usable", ignorenulls=True)
    missing_winds = series.withColumns(
        {
            "before": last_valid.over(expanding_window.orderBy("hour")),
            "after": last_valid.over(expanding_window.orderBy(desc("hour"))),
        }
    ).filter("usable IS NULL")

    span = expr("after.hour - before.hour")
    fraction = expr("hour - before.hour") / span
    estimate = col("before.wind") + expr("after.wind - before.wind") * fraction
    return missing_winds.select(
        "airport_code",
        "hour_utc",
        hour_start(col("before.hour")).alias("before_hour"),
        hour_start(col("after.hour")).alias("after_hour"),
        when(span <= max_span_hours, estimate).alias("filled_wind"),
    )


def local_hour_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airport's delay by local hour of day."""
    return delay_by_local_hour(read_scored_hours(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges for which an airport has no forecast."""
    hours = read_table(spark, data_dir, "weather_hours")
    return forecast_gaps(hours, read_table(spark, data_dir, "airports"))


def delay_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's runs of consecutive delayed hours."""
    return delayed_spells(read_table(spark, data_dir, "served_hours"))


def rolling_delay_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's hourly delay and its 24-hour rolling mean."""
    return rolling_delay(read_table(spark, data_dir, "served_hours"))


def fill_missing_wind(
    spark: SparkSession, data_dir: str, max_span_hours: int = MAX_FILL_SPAN_HOURS
) -> DataFrame:
    """Interpolate missing wind speeds, which would otherwise be scored incorrectly."""
    return interpolated_winds(read_airport_hours(spark, data_dir), max_span_hours)
