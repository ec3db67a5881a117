"""Dashboard queries over the serving table: delays by airport, weather condition and wind.

Unless noted otherwise, reports include all stored rows, including synthetic rows and duplicates.
Each report aggregates first, then computes ranks and running totals over the aggregated rows.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    grouping_id,
    isnotnull,
    least,
    lit,
    min_by,
    regr_intercept,
    regr_slope,
    row_number,
    try_divide,
    when,
)

from gustline.functions.clock import utc_date
from gustline.functions.numeric import (
    correlation,
    finite_or_null,
    is_finite,
    share_of_group_total,
    true_rate,
    varies,
)
from gustline.functions.scoring import wind_band
from gustline.operators.served import filter_real_airport_hours
from gustline.sources.tables import read_table

MAX_WIND_BIN = 30
DELAY_BIN_MINUTES = 5
WORST_AIRPORT_COUNT = 10


def delay_distribution(served: DataFrame) -> DataFrame:
    """Count rows per airport and stored delay bucket, with their share of the airport's total."""
    return (
        served.groupBy("airport_code", "delay_bucket")
        .agg(count("*").alias("row_count"))
        .withColumn("share", share_of_group_total("row_count", "airport_code"))
    )


def delay_summary(served: DataFrame) -> DataFrame:
    """Return the mean, min, max, median and p90 delay and the delayed rate for each airport.

    Percentiles are exact. Delays are whole minutes, so the percentiles are computed from a small
    per-airport histogram rather than from individual rows.
    """
    histogram_df = served.groupBy("airport_code", "delay_minutes").agg(
        count("*").alias("hours"), count_if("is_delayed").alias("delayed")
    )
    return histogram_df.groupBy("airport_code").agg(
        F.expr("sum(hours) AS row_count"),
        F.expr("sum(delay_minutes * hours) / sum(hours) AS mean_delay"),
        F.expr("min(delay_minutes) AS min_delay"),
        F.expr("max(delay_minutes) AS max_delay"),
        F.expr("percentile(delay_minutes, 0.5, hours) AS median_delay"),
        F.expr("percentile(delay_minutes, 0.9, hours) AS p90_delay"),
        F.expr("sum(delayed) / sum(hours) AS delayed_rate"),
    )


def ranked_conditions(served: DataFrame) -> DataFrame:
    """Rank conditions by total delay, with each one's share and cumulative share of all delay.

    The window is unpartitioned, but its input is only one row per condition (a few dozen rows).
    """
    rank_window = Window.orderBy(desc("total_delay"), asc_nulls_last("weather_main"))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    grand_total = F.sum("total_delay").over(unbounded_window)
    totals_df = served.groupBy("weather_main").agg(
        count("*").alias("row_count"), F.sum("delay_minutes").alias("total_delay")
    )
    return totals_df.withColumns(
        {
            "delay_rank": row_number().over(rank_window),
            "share": try_divide("total_delay", grand_total),
            "cumulative_share": try_divide(
                F.sum("total_delay").over(rank_window), grand_total
            ),
        }
    )


def running_delay(served: DataFrame) -> DataFrame:
    """Return the daily delay and its running total for each condition and UTC day."""
    cumulative_window = Window.partitionBy("weather_main").orderBy("obs_date")
    return (
        served.filter("obs_time_utc IS NOT NULL")
        .groupBy("weather_main", utc_date("obs_time_utc").alias("obs_date"))
        .agg(count("*").alias("row_count"), F.sum("delay_minutes").alias("daily_delay"))
        .withColumn("running_delay", F.sum("daily_delay").over(cumulative_window))
    )


def wind_bands(served: DataFrame) -> DataFrame:
    """Return mean severity and delay per wind speed band, using the wind score's thresholds."""
    return served.groupBy(wind_band(col("wind_speed")).alias("wind_band")).agg(
        count("*").alias("row_count"),
        avg("severity_score").alias("mean_severity"),
        avg("delay_minutes").alias("mean_delay"),
        true_rate("is_delayed").alias("delayed_rate"),
    )


def wind_correlation(served: DataFrame) -> DataFrame:
    """Compute wind correlations and regress delay on wind, per airport and overall (null code)."""
    wind, delay = "wind_speed", "delay_minutes"
    coefficients = {
        "delay_slope": regr_slope(delay, wind),
        "delay_intercept": regr_intercept(delay, wind),
    }
    return (
        served.filter(is_finite(wind))
        .rollup("airport_code")
        .agg(
            count("*").alias("row_count"),
            correlation(wind, "severity_score").alias("severity_corr"),
            correlation(wind, delay).alias("delay_corr"),
            *(
                when(varies(wind), finite_or_null(expr)).alias(name)
                for name, expr in coefficients.items()
            ),
        )
    )


def _unpivot_report(
    name: str, report: DataFrame, label: str, detail: str | None = None
) -> DataFrame:
    measures = [column for column in report.columns if column not in (label, detail)]
    return report.select(
        lit(name).alias("report"),
        col(label).alias("label"),
        (col(detail) if detail else lit(None)).cast("string").alias("detail"),
        *(col(measure).cast("double") for measure in measures),
    ).unpivot(["report", "label", "detail"], measures, "measure", "amount")


def main_figures(served: DataFrame) -> DataFrame:
    """Unpivot and union the six airport, condition and wind reports, with one row per metric.

    ``label`` and ``detail`` hold each report's grouping keys. Rows with null metrics are kept.
    """
    reports = {
        "delay_distribution_by_airport": (
            delay_distribution,
            "airport_code",
            "delay_bucket",
        ),
        "delay_summary_by_airport": (delay_summary, "airport_code"),
        "cumulative_delay_by_weather": (ranked_conditions, "weather_main"),
        "running_delay_by_weather": (running_delay, "weather_main", "obs_date"),
        "wind_band_severity": (wind_bands, "wind_band"),
        "wind_delay_correlation": (wind_correlation, "airport_code"),
    }
    unpivoted_dfs = (
        _unpivot_report(name, report_fn(served), *keys)
        for name, (report_fn, *keys) in reports.items()
    )
    return reduce(DataFrame.union, unpivoted_dfs)


def wind_density(served: DataFrame) -> DataFrame:
    """Count rows per data source in 1 m/s by 5 minute bins, with their share of the wind bin."""
    wind = col("wind_speed")
    wind_bin = floor(least(wind, lit(MAX_WIND_BIN)))
    delay_bin = floor(col("delay_minutes") / DELAY_BIN_MINUTES) * DELAY_BIN_MINUTES
    return (
        served.filter(is_finite(wind) & (wind >= 0))
        .groupBy(
            "data_source",
            wind_bin.cast("int").alias("wind_from"),
            delay_bin.cast("int").alias("delay_from"),
        )
        .agg(
            count("*").alias("row_count"), avg("severity_score").alias("mean_severity")
        )
        .withColumn(
            "share", share_of_group_total("row_count", "data_source", "wind_from")
        )
    )


def filter_cube(served: DataFrame) -> DataFrame:
    """Build a cube of delay totals over airport, condition, UTC day and data source.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1, in that order). The cube
    expands its input 16-fold, so the table is first pre-aggregated at the finest grain.
    """
    dimensions = ("airport_code", "weather_main", "obs_date", "data_source")
    additive_measures = ("row_count", "delayed_count", "total_delay")
    preaggregated_df = (
        served.withColumn("obs_date", utc_date("obs_time_utc"))
        .groupBy(*dimensions)
        .agg(
            count("*").alias("row_count"),
            count_if("is_delayed").alias("delayed_count"),
            F.sum("delay_minutes").alias("total_delay"),
            F.max("severity_score").alias("max_severity"),
        )
    )
    cube_df = preaggregated_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in additive_measures),
        F.max("max_severity").alias("max_severity"),
    )
    return cube_df.select("rolled_up", *dimensions, *additive_measures, "max_severity")


def worst_airports(served: DataFrame, top: int = WORST_AIRPORT_COUNT) -> DataFrame:
    """Return the ``top`` airports per UTC day by mean delay, using only real rows.

    ``top_weather`` is the condition with the highest total delay for that airport and day.
    """
    by_condition_df = (
        filter_real_airport_hours(served)
        .groupBy(
            utc_date("obs_time_utc").alias("obs_date"), "airport_code", "weather_main"
        )
        .agg(count("*").alias("hours"), F.sum("delay_minutes").alias("delay"))
    )
    condition_sort_key = when(
        isnotnull("weather_main"), F.expr("struct(-delay, weather_main)")
    )
    by_airport_df = by_condition_df.groupBy("obs_date", "airport_code").agg(
        F.expr("sum(hours) AS row_count"),
        F.expr("sum(delay) / sum(hours) AS mean_delay"),
        min_by("weather_main", condition_sort_key).alias("top_weather"),
    )
    rank_window = Window.partitionBy("obs_date").orderBy(
        desc("mean_delay"), "airport_code"
    )
    return (
        by_airport_df.withColumn("delay_rank", row_number().over(rank_window))
        .filter(col("delay_rank") <= top)
        .select(
            "obs_date",
            "delay_rank",
            "airport_code",
            "row_count",
            "mean_delay",
            "top_weather",
        )
    )


def delay_distribution_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each airport's served hours across delay buckets."""
    return delay_distribution(read_table(spark, data_dir, "served_hours"))


def delay_summary_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay statistics and the share of delayed hours for each airport."""
    return delay_summary(read_table(spark, data_dir, "served_hours"))


def cumulative_delay_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weather conditions by total delay, with cumulative shares for Pareto analysis."""
    return ranked_conditions(read_table(spark, data_dir, "served_hours"))


def running_delay_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of daily delay for each weather condition."""
    return running_delay(read_table(spark, data_dir, "served_hours"))


def wind_band_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return severity and delay by wind speed band."""
    return wind_bands(read_table(spark, data_dir, "served_hours"))


def wind_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of severity and delay with wind speed, per airport and overall."""
    return wind_correlation(read_table(spark, data_dir, "served_hours"))


def wind_delay_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin wind speed and delay into a 2D histogram that can be plotted at any data size."""
    return wind_density(read_table(spark, data_dir, "served_hours"))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute delay totals for every combination of the dashboard filters."""
    return filter_cube(read_table(spark, data_dir, "served_hours"))


def worst_airports_per_day(
    spark: SparkSession, data_dir: str, top: int = WORST_AIRPORT_COUNT
) -> DataFrame:
    """Rank each day's airports by mean delay, with the condition contributing the most delay."""
    return worst_airports(read_table(spark, data_dir, "served_hours"), top)
