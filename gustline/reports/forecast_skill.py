"""Reports on the accuracy of forecasts, which curation treats as observations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    sequence,
    when,
)

from gustline.functions import scoring as rules
from gustline.functions.clock import SECONDS_PER_HOUR
from gustline.functions.numeric import finite_or_null
from gustline.operators.airports import POSITION_COLUMNS, read_airport_hours
from gustline.operators.documents import (
    explode_documents,
    explode_hourly_entries,
    parse_documents,
)
from gustline.operators.forecasts import pair_early_and_final
from gustline.operators.joins import fits_broadcast, lookup_join
from gustline.operators.resize import WIND_JITTER
from gustline.operators.scoring import read_scored_hours, with_scores
from gustline.schema import CURRENT_DOCUMENT_SCHEMA
from gustline.sources.landing import read_selected_files
from gustline.sources.workspace import materialize

_MEASURES = ("temp", "wind_speed")
_SITE_HOUR_KEY = [*POSITION_COLUMNS, "hour"]


def _extract_readings(df: DataFrame, entry: Column, *extra_columns: str) -> DataFrame:
    """Extract position, UTC hour and finite measures, dropping rows missing a position or time."""
    return df.select(
        *extra_columns,
        *POSITION_COLUMNS,
        floor(entry["dt"] / SECONDS_PER_HOUR).alias("hour"),
        *(finite_or_null(entry[measure]).alias(measure) for measure in _MEASURES),
    ).dropna(subset=_SITE_HOUR_KEY)


def compute_error_by_lead(files: DataFrame) -> DataFrame:
    """Compute the temperature and wind forecast error by lead time in hours.

    The observed value is the mean of the ``current`` readings for the same position and hour.
    These are extracted in a cheap first pass that skips parsing the forecasts.
    """
    current = _extract_readings(
        explode_documents(parse_documents(files, CURRENT_DOCUMENT_SCHEMA)),
        col("current"),
    )
    observed = current.groupBy(*_SITE_HOUR_KEY).agg(
        *(avg(m).alias(f"seen_{m}") for m in _MEASURES)
    )
    forecast = _extract_readings(
        explode_hourly_entries(parse_documents(files)), col("entry"), "hour_pos"
    )
    observed = materialize(observed, "observed")
    if not fits_broadcast(observed):
        # The join counts its keys first, so materialize to avoid parsing the JSON twice.
        forecast = materialize(forecast, "forecast")

    stack_args = ", ".join(
        f"'{measure}', {measure}, seen_{measure}" for measure in _MEASURES
    )
    return (
        lookup_join(forecast, observed, _SITE_HOUR_KEY)
        .selectExpr(
            "hour_pos AS lead_hours",
            f"stack({len(_MEASURES)}, {stack_args}) AS (measure, forecast, observed)",
        )
        .filter("forecast IS NOT NULL AND observed IS NOT NULL")
        .groupBy("measure", "lead_hours")
        .agg(
            count("*").alias("pair_count"),
            avg("forecast").alias("mean_forecast"),
            avg("observed").alias("mean_observed"),
            expr("avg(abs(forecast - observed))").alias("mean_abs_error"),
        )
    )


def compute_warning_skill(airport_hours: DataFrame) -> DataFrame:
    """Compute each airport's confusion matrix of day-ahead versus final delay forecasts.

    ``airport_hours`` is the output of ``to_airport_hours``.
    """
    return (
        pair_early_and_final(with_scores(airport_hours), "is_delayed")
        .groupBy("airport_code")
        .agg(
            expr("count(*) AS hour_count"),
            expr("count_if(early AND final) AS hits"),
            expr("count_if(NOT early AND final) AS misses"),
            expr("count_if(early AND NOT final) AS false_alarms"),
            expr("count_if(NOT early AND NOT final) AS quiet_hours"),
        )
        .withColumn("hit_rate", expr("try_divide(hits, hits + misses)"))
    )


def simulate_wind_scenarios(
    scored: DataFrame, max_shift: int = WIND_JITTER
) -> DataFrame:
    """Recompute each airport's delays for every integer wind shift within +/- ``max_shift`` m/s."""
    wind, delay = col("wind_speed"), col("delay")
    shifted = wind + col("wind_shift")
    severity = col("windless") + rules.wind_points(
        when(shifted < 0, 0.0).otherwise(shifted)
    )
    return (
        scored.withColumn("windless", col("severity_score") - rules.wind_points(wind))
        .withColumn("wind_shift", explode(sequence(lit(-max_shift), lit(max_shift))))
        .withColumn("delay", rules.delay_minutes(col("noise"), severity))
        .groupBy("airport_code", "wind_shift")
        .agg(
            count("*").alias("row_count"),
            count_if(rules.is_delayed(delay)).alias("delayed_count"),
            F.sum(delay).alias("total_delay"),
            count_if(rules.delay_bucket(delay) != col("delay_bucket")).alias(
                "changed_count"
            ),
        )
    )


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly forecasts with later observations, by lead time."""
    return compute_error_by_lead(read_selected_files(spark, data_dir))


def day_ahead_warning_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the day-ahead forecast predicted each airport's delays."""
    return compute_warning_skill(read_airport_hours(spark, data_dir))


def wind_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each airport's delays to small changes in wind speed."""
    return simulate_wind_scenarios(read_scored_hours(spark, data_dir))
