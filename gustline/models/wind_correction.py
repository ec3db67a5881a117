"""Per-airport linear bias correction of day-ahead wind forecasts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    first,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from gustline.operators.airports import read_airport_hours
from gustline.operators.forecasts import pair_early_and_final
from gustline.schema import PLAUSIBLE_WIND

MIN_TRAINING_HOURS = 10


def fit_and_evaluate(wind_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Regress ``final`` on ``early`` per airport before ``cutoff`` and compute the MAE on the rest.

    Falls back to the identity with too few training hours or a constant forecast. There is one row
    per airport and hour, so the date range bounds the size of each window partition.
    """
    is_training = col("hour_utc") < cutoff
    early, final = col("early"), col("final")
    train_early = when(is_training, early)
    window = Window.partitionBy("airport_code")
    has_enough_hours = count(train_early).over(window) >= MIN_TRAINING_HOURS
    can_fit = has_enough_hours & (
        F.min(train_early).over(window) < F.max(train_early).over(window)
    )
    coefficients = {
        "slope": when(can_fit, regr_slope(final, train_early).over(window)).otherwise(
            1.0
        ),
        "intercept": when(
            can_fit, regr_intercept(final, train_early).over(window)
        ).otherwise(0.0),
    }
    corrected = greatest(col("intercept") + col("slope") * early, lit(0.0))
    return (
        wind_df.withColumns(coefficients)
        .groupBy("airport_code")
        .agg(
            count_if(is_training).alias("train_count"),
            count_if(~is_training).alias("test_count"),
            *(first(name).alias(name) for name in coefficients),
            avg(when(~is_training, F.abs(early - final))).alias("raw_error"),
            avg(when(~is_training, F.abs(corrected - final))).alias("corrected_error"),
        )
    )


def wind_forecast_correction(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 10, 30, tzinfo=UTC),
) -> DataFrame:
    """Fit each airport's correction on the hours before ``cutoff`` and evaluate it on the rest."""
    wind_df = pair_early_and_final(read_airport_hours(spark, data_dir), "wind_speed")
    is_plausible = col("early").between(*PLAUSIBLE_WIND) & col("final").between(
        *PLAUSIBLE_WIND
    )
    return fit_and_evaluate(wind_df.filter(is_plausible), cutoff)
