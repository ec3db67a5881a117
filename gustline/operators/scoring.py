"""The scoring stage: severity, simulated delay and dashboard labels for every forecast hour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gustline.functions import scoring as rules
from gustline.operators.airports import with_airport
from gustline.operators.documents import flatten, parse_documents
from gustline.schema import SIMULATED
from gustline.sources.tables import read_table

SCORE_COLUMNS = (
    "severity_score",
    "delay_minutes",
    "is_delayed",
    "delay_bucket",
    "delay_source",
)


def row_severity() -> Column:
    """Compute the severity score from a row's weather readings."""
    return rules.severity_score(col("weather_main"), col("wind_speed"), col("clouds"))


def row_noise() -> Column:
    """Compute a row's delay noise.

    It does not depend on numeric readings, so synthetic copies get the same noise as the original.
    """
    return rules.delay_noise(
        col("airport_code"), col("obs_time_utc"), col("weather_main")
    )


def with_scores(hours: DataFrame) -> DataFrame:
    """Add ``noise`` and the five score columns. Requires an ``airport_code`` column."""
    delay = col("delay_minutes")
    return (
        hours.withColumns({"noise": row_noise(), "severity_score": row_severity()})
        .withColumn(
            "delay_minutes", rules.delay_minutes(col("noise"), col("severity_score"))
        )
        .withColumns(
            {
                "is_delayed": rules.is_delayed(delay),
                "delay_bucket": rules.delay_bucket(delay),
                "delay_source": lit(SIMULATED),
            }
        )
    )


def score_documents(
    files: DataFrame, airports: DataFrame, *keep_cols: str
) -> DataFrame:
    """Parse each file's ``content`` into hourly rows with airport code, scores and ``keep_cols``."""
    return with_scores(
        with_airport(flatten(parse_documents(files), *keep_cols), airports)
    )


def read_scored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all forecast hours from ``data_dir`` and add airport codes and scores."""
    hours = read_table(spark, data_dir, "weather_hours")
    return with_scores(with_airport(hours, read_table(spark, data_dir, "airports")))


def score_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's severity score with its condition, wind and cloud components."""
    return read_table(spark, data_dir, "weather_hours").select(
        "forecast_id",
        "hour_pos",
        rules.condition_points(col("weather_main")).alias("condition_points"),
        rules.wind_points(col("wind_speed")).alias("wind_points"),
        rules.cloud_points(col("clouds")).alias("cloud_points"),
        row_severity().alias("severity_score"),
    )


def score_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport, noise, severity, delay, delayed flag and bucket of each forecast hour."""
    scored = read_scored_hours(spark, data_dir)
    return scored.select(
        "forecast_id", "hour_pos", "airport_code", "noise", *SCORE_COLUMNS
    )
