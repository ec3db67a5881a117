"""SCD Type 2 history of the forecast severity per airport hour, for point-in-time queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gustline.operators.airports import to_airport_hours
from gustline.operators.forecasts import AIRPORT_HOUR_KEY, RECENCY_COLUMNS
from gustline.operators.joins import shuffle_join
from gustline.operators.runs import find_value_runs
from gustline.operators.scoring import row_severity
from gustline.sources.tables import read_table
from gustline.sources.versions import VersionStore
from gustline.sources.workspace import new_temp_path


def build_severity_versions(hours: DataFrame, airports: DataFrame) -> DataFrame:
    """Collapse an airport hour's consecutive forecasts with the same severity into one version.

    A version is valid from ``valid_from`` until ``valid_to``, which is null for the current one.
    """
    scored = to_airport_hours(hours, airports).withColumn(
        "severity_score", row_severity()
    )
    return find_value_runs(
        scored, AIRPORT_HOUR_KEY, RECENCY_COLUMNS, "severity_score"
    ).selectExpr(
        *AIRPORT_HOUR_KEY,
        "CAST(run_no AS int) AS version_no",
        "severity_score",
        "starts_at AS valid_from",
        "ends_at AS valid_to",
        "row_count AS forecast_count",
    )


def write_history(
    hours: DataFrame, airports: DataFrame, table: VersionStore
) -> DataFrame:
    """Overwrite ``table`` with the severity history of ``hours`` and read it back."""
    history = build_severity_versions(hours, airports)
    table.write(history)
    return table.read_latest(history.schema)


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at ``as_of``, at most one per airport and hour."""
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of)
    return history.filter((col("valid_from") <= as_of) & not_expired)


def get_revisions_since(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the airport hours whose current severity differs from its value at ``as_of``.

    ``revised_at`` is when the current value took effect; ``revisions`` counts the changes
    since ``as_of``.
    """
    baseline = get_versions_as_of(history, as_of).selectExpr(
        *AIRPORT_HOUR_KEY,
        "severity_score AS severity_then",
        "version_no AS version_then",
    )
    return (
        shuffle_join(baseline, history.filter("valid_to IS NULL"), AIRPORT_HOUR_KEY)
        .filter("severity_score != severity_then")
        .selectExpr(
            *AIRPORT_HOUR_KEY,
            "severity_then",
            "severity_score AS severity_now",
            "valid_from AS revised_at",
            "version_no - version_then AS revisions",
        )
    )


def forecast_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forecast severity history of each airport hour and return the stored table."""
    return write_history(
        read_table(spark, data_dir, "weather_hours"),
        read_table(spark, data_dir, "airports"),
        VersionStore(spark, new_temp_path(spark, "history")),
    )


def forecast_revisions_since(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 10, 29, tzinfo=UTC),
) -> DataFrame:
    """Build the history and return the airport hours whose severity changed since ``as_of``."""
    return get_revisions_since(forecast_version_history(spark, data_dir), as_of)
