"""The dashboard refresh: small extracts of the serving table, one for each panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from gustline.functions.scoring import wind_band
from gustline.sources.tables import read_table
from gustline.sources.versions import VersionStore
from gustline.sources.workspace import new_temp_path

EXTRACT_SCHEMA = (
    "label string, delay_bucket string, row_count long, delayed_count long, "
    "total_delay long, total_severity long, panel string"
)

_MEASURES = ("row_count", "delayed_count", "total_delay", "total_severity")


def compute_panel_totals(served_hours: DataFrame) -> DataFrame:
    """Aggregate delay totals by panel, label and bucket in a single scan of the table."""
    dimensions = {
        "airport": col("airport_code"),
        "weather": col("weather_main"),
        "wind": wind_band(col("wind_speed")),
    }
    pre_aggregated = served_hours.groupBy(
        "delay_bucket", *(c.alias(panel) for panel, c in dimensions.items())
    ).agg(
        count("*").alias("row_count"),
        count_if("is_delayed").alias("delayed_count"),
        F.sum("delay_minutes").alias("total_delay"),
        F.sum("severity_score").alias("total_severity"),
    )
    return (
        pre_aggregated.unpivot(
            ["delay_bucket", *_MEASURES], list(dimensions), "panel", "label"
        )
        .groupBy("panel", "label", "delay_bucket")
        .agg(*(F.sum(measure).alias(measure) for measure in _MEASURES))
    )


def refresh_extracts(served_hours: DataFrame, extracts: VersionStore) -> str:
    """Atomically replace all extracts and return the directory of ``panel=NAME`` partitions."""
    return extracts.write(compute_panel_totals(served_hours), partition_by=["panel"])


def read_extracts(extracts: VersionStore) -> DataFrame:
    """Read the latest extracts for all panels."""
    return extracts.read_latest(EXTRACT_SCHEMA).select(
        "panel", "label", "delay_bucket", *_MEASURES
    )


def refresh_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delay extracts by airport, weather condition and wind band, and read them back."""
    extracts = VersionStore(spark, new_temp_path(spark, "extracts"))
    refresh_extracts(read_table(spark, data_dir, "served_hours"), extracts)
    return read_extracts(extracts)
