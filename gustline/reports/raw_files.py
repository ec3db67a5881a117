"""Reports on the raw files: selection status, arrival latency and content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    octet_length,
    regexp_extract,
    struct,
    transform,
    unix_seconds,
    when,
)

from gustline.functions.clock import SECONDS_PER_HOUR, from_utc_stamp, utc_date
from gustline.functions.numeric import share_of_group_total
from gustline.functions.scoring import condition_points
from gustline.operators.documents import explode_hourly_entries, parse_documents
from gustline.operators.scoring import score_documents
from gustline.sources.landing import SELECTED, file_status, read_selected_files
from gustline.sources.tables import read_table

_FILE_NAME_PATTERN = r"(?:^|/)([A-Z]+)_([0-9]{8}_[0-9]{6})\.(?i:json)\z"


def describe_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``status`` and ``size_bytes``, and parse standard file names.

    ``name_code`` and ``name_time`` are null unless the file name matches
    ``CODE_YYYYMMDD_HHMMSS.json`` with a valid UTC timestamp.
    """
    name_time = from_utc_stamp(regexp_extract("path", _FILE_NAME_PATTERN, 2))
    name_code = when(
        isnotnull("name_time"), regexp_extract("path", _FILE_NAME_PATTERN, 1)
    )
    return files.withColumn("name_time", name_time).select(
        "path",
        "modified_at",
        file_status(col("path"), col("content")).alias("status"),
        octet_length("content").cast("long").alias("size_bytes"),
        name_code.alias("name_code"),
        "name_time",
    )


def compute_arrival_lateness(files: DataFrame) -> DataFrame:
    """Summarize the arrival latency of selected files, in whole hours, per UTC fetch date.

    The fetch time is parsed from the file name; files with non-standard names are excluded.
    """
    latency_seconds = unix_seconds("modified_at") - unix_seconds("name_time")
    histogram = (
        describe_files(files)
        .filter((col("status") == SELECTED) & isnotnull("name_time"))
        .groupBy(
            utc_date("name_time").alias("fetch_date"),
            greatest(floor(latency_seconds / SECONDS_PER_HOUR), lit(0)).alias("hours"),
        )
        .agg(count("*").alias("files"))
    )
    return histogram.groupBy("fetch_date").agg(
        expr("sum(files) AS file_count"),
        expr("sum(IF(hours >= 1, files, 0)) AS an_hour_late"),
        expr("sum(IF(hours >= 24, files, 0)) AS a_day_late"),
        expr("percentile(hours, 0.99, files) AS p99_hours_late"),
        expr("max(hours) AS max_hours_late"),
    )


def find_overlooked_conditions(files: DataFrame) -> DataFrame:
    """Sum hours and missed points per (first, worst) condition pair whose severity differs."""
    scored_conditions = transform(
        "entry.weather.main",
        lambda main: struct(condition_points(main).alias("points"), main.alias("main")),
    )
    return (
        explode_hourly_entries(parse_documents(files))
        .filter("size(entry.weather) > 1")
        .select(scored_conditions.alias("rated"))
        .selectExpr("get(rated, 0) AS first", "array_max(rated) AS worst")
        .filter("worst.points > first.points")
        .groupBy(
            col("first.main").alias("first_main"), col("worst.main").alias("worst_main")
        )
        .agg(
            count("*").alias("hour_count"),
            expr("sum(worst.points - first.points)").alias("missed_points"),
        )
    )


def compute_raw_delay_distribution(files: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute row count, share, total delay and mean severity per airport and delay bucket."""
    buckets = (
        score_documents(files, airports)
        .groupBy("airport_code", "delay_bucket")
        .agg(
            count("*").alias("row_count"),
            F.sum("delay_minutes").alias("total_delay"),
            avg("severity_score").alias("mean_severity"),
        )
    )
    share = share_of_group_total("row_count", "airport_code").alias("share")
    return buckets.select(
        "airport_code",
        "delay_bucket",
        "row_count",
        share,
        "total_delay",
        "mean_severity",
    )


def select_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw files with their status: selected for curation, or the reason for skipping."""
    return describe_files(read_table(spark, data_dir, "landing_files")).drop(
        "modified_at"
    )


def landing_lateness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late raw files arrive, which indicates how long daily metrics may still change."""
    return compute_arrival_lateness(read_table(spark, data_dir, "landing_files"))


def hidden_weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the severity that is missed because only an hour's first condition is scored."""
    return find_overlooked_conditions(read_selected_files(spark, data_dir))


def raw_to_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's delay distribution from the raw JSON in a single pass."""
    airports = read_table(spark, data_dir, "airports")
    return compute_raw_delay_distribution(
        read_selected_files(spark, data_dir), airports
    )
