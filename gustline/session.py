"""Spark session settings. Jobs run in any session; these only improve speed or reduce noise."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# With Spark's default file open cost of 4 MB, a task would get only 32 raw files of 10 KB each.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": str(32 << 10)}

RECOMMENDED_SETTINGS = {
    **SMALL_FILE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has row-group statistics, so time filters skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording Python call sites costs a dozen JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master."""
    return SparkSession.builder.appName("gustline").config(map=RECOMMENDED_SETTINGS)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Return a session with ``settings``, cloning if needed, for plans that execute later."""
    if all(spark.conf.get(key, None) == value for key, value in settings.items()):
        return spark
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session
