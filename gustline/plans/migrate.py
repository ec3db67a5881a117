"""Migrate legacy snapshots written by pandas to the serving schema.

These files store timestamps as timezone-naive nanoseconds, which Spark cannot read as timestamps,
and integers as doubles in any column that contained a null.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnull, zeroifnull
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from gustline import schema
from gustline.session import session_settings
from gustline.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)

_LEGACY_TYPES = {
    "obs_time_utc": LongType(),
    "humidity": DoubleType(),
    "clouds": DoubleType(),
}
_LEGACY_SCHEMA = StructType(
    [
        StructField(f.name, _LEGACY_TYPES.get(f.name, f.dataType))
        for f in schema.SNAPSHOTS_SCHEMA
    ]
)


class RowCountError(RuntimeError):
    """Raised when a migrated snapshot's row count differs from the legacy snapshot's."""


def _convert_legacy_types(legacy: DataFrame) -> DataFrame:
    micros = "(obs_time_utc - pmod(obs_time_utc, 1000)) div 1000"
    return legacy.withColumns(
        {
            "obs_time_utc": expr(f"timestamp_micros({micros})"),
            "humidity": expr("CAST(nanvl(humidity, NULL) AS int)"),
            "clouds": expr("CAST(nanvl(clouds, NULL) AS int)"),
        }
    )


def _count_rows_per_run(snapshots: DataFrame) -> dict[str, int]:
    return dict(snapshots.groupBy("run_ts").count().collect())


def migrate_snapshots(
    spark: SparkSession, legacy_root: str, target_store: SnapshotStore
) -> dict[str, int]:
    """Migrate each ``run_ts=...`` partition of ``legacy_root`` to a new store, keeping its name.

    Legacy files are not modified. Returns row counts per run, reconciled between source and target.
    """
    with session_settings(spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"}):
        legacy = spark.read.schema(_LEGACY_SCHEMA).parquet(legacy_root)
        source_counts = _count_rows_per_run(legacy)
        target_store.import_runs(_convert_legacy_types(legacy))
    target_counts = _count_rows_per_run(target_store.read_all())
    if target_counts != source_counts:
        raise RowCountError(
            f"rows per run were {source_counts} and are now {target_counts}"
        )
    log.info("converted snapshots into %s: %s", target_store.root, target_counts)
    return target_counts


def compute_conversion_totals(snapshots: DataFrame) -> DataFrame:
    """Compute reconciliation metrics for the converted columns, per run and airport."""
    return snapshots.groupBy("run_ts", "airport_code").agg(
        count("*").alias("row_count"),
        count_if(isnull("humidity")).alias("null_humidity"),
        count_if(isnull("clouds")).alias("null_clouds"),
        F.sum(zeroifnull("humidity")).alias("humidity_sum"),
        F.sum(zeroifnull("clouds")).alias("clouds_sum"),
        F.min("obs_time_utc").alias("first_time"),
        F.max("obs_time_utc").alias("last_time"),
    )
