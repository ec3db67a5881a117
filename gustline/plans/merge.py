"""Upsert the latest forecasts into the serving table without reprocessing its history."""

import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gustline import schema
from gustline.functions.clock import hour_number
from gustline.operators.airports import to_airport_hours
from gustline.operators.forecasts import newest_rows
from gustline.operators.joins import lookup_join, shuffle_join
from gustline.operators.scoring import with_scores
from gustline.session import session_settings
from gustline.sources.serving import DailyServingTable, ServingTable
from gustline.sources.tables import read_table
from gustline.sources.workspace import new_temp_path, staged

log = logging.getLogger(__name__)

_MERGE_KEY = ["data_source", "airport_code", "hour"]
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@dataclass(frozen=True)
class MergeReport:
    """Counts of updates ``inserted`` or ``matched``, and existing rows ``replaced`` or ``kept``."""

    inserted: int
    matched: int
    replaced: int
    kept: int


def build_serving_updates(hours: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the latest forecast per airport and hour, scored and cast to the serving schema."""
    latest = newest_rows(to_airport_hours(hours, airports), in_spans=True)
    return schema.cast_to_serving_schema(
        with_scores(latest.withColumn("data_source", lit(schema.REAL)))
    )


def _with_merge_key(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", hour_number("obs_time_utc"))


@contextmanager
def _stage_updates(updates: DataFrame) -> Iterator[DataFrame]:
    """Materialize the updates with their merge key, using half the AQE advisory partition size.

    The advisory size is measured in compressed bytes, and forecasts partitioned by time span
    compress much better. At the full size, a task would have up to twice as many rows to sort.
    """
    spark = updates.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    half_size = parse_bytes(spark.conf.get(_ADVISORY_PARTITION_SIZE_CONF)) // 2
    with ExitStack() as stack:
        with session_settings(spark, {_ADVISORY_PARTITION_SIZE_CONF: str(half_size)}):
            staged_updates = stack.enter_context(
                staged(_with_merge_key(updates), "updates")
            )
        yield staged_updates


def merge_updates(table: ServingTable, updates: DataFrame) -> MergeReport:
    """Upsert ``updates``, one per airport and hour, replacing the matching real rows.

    The merge is atomic and idempotent. For a date-partitioned table, only the affected
    partitions are rewritten.
    """
    with _stage_updates(updates) as staged_updates:
        merge_target = table.part_for(staged_updates)
        existing = _with_merge_key(merge_target.read())
        key_counts = existing.groupBy(*_MERGE_KEY).count()
        with staged(
            shuffle_join(key_counts, staged_updates, _MERGE_KEY, "semi"), "matches"
        ) as matches:
            matched, replaced = matches.selectExpr(
                "count(*)", "coalesce(sum(count), 0)"
            ).first()
            unmatched = lookup_join(
                existing, matches.select(*_MERGE_KEY), _MERGE_KEY, "anti"
            )
            merge_target.replace(unmatched.unionByName(staged_updates))
        update_count = staged_updates.count()

    report = MergeReport(
        update_count - matched,
        matched,
        replaced,
        kept=table.read().count() - update_count,
    )
    log.info("merged updates: %s", report)
    return report


def upsert_serving_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest forecasts in ``data_dir`` into its serving table and return the result."""
    table = DailyServingTable(spark, new_temp_path(spark, "serving"))
    table.replace(read_table(spark, data_dir, "served_hours"))
    hours = read_table(spark, data_dir, "weather_hours")
    merge_updates(
        table, build_serving_updates(hours, read_table(spark, data_dir, "airports"))
    )
    return table.read()
