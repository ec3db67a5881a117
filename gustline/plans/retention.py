"""Retention job: expire old snapshots after archiving the real rows found only in them."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when, zeroifnull

from gustline import schema
from gustline.sources.snapshots import SnapshotStore, WorkingSnapshots
from gustline.sources.tables import read_table
from gustline.sources.versions import VersionStore
from gustline.sources.workspace import materialize, new_temp_path

log = logging.getLogger(__name__)

DEFAULT_RETAINED_RUNS = 2


@dataclass(frozen=True)
class RetentionReport:
    """The retained runs, the expired runs and the history table's row count."""

    kept: list[str]
    expired: list[str]
    history_rows: int


def _find_expiring_rows(
    runs: DataFrame, archived: DataFrame, retained_runs: Sequence[str]
) -> DataFrame:
    """Return distinct real rows absent from all retained runs, each with its latest ``run_ts``.

    Grouping matches null to null and NaN to NaN, and pre-aggregates duplicates before its single
    shuffle.
    """
    real_df = runs.filter(col("data_source") == schema.REAL)
    return (
        real_df.withColumn("stays", col("run_ts").isin(*retained_runs))
        .unionByName(archived.withColumn("stays", lit(False)))
        .groupBy(*schema.SERVING_COLUMNS)
        .agg(F.max("run_ts").alias("run_ts"), bool_or("stays").alias("stays"))
        .filter("NOT stays")
        .select(*schema.SNAPSHOTS_SCHEMA.fieldNames())
    )


def save_expiring_rows(
    snapshots: SnapshotStore, history: VersionStore, keep: int = DEFAULT_RETAINED_RUNS
) -> RetentionReport:
    """Archive real rows absent from the latest ``keep`` snapshots, without deleting anything.

    Afterwards, each distinct real row is in either a retained run or the latest version of
    ``history``, never both. Previously archived rows are carried forward, so the call is safe to
    rerun, even after some expired snapshots have been deleted.
    """
    if keep < 1:
        raise ValueError("at least the newest snapshot must be kept")
    runs = snapshots.runs()
    retained_runs = runs[-keep:]
    expired_runs = runs[:-keep]
    if expired_runs or history.latest():
        archived_df = history.read_latest(schema.SNAPSHOTS_SCHEMA)
        history.write(
            _find_expiring_rows(snapshots.read_all(), archived_df, retained_runs)
        )
    report = RetentionReport(
        retained_runs,
        expired_runs,
        history.read_latest(schema.SNAPSHOTS_SCHEMA).count(),
    )
    log.info("saved the expiring rows of %s: %s", snapshots.root, report)
    return report


def expire(
    snapshots: WorkingSnapshots,
    history: VersionStore,
    keep: int = DEFAULT_RETAINED_RUNS,
) -> RetentionReport:
    """Archive the real rows found only in expired snapshots, then delete those snapshots."""
    report = save_expiring_rows(snapshots.store, history, keep)
    snapshots.keep_only(report.kept)
    return report


def _count_rows_per_run(snapshots: SnapshotStore, count_column: str) -> DataFrame:
    return snapshots.read_all().groupBy("run_ts").agg(count("*").alias(count_column))


def expire_snapshots(
    spark: SparkSession, data_dir: str, keep: int = DEFAULT_RETAINED_RUNS
) -> DataFrame:
    """Run retention on a copy of the snapshots; return before/after/archived counts per run."""
    snapshots = WorkingSnapshots(read_table(spark, data_dir, "curated_runs"))
    history = VersionStore(spark, new_temp_path(spark, "history"))
    counts_before_df = materialize(
        _count_rows_per_run(snapshots.store, "rows_before"), "run-sizes"
    )
    retained_runs = expire(snapshots, history, keep).kept

    archived_df = history.read_latest(schema.SNAPSHOTS_SCHEMA).selectExpr(
        "run_ts", "1 AS saved_rows", "delay_minutes AS saved_delay"
    )
    status = when(col("run_ts").isin(*retained_runs), "kept").otherwise("expired")
    metric_columns = ("rows_before", "rows_after", "saved_rows", "saved_delay")
    return (
        counts_before_df.unionByName(
            _count_rows_per_run(snapshots.store, "rows_after"), allowMissingColumns=True
        )
        .unionByName(archived_df, allowMissingColumns=True)
        .groupBy("run_ts", status.alias("status"))
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in metric_columns))
    )
