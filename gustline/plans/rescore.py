"""Rescore a snapshot with the current rules and airports, without reprocessing its raw files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, struct

from gustline import schema
from gustline.operators.airports import with_airport
from gustline.operators.scoring import SCORE_COLUMNS, with_scores
from gustline.plans.restore import restore_snapshots
from gustline.sources.snapshots import SnapshotStore
from gustline.sources.tables import create_empty_df, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RescoreReport:
    """Metrics for a rescoring run. ``run_ts`` identifies the new snapshot."""

    source_run_ts: str
    run_ts: str
    rows: int
    changed_rows: int


def rescore(
    snapshots: SnapshotStore, airports: DataFrame, run_ts: str | None = None
) -> RescoreReport:
    """Write a revision of snapshot ``run_ts`` (default: latest), recomputing airports and scores.

    This fixes audit findings and matches 'UNK' rows to airports added since the original run.
    Readings and real/synthetic labels are unchanged, and the source snapshot is retained. The
    revision keeps its source's position in run order, so rescoring an old run does not make it
    the latest.
    """
    run_ts = snapshots.latest() if run_ts is None else run_ts
    derived_struct = struct("airport_code", *SCORE_COLUMNS)
    snapshot_df = (
        snapshots.read(run_ts).withColumn("former", derived_struct).drop("airport_code")
    )
    observation = Observation()
    rescored_df = with_scores(with_airport(snapshot_df, airports)).observe(
        observation,
        count("*").alias("rows"),
        count_if(~derived_struct.eqNullSafe(col("former"))).alias("changed_rows"),
    )
    new_run_ts = snapshots.write_revision(rescored_df, run_ts)
    report = RescoreReport(run_ts, new_run_ts, **observation.get)
    log.info("scored again in %s: %s", snapshots.root, report)
    return report


def rescore_snapshot(
    spark: SparkSession, data_dir: str, run_ts: str | None = None
) -> DataFrame:
    """Rescore a snapshot from ``data_dir`` (default: latest) and return the new revision."""
    snapshots = restore_snapshots(spark, data_dir)
    if snapshots.latest() is None:
        return create_empty_df(spark, schema.SERVING_SCHEMA)
    report = rescore(snapshots, read_table(spark, data_dir, "airports"), run_ts)
    return snapshots.read(report.run_ts)
