"""The curation job: transform raw files into a new snapshot of scored airport hours."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, xxhash64

from gustline import schema
from gustline.operators.airports import with_airport
from gustline.operators.documents import entry_count, flatten, parse_documents
from gustline.operators.resize import resize
from gustline.operators.scoring import with_scores
from gustline.plans.preview import preview
from gustline.plans.restore import restore_landing_zone
from gustline.sources.counting import RowCounter, has_rows
from gustline.sources.snapshots import SnapshotStore
from gustline.sources.tables import ROW_ID, create_empty_df, read_table
from gustline.sources.workspace import new_temp_path, staged

log = logging.getLogger(__name__)

DEFAULT_TARGET_ROWS = 100_000


@dataclass(frozen=True)
class CurationReport:
    """Metrics for a curation run. ``run_ts`` identifies its snapshot; None if none was written.

    ``files_without_hours`` includes ``corrupt_files``.
    """

    run_ts: str | None
    files: int
    corrupt_files: int
    real_rows: int
    final_rows: int
    preview: list[str]
    files_without_hours: int = 0


def _build_empty_report(parsed: DataFrame) -> CurationReport:
    file_count, corrupt_count = parsed.selectExpr(
        "count(*)", "count_if(documents IS NULL)"
    ).first()
    log.warning(
        "no hours in %d raw files (%d corrupt); no snapshot is written",
        file_count,
        corrupt_count,
    )
    return CurationReport(
        None,
        file_count,
        corrupt_count,
        real_rows=0,
        final_rows=0,
        preview=[],
        files_without_hours=file_count,
    )


def _write_snapshot(
    hours: DataFrame, airports: DataFrame, snapshots: SnapshotStore, target: int | None
) -> tuple[str, int]:
    """Write a snapshot and return its ``run_ts`` and the row count observed during the write."""

    def write_and_count(df: DataFrame) -> tuple[str, int]:
        counter = RowCounter(schema.cast_to_serving_schema(df))
        return snapshots.write(counter.rows), counter.count

    if target is None:
        return write_and_count(with_scores(with_airport(hours, airports)))
    # Resizing scans the hours several times, so stage them to run the expensive parsing only once.
    key_cols = ("path", "doc_pos", "hour_pos")
    hours_with_id = hours.withColumn(ROW_ID, xxhash64(*key_cols)).drop(*key_cols)
    with staged(hours_with_id, "hours") as real_hours:
        resized = resize(with_airport(real_hours, airports), real_hours.count(), target)
        return write_and_count(with_scores(resized))


def curate(
    files: DataFrame,
    airports: DataFrame,
    snapshots: SnapshotStore,
    target: int | None = DEFAULT_TARGET_ROWS,
) -> CurationReport:
    """Parse the hours in ``files``, match them to airports, score them and write a new snapshot.

    ``files`` come from a landing zone or its archive. The snapshot has exactly ``target`` rows:
    real hours are uniformly downsampled if there are too many, or padded with synthetic copies
    if there are too few. With ``target=None`` it contains just the real hours. Nothing is
    written if there are no hours.
    """
    if target is not None and target < 1:
        raise ValueError("the target must be at least 1, or None for all hours")
    parsed = parse_documents(files).select("path", "documents")
    if not has_rows(flatten(parsed)):
        return _build_empty_report(parsed)

    observation = Observation()
    observed = parsed.observe(
        observation,
        count("*").alias("files"),
        count_if(col("documents").isNull()).alias("corrupt_files"),
        count_if(entry_count() == 0).alias("files_without_hours"),
        F.sum(entry_count()).alias("real_rows"),
    )
    run_ts, final_rows = _write_snapshot(
        flatten(observed, "path"), airports, snapshots, target
    )
    snapshot = snapshots.read(run_ts)
    report = CurationReport(
        run_ts, **observation.get, final_rows=final_rows, preview=preview(snapshot)
    )
    log.info("curated into %s: %s", snapshots.root, report)
    return report


def build_curated_snapshot(
    files: DataFrame, airports: DataFrame, target: int | None
) -> DataFrame:
    """Curate into a new store in the shared temp directory and read the snapshot back."""
    spark = airports.sparkSession
    snapshots = SnapshotStore(spark, new_temp_path(spark, "snapshots"))
    run_ts = curate(files, airports, snapshots, target).run_ts
    return (
        create_empty_df(spark, schema.SERVING_SCHEMA)
        if run_ts is None
        else snapshots.read(run_ts)
    )


def curate_run(
    spark: SparkSession, data_dir: str, target: int | None = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Curate the raw files in ``data_dir`` to exactly ``target`` rows and return the snapshot."""
    zone = restore_landing_zone(spark, data_dir)
    return build_curated_snapshot(
        zone.read(), read_table(spark, data_dir, "airports"), target
    )


def curate_all_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate every landed hour, with no target row count, and return the snapshot."""
    return curate_run(spark, data_dir, target=None)
