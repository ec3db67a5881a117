"""Daily pipeline runs and a log of the read, unused and written counts for each stage.

The log is a view over the stage reports used to resume runs, not a separate store. It is therefore
always consistent with the runs, and a rerun adds no duplicate entry.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gustline.plans.end_to_end import STAGES, PipelineRun, stage_report_path
from gustline.sources import storage
from gustline.sources.landing import LandingZone
from gustline.sources.serving import CatalogTable
from gustline.sources.snapshots import SnapshotStore
from gustline.sources.tables import create_empty_df, read_table
from gustline.sources.workspace import new_temp_path

LOG_SCHEMA = (
    "run_no int, stage string, read_count long, unused_count long, written_count long, "
    "preview string"
)
DEFAULT_STARTS = (datetime(2025, 11, 3, tzinfo=UTC), datetime(2025, 11, 4, tzinfo=UTC))

# Fields read from the ingest, curation and publish reports. Each report has only its own subset.
_REPORT_FIELDS = (
    "responses long, rejected map<string, long>, files_landed long, "
    "files long, files_without_hours long, final_rows long, "
    "rows_read long, rows_inserted long, preview array<string>, run_no int"
)


@dataclass(frozen=True)
class RunLog:
    """Log of the runs whose ``run_dir`` is ``root/run_no=NUMBER``."""

    spark: SparkSession
    root: str

    def run_dir(self, run_no: int) -> str:
        """Return the partition directory a run must use to be logged under ``run_no``."""
        return storage.join(self.root, f"run_no={run_no}")

    def read(self) -> DataFrame:
        """Return one row per completed stage, with its read, unused and written counts.

        Ingest counts calls, rejected calls and landed files; curation counts files, files without
        hourly entries and snapshot rows; publish counts rows read, 0 and rows inserted.
        ``preview`` is a JSON array of up to three written rows, or null for ingest.
        """
        run_dirs = storage.list_partition_folders(
            self.spark, self.root, "run_no"
        ).values()
        expected_paths = (
            stage_report_path(run_dir, stage)
            for run_dir in run_dirs
            for stage in STAGES
        )
        report_paths = [
            path for path in expected_paths if storage.exists(self.spark, path)
        ]
        if not report_paths:
            return create_empty_df(self.spark, LOG_SCHEMA)
        reports_df = (
            self.spark.read.schema(_REPORT_FIELDS)
            .option("basePath", self.root)
            .json(report_paths)
        )
        rejected_count_sql = (
            "aggregate(map_values(rejected), 0L, (total, calls) -> total + calls)"
        )
        return reports_df.selectExpr(
            "run_no",
            "substring_index(_metadata.file_name, '.', 1) AS stage",
            "coalesce(responses, files, rows_read) AS read_count",
            f"coalesce({rejected_count_sql}, files_without_hours, 0) AS unused_count",
            "coalesce(files_landed, final_rows, rows_inserted) AS written_count",
            "concat('[', array_join(preview, ','), ']') AS preview",
        )


def _filter_by_fetch_time(
    responses: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    filtered_df = (
        responses if start is None else responses.filter(col("fetched_at") >= start)
    )
    return filtered_df if end is None else filtered_df.filter(col("fetched_at") < end)


def daily_run_log(
    spark: SparkSession, data_dir: str, starts: Sequence[datetime] = DEFAULT_STARTS
) -> DataFrame:
    """Ingest, curate and publish the responses in ``data_dir`` in batches; return the run log.

    Each timestamp in ``starts`` begins a new run. All runs share an initially empty landing zone
    and one serving table. Their call logs record every landed file, so the landing zone never
    needs a directory listing.
    """
    responses_df = read_table(spark, data_dir, "api_responses")
    airports_df = read_table(spark, data_dir, "airports")
    run_log = RunLog(spark, new_temp_path(spark, "runs"))
    zone = LandingZone(spark, new_temp_path(spark, "landing"))
    snapshots = SnapshotStore(spark, new_temp_path(spark, "snapshots"))
    table = CatalogTable(spark, new_temp_path(spark, "serving"))
    table.create()

    landed_df = create_empty_df(spark, "path string")
    for run_no, interval in enumerate(pairwise([None, *sorted(starts), None]), start=1):
        run_dir = run_log.run_dir(run_no)
        run = PipelineRun(
            spark, run_dir, zone, snapshots, table, target=None, earlier_files=landed_df
        )
        run.execute(_filter_by_fetch_time(responses_df, *interval), airports_df)
        landed_df = landed_df.union(run.landed_paths())
    return run_log.read()
