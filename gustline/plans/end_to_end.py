"""End-to-end pipeline: ingest, curate and publish, restartable at any point."""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from gustline.operators.joins import lookup_join
from gustline.plans.curate import DEFAULT_TARGET_ROWS, CurationReport, curate
from gustline.plans.ingest import IngestReport, ingest, list_landed_files
from gustline.plans.publish import NOTHING_PUBLISHED, PublishReport, publish
from gustline.plans.restore import restore_landing_zone
from gustline.schema import REAL, SYNTHETIC
from gustline.sources import storage
from gustline.sources.landing import LandingZone
from gustline.sources.serving import CatalogTable, ServingTable
from gustline.sources.snapshots import SnapshotStore
from gustline.sources.tables import read_table
from gustline.sources.versions import VersionStore
from gustline.sources.workspace import materialize, new_temp_path

log = logging.getLogger(__name__)

Report = TypeVar("Report", IngestReport, CurationReport, PublishReport)

STAGES = ("ingest", "curate", "publish")


def stage_report_path(run_dir: str, stage: str) -> str:
    """Return the path of the JSON report that a stage writes on completion."""
    return storage.join(run_dir, f"{stage}.json")


@dataclass(frozen=True)
class RunReport:
    """The reports of a run's three stages."""

    ingested: IngestReport
    curated: CurationReport
    published: PublishReport


@dataclass(frozen=True)
class PipelineRun:
    """One pipeline run over a landing zone, a snapshot store and a serving table.

    Each completed stage writes its report to ``run_dir`` as a checkpoint. Rerunning with the same
    ``run_dir`` resumes from the first stage without a report, and every stage is safe to retry.
    A new run needs a new ``run_dir``.

    Pass ``earlier_files`` to avoid listing a large zone. It is either an inventory with the
    ``path`` of each file that existed before the run, or an archive that also has ``content``.
    """

    spark: SparkSession
    run_dir: str
    zone: LandingZone
    snapshots: SnapshotStore
    table: ServingTable
    target: int | None = DEFAULT_TARGET_ROWS
    release_limits: Mapping[str, float] | None = None
    earlier_files: DataFrame | None = None

    def execute(self, responses: DataFrame, airports: DataFrame) -> RunReport:
        """Ingest ``responses``, curate the whole zone and publish the resulting snapshot."""
        ingest_report = self._once(
            "ingest",
            IngestReport,
            lambda: ingest(responses, self.zone, self._call_logs),
        )
        curation_report = self._once(
            "curate",
            CurationReport,
            lambda: curate(self._raw_files(), airports, self.snapshots, self.target),
        )
        publish_report = self._once(
            "publish", PublishReport, lambda: self._publish(curation_report)
        )
        return RunReport(ingest_report, curation_report, publish_report)

    def landed_paths(self) -> DataFrame:
        """Return the ``path`` of each file landed by this run."""
        return list_landed_files(self._call_logs).select("path")

    def _publish(self, curation_report: CurationReport) -> PublishReport:
        if curation_report.run_ts is None:
            return NOTHING_PUBLISHED
        summary = (curation_report.final_rows, curation_report.preview)
        return publish(
            self.snapshots,
            self.table,
            curation_report.run_ts,
            self.release_limits,
            summary,
        )

    @property
    def _call_logs(self) -> VersionStore:
        return VersionStore(self.spark, storage.join(self.run_dir, "calls"))

    def _raw_files(self) -> DataFrame:
        if self.earlier_files is None:
            return self.zone.read()
        landed = self.landed_paths()
        if "content" not in self.earlier_files.columns:
            paths = self.earlier_files.select("path").union(landed).distinct()
            return self.zone.open(materialize(paths, "inventory"))
        unchanged_files = lookup_join(self.earlier_files, landed, ["path"], "anti")
        return unchanged_files.select("path", "content").unionByName(
            self.zone.open(landed)
        )

    def _once(
        self, stage: str, report_type: type[Report], run_stage: Callable[[], Report]
    ) -> Report:
        report_path = stage_report_path(self.run_dir, stage)
        if storage.exists(self.spark, report_path):
            log.info("the stage %s has finished before and is skipped", stage)
            return report_type(**json.loads(storage.read_text(self.spark, report_path)))
        report = run_stage()
        storage.write_text(self.spark, report_path, json.dumps(asdict(report)))
        return report


def ingest_curate_publish(
    spark: SparkSession, data_dir: str, target: int | None = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Run all stages on the raw files and responses in ``data_dir`` and return the run metrics."""
    run = PipelineRun(
        spark,
        new_temp_path(spark, "run"),
        restore_landing_zone(spark, data_dir),
        SnapshotStore(spark, new_temp_path(spark, "snapshots")),
        CatalogTable(spark, new_temp_path(spark, "serving")),
        target,
        earlier_files=read_table(spark, data_dir, "landing_files").select("path"),
    )
    run.table.create()
    report = run.execute(
        read_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "airports"),
    )
    metrics = {
        "responses": lit(report.ingested.responses),
        "responses_rejected": lit(sum(report.ingested.rejected.values())),
        "files_landed": lit(report.ingested.files_landed),
        "files_selected": lit(report.curated.files),
        "hours_read": lit(report.curated.real_rows),
        "real_published": count_if(col("data_source") == REAL),
        "synthetic_published": count_if(col("data_source") == SYNTHETIC),
    }
    agg_exprs = [expr.cast("long").alias(metric) for metric, expr in metrics.items()]
    published = run.table.read().filter(lit(report.published.run_ts is not None))
    return published.agg(*agg_exprs).unpivot([], list(metrics), "metric", "amount")
