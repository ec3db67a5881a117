"""Incremental curation: append new and late-arriving raw files to a date-partitioned table."""

import logging
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from gustline import schema
from gustline.functions.clock import utc_date
from gustline.operators.joins import unseen_rows
from gustline.operators.scoring import score_documents
from gustline.sources import storage
from gustline.sources.counting import append_parquet, write_parquet
from gustline.sources.landing import LandingZone, read_selected_files
from gustline.sources.tables import read_folders, read_table
from gustline.sources.workspace import new_temp_path, staged

log = logging.getLogger(__name__)

_STORED_SCHEMA = (
    StructType(list(schema.SERVING_SCHEMA))
    .add("obs_date", "date")
    .add("load_id", "string")
)


@dataclass(frozen=True)
class LoadReport:
    """File and row counts for one load, whose rows are tagged with ``load_id``."""

    load_id: str
    files: int
    rows: int


@dataclass(frozen=True)
class IncrementalTable:
    """Append-only table of scored hours, partitioned as ``root/hours/obs_date=DAY/load_id=ID``.

    A load commits by writing a file manifest to ``root/loads/ID``. Until the manifest is complete,
    its rows are hidden from readers and its files count as new, so a failed load is safe to retry.
    """

    spark: SparkSession
    root: str

    def load(
        self, files: DataFrame, airports: DataFrame, zone: LandingZone | None = None
    ) -> LoadReport:
        """Parse the ``files`` with new paths and append their hours to the date partitions.

        If ``zone`` is given, ``files`` only lists its paths, and only new files are opened.
        """
        manifest_paths = [
            self._file_list(load_id) for load_id in self._finished_loads()
        ]
        loaded_paths = read_folders(self.spark, manifest_paths, "path string")
        load_id = uuid4().hex
        with (
            unseen_rows(files, loaded_paths, ["path"]) as pending,
            (
                nullcontext(pending)
                if zone is None
                else staged(zone.open(pending), "files")
            ) as new_files,
        ):
            row_count = self._append(score_documents(new_files, airports), load_id)
            file_count = write_parquet(
                new_files.select("path"), self._file_list(load_id)
            )
        storage.mark_complete(self.spark, self._file_list(load_id))
        report = LoadReport(load_id, file_count, row_count)
        log.info("loaded into %s: %s", self.root, report)
        return report

    def read(self) -> DataFrame:
        """Read all committed loads, with the serving columns plus ``obs_date`` and ``load_id``."""
        load_ids = self._finished_loads()
        hours = read_folders(
            self.spark, [self._hours] if load_ids else [], _STORED_SCHEMA
        )
        return hours.filter(col("load_id").isin(load_ids))

    @property
    def _hours(self) -> str:
        return storage.join(self.root, "hours")

    def _append(self, scored: DataFrame, load_id: str) -> int:
        partition_cols = {"obs_date": utc_date("obs_time_utc"), "load_id": lit(load_id)}
        return append_parquet(
            schema.cast_to_serving_schema(scored).withColumns(partition_cols),
            self._hours,
            *partition_cols,
        )

    def _file_list(self, load_id: str) -> str:
        return storage.join(self.root, "loads", load_id)

    def _finished_loads(self) -> list[str]:
        load_dirs = storage.list_child_names(
            self.spark, storage.join(self.root, "loads")
        )
        return [
            name
            for name in load_dirs
            if storage.is_complete(self.spark, self._file_list(name))
        ]


def backfill_late_files(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 11, 1, tzinfo=UTC),
) -> DataFrame:
    """Load the raw files that arrived before ``cutoff``, then backfill the remaining files.

    Returns each load's row count and the total delay, per date and airport.
    """
    files = read_selected_files(spark, data_dir)
    airports = read_table(spark, data_dir, "airports")
    table = IncrementalTable(spark, new_temp_path(spark, "by-day"))
    initial_load = table.load(files.filter(col("modified_at") < cutoff), airports)
    backfill_load = table.load(files, airports)
    return (
        table.read()
        .groupBy("obs_date", "airport_code")
        .agg(
            count_if(col("load_id") == initial_load.load_id).alias("first_count"),
            count_if(col("load_id") == backfill_load.load_id).alias("added_count"),
            F.sum("delay_minutes").alias("total_delay"),
        )
    )
