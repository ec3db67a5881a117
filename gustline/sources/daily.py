"""A table partitioned by day, where an update rewrites only the affected partitions."""

import json
import posixpath
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from gustline.functions.clock import utc_date
from gustline.sources import storage
from gustline.sources.tables import read_folders
from gustline.sources.versions import VersionStore

DAY_COLUMN = "day"

_INDEX_FILE = "_days.json"


def day_partition_value(time_column: str) -> Column:
    """Return a row's partition value: its UTC date, or 'undated' if the timestamp is null."""
    return coalesce(utc_date(time_column).cast("string"), lit("undated")).alias(
        DAY_COLUMN
    )


def collect_day_partitions(df: DataFrame, time_column: str) -> frozenset[str]:
    """Collect the distinct day partition values in ``df``. The date range bounds the result size."""
    return frozenset(
        day
        for (day,) in df.select(day_partition_value(time_column)).distinct().collect()
    )


@dataclass(frozen=True)
class DailyTable:
    """A table with ``schema``, partitioned by the UTC date of ``time_column``.

    An update writes the affected partitions in full as a new version, then an index of every
    partition's location. Readers use the latest index, so updates are atomic.
    """

    spark: SparkSession
    root: str
    schema: StructType | str
    time_column: str

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current rows for ``days``, or the whole table by default."""
        folders = self._index()
        return self._read(folders, folders if days is None else days)

    def replace(self, df: DataFrame, days: Collection[str] | None = None) -> None:
        """Overwrite ``days`` (default: all) with ``df``, whose rows must fall within those days."""
        folders = {} if days is None else self._index()
        self._write(
            df, kept={day: path for day, path in folders.items() if day not in days}
        )

    @property
    def _versions(self) -> VersionStore:
        return VersionStore(self.spark, self.root, marker=_INDEX_FILE)

    def _index(self) -> dict[str, str]:
        """Return each day's partition folder, relative to ``root``."""
        version = self._versions.latest()
        if version is None:
            return {}
        return json.loads(
            storage.read_text(self.spark, storage.join(version, _INDEX_FILE))
        )

    def _read(self, folders: dict[str, str], days: Collection[str]) -> DataFrame:
        paths = [
            storage.join(self.root, folders[day]) for day in days if day in folders
        ]
        return read_folders(self.spark, paths, self.schema)

    def _write(self, df: DataFrame, kept: dict[str, str]) -> None:
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        by_day = df.select("*", day_partition_value(self.time_column)).hint(
            "rebalance", DAY_COLUMN
        )
        version = self._versions.write(by_day, partition_by=[DAY_COLUMN])
        new_partitions = {
            day: storage.join(posixpath.basename(version), posixpath.basename(folder))
            for day, folder in storage.list_partition_folders(
                self.spark, version, DAY_COLUMN
            ).items()
        }
        index = json.dumps(kept | new_partitions)
        storage.write_text(self.spark, storage.join(version, _INDEX_FILE), index)
