"""Versioned Parquet output that is replaced or appended to without overwriting existing files.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failure loses
both. Here each write goes to a new numbered folder, which is committed by a success marker.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gustline.sources import storage
from gustline.sources.tables import read_folders

_FOLDER_NAME = re.compile(r"v(\d{10})-[0-9a-f]{8}")


@dataclass(frozen=True)
class VersionStore:
    """Stores versions as numbered Parquet folders under ``root``.

    Streams use the batch ID as the version number. A retried batch writes a second folder with
    the same number and the same rows, and readers use only one folder per number. Callers that
    commit each version with their own file pass that file's name as ``marker``.
    """

    spark: SparkSession
    root: str
    marker: str = storage.SUCCESS_MARKER

    def write(
        self,
        rows: DataFrame,
        number: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Write a version, by default the next one, and return its folder."""
        folder = self.unused_folder(number)
        rows.write.partitionBy(*partition_by).parquet(folder)
        storage.mark_complete(self.spark, folder)
        return folder

    def unused_folder(self, number: int | None = None) -> str:
        """Return a unique path for a version, by default the next one.

        Readers ignore the folder until it is marked complete.
        """
        number = self.next_number() if number is None else number
        return storage.join(self.root, f"v{number:010d}-{uuid4().hex[:8]}")

    def newest_first(self) -> Iterator[tuple[int, str]]:
        """Yield the number and folder of each committed version, newest first."""
        last_number = None
        for name in reversed(storage.list_child_names(self.spark, self.root)):
            match = _FOLDER_NAME.fullmatch(name)
            if match is None or int(match[1]) == last_number:
                continue
            folder = storage.join(self.root, name)
            if storage.exists(self.spark, storage.join(folder, self.marker)):
                last_number = int(match[1])
                yield last_number, folder

    def next_number(self) -> int:
        """Return the latest committed version number plus one, or 0 if there is none."""
        return next((number + 1 for number, _ in self.newest_first()), 0)

    def latest(self) -> str | None:
        """Return the folder of the latest committed version, or None if there is none."""
        return next((folder for _, folder in self.newest_first()), None)

    def read_latest(self, schema: StructType | str) -> DataFrame:
        """Read the latest version, for tables where each version is a full snapshot."""
        latest = self.latest()
        return read_folders(self.spark, [latest] if latest else [], schema)

    def read_all(self, schema: StructType | str) -> DataFrame:
        """Read all versions, for tables where each version appends rows."""
        return read_folders(
            self.spark, [folder for _, folder in self.newest_first()], schema
        )
