"""A merge-on-read streaming table, to which each micro-batch appends only its own changes.

Rows are merged by key at read time. A day's change sets are compacted once there are enough of them
and their total size reaches that of the preceding set. This keeps both the rewrites per row and
the folders opened per read logarithmic.
"""

import json
import math
import posixpath
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from gustline.session import session_settings
from gustline.sources import storage
from gustline.sources.daily import DAY_COLUMN, day_partition_value
from gustline.sources.tables import read_folders
from gustline.sources.versions import VersionStore
from gustline.sources.workspace import SHUFFLE_CLEANUP_SETTINGS

# Minimum number of change sets worth compacting.
MERGE_SETS = 8

_INDEX_FILE = "_changes.json"

# A change set's folder, relative to the table root, and its size in bytes.
ChangeSet = tuple[str, int]


def _find_compaction_start(change_sets: list[ChangeSet]) -> int | None:
    sizes = [size for _, size in change_sets]
    starts = range(len(sizes) - MERGE_SETS + 1)
    return next(
        (start for start in starts if sizes[start] <= sum(sizes[start + 1 :])), None
    )


@dataclass(frozen=True)
class ChangeTable:
    """A table with ``schema``, partitioned by the UTC date of the key column ``time_column``.

    ``combine`` reduces rows to one per key. It must be commutative and associative, as it is
    applied incrementally and in any order.
    """

    spark: SparkSession
    root: str
    schema: str
    time_column: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._combined(chain.from_iterable(self._index().values()))

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch's ``changes``, committing them atomically by writing the index.

        Idempotent: a retried batch starts from the same index as its first attempt.
        """
        index = self._index(before=batch_id)
        version, new_sets = self._write(self.combine(changes), batch_id)
        for day, change_set in new_sets.items():
            index.setdefault(day, []).append(change_set)

        compaction_starts = {
            day: start
            for day in new_sets
            if (start := _find_compaction_start(index[day])) is not None
        }
        if compaction_starts:
            sets_to_compact = chain.from_iterable(
                index[day][start:] for day, start in compaction_starts.items()
            )
            version, compacted_sets = self._write(
                self._combined(sets_to_compact), batch_id
            )
            for day, start in compaction_starts.items():
                index[day][start:] = [compacted_sets[day]]
        storage.write_text(
            self.spark, storage.join(version, _INDEX_FILE), json.dumps(index)
        )

    @property
    def _versions(self) -> VersionStore:
        return VersionStore(self.spark, self.root, marker=_INDEX_FILE)

    def _index(self, before: float = math.inf) -> dict[str, list[ChangeSet]]:
        """Return each day's change sets, oldest first."""
        for version_number, version in self._versions.newest_first():
            if version_number < before:
                return json.loads(
                    storage.read_text(self.spark, storage.join(version, _INDEX_FILE))
                )
        return {}

    def _combined(self, change_sets: Iterable[ChangeSet]) -> DataFrame:
        folders = [storage.join(self.root, folder) for folder, _ in change_sets]
        return self.combine(read_folders(self.spark, folders, self.schema))

    def _write(
        self, rows: DataFrame, batch_id: int
    ) -> tuple[str, dict[str, ChangeSet]]:
        by_day = rows.select("*", day_partition_value(self.time_column)).hint(
            "rebalance", DAY_COLUMN
        )
        with session_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            version = self._versions.write(by_day, batch_id, partition_by=[DAY_COLUMN])
        return version, {
            day: (
                storage.join(posixpath.basename(version), posixpath.basename(folder)),
                storage.size(self.spark, folder),
            )
            for day, folder in storage.list_partition_folders(
                self.spark, version, DAY_COLUMN
            ).items()
        }
