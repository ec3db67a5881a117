"""Storage for intermediate results that survives executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gustline.session import session_settings
from gustline.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files are never read again once a table is written, so remove them without waiting for GC.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It may be left unset only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="gustline-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return storage.join(shared_folder(spark), f"gustline-{label}-{uuid4().hex}")


def _write_and_read(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    with session_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**options).parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage, for results that outlive the call."""
    return _write_and_read(rows, new_temp_path(rows.sparkSession, label))


class ScratchSpace:
    """Context manager for temporary tables whose folders are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._own_folders: dict[str, DataFrame | None] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.keep_only()

    def write(self, rows: DataFrame, label: str, **options: str) -> DataFrame:
        """Materialize ``rows`` in a new folder with Parquet ``options``, truncating lineage."""
        folder = new_temp_path(self._spark, label)
        self._own_folders[folder] = None
        table = self._own_folders[folder] = _write_and_read(rows, folder, **options)
        return table

    def keep_only(self, *tables: DataFrame) -> None:
        """Delete all tables created by ``write`` so far, except for ``tables``."""
        for folder, table in list(self._own_folders.items()):
            if not any(table is retained for retained in tables):
                file_system, hadoop_path = storage.resolve_hadoop_path(
                    self._spark, folder
                )
                file_system.delete(hadoop_path, True)
                del self._own_folders[folder]


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the temporary folder when the block exits."""
    with ScratchSpace(rows.sparkSession) as scratch:
        yield scratch.write(rows, label)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
