"""File source reader and base classes for starting streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from gustline.schema import FORECAST_HOURS_SCHEMA
from gustline.session import session_settings
from gustline.sources import storage
from gustline.sources.landing import NO_FILE_AGE_LIMIT_OPTIONS

# Limit the batch size so that a large backlog is processed and committed incrementally.
MAX_BYTES_PER_BATCH = 8 << 30

# Allow AQE to coalesce a small cached batch into a few partitions.
_BATCH_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

_STATE_SETTINGS = {
    # State grows with the number of airports, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking this metric costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions within each partition first to reduce shuffle volume for busy airports.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder`` or its subfolders."""
    storage.make_folder(spark, folder)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH,
        **NO_FILE_AGE_LIMIT_OPTIONS
    )
    return reader.parquet(folder)


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for jobs that store their tables and checkpoint under one ``root``.

    Without an ``interval``, a job processes all available data and stops; with one, such as
    "1 minute", it keeps running. Restarting with the same ``root`` resumes from the checkpoint.

    For stateful jobs, ``state_partitions`` is fixed at the first start. It defaults to one per
    core because each partition writes files in every batch, however few rows it holds.
    """

    spark: SparkSession
    root: str
    interval: str | None = None
    state_partitions: int | None = None

    @abstractmethod
    def watch(self, folder: str, airports: DataFrame) -> StreamingQuery:
        """Start the job on the files that arrive in ``folder``."""

    def _path(self, name: str) -> str:
        return storage.join(self.root, name)

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self._path("progress")).trigger(
            **trigger
        )
        # A query copies the session's settings when it starts.
        with session_settings(self.spark, _BATCH_SETTINGS):
            return writer.start()

    def _start_with_state(self, writer: DataStreamWriter) -> StreamingQuery:
        num_partitions = (
            self.state_partitions or self.spark.sparkContext.defaultParallelism
        )
        settings = _STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(num_partitions)
        }
        with session_settings(self.spark, settings):
            return self._start(writer)


class HourStreamJob(StreamJob):
    """Base class for jobs that consume forecast hours."""

    @abstractmethod
    def start(self, hours: DataFrame, airports: DataFrame) -> StreamingQuery:
        """Start the job on a stream of ``hours`` from any source."""

    def watch(self, folder: str, airports: DataFrame) -> StreamingQuery:
        """Start the job on the Parquet files of forecast hours that arrive in ``folder``."""
        return self.start(
            read_parquet_stream(self.spark, folder, FORECAST_HOURS_SCHEMA), airports
        )
