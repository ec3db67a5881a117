"""Deduplicate a stream, no matter how late a row is redelivered.

``dropDuplicates`` would send all duplicates of a row to one task. Both strategies here combine
duplicates before the shuffle. Narrow rows are kept in keyed state, where a batch accesses only its
own keys. For wide rows only the keys are stored, in sorted Parquet files that each batch filters
by key range.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct, unix_micros

from gustline.operators.joins import shuffle_join
from gustline.sources import storage
from gustline.sources.counting import append_parquet
from gustline.sources.daily import DAY_COLUMN, day_partition_value
from gustline.sources.tables import create_empty_df, read_folders
from gustline.sources.workspace import cached

BatchHandler = Callable[[DataFrame, int], None]


def batch_timestamp_micros() -> Column:
    """Return the microsecond timestamp that identifies the current batch, stable across retries."""
    return unix_micros(current_timestamp())


def deduplicate_stream(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``. The result must be written in update mode."""
    value_columns = [name for name in rows.columns if name not in keys]
    timestamped = rows.withColumn("at", batch_timestamp_micros())
    state = timestamped.groupBy(*keys).agg(
        F.min(struct("at", *value_columns)).alias("first")
    )
    return (
        state.filter(col("first.at") == batch_timestamp_micros())
        .select(*keys, "first.*")
        .drop("at")
    )


@dataclass(frozen=True)
class SeenKeyStore:
    """Stores the ``keys`` that a stream has already processed under ``root``.

    Rows with equal keys must be duplicates, so that their ``time_column`` falls on the same day.
    The more closely the first key correlates with arrival order, the less each batch has to read.
    """

    root: str
    keys: Sequence[str]
    time_column: str

    def first_arrivals_to(self, handler: BatchHandler) -> BatchHandler:
        """Wrap a ``foreachBatch`` handler to deduplicate its input within and across batches."""

        def process_new_rows(batch: DataFrame, batch_id: int) -> None:
            keys = list(self.keys)
            seen_keys = self.before(batch, batch_id)
            with cached(
                shuffle_join(batch.dropDuplicates(keys), seen_keys, keys, "anti")
            ) as new_rows:
                handler(new_rows, batch_id)
                append_parquet(
                    self._entries(new_rows, batch_id),
                    self.root,
                    DAY_COLUMN,
                    sort_by=keys,
                )

        return process_new_rows

    def before(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return keys from earlier batches within this batch's key range for each day partition."""
        spark = batch.sparkSession
        leading_key = col(self.keys[0])
        entry_schema = self._entries(batch, batch_id).drop(DAY_COLUMN).schema
        folders = storage.list_partition_folders(spark, self.root, DAY_COLUMN)
        key_ranges = batch.groupBy(day_partition_value(self.time_column)).agg(
            F.min(leading_key), F.max(leading_key)
        )
        partition_scans = (
            read_folders(spark, [folders[day]], entry_schema).filter(
                leading_key.between(min_key, max_key)
            )
            for day, min_key, max_key in (key_ranges.collect() if folders else ())
            if day in folders
        )
        stored_keys = reduce(
            DataFrame.unionByName, partition_scans, create_empty_df(spark, entry_schema)
        )
        return stored_keys.filter(col("batch_id") < batch_id)

    def _entries(self, rows: DataFrame, batch_id: int) -> DataFrame:
        batch_id_column = lit(batch_id).cast("long").alias("batch_id")
        return rows.select(
            *self.keys, batch_id_column, day_partition_value(self.time_column)
        )
