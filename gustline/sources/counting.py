"""Writers and checks that count rows without a second pass over the data."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class RowCounter:
    """Count rows with an ``Observation``: run one action on ``rows``, then read ``count``."""

    def __init__(self, rows: DataFrame) -> None:
        self._observation = Observation()
        self.rows = rows.observe(self._observation, F.count("*").alias("rows"))

    @property
    def count(self) -> int:
        """The observed row count. Blocks until the action has finished."""
        return self._observation.get["rows"]


def has_rows(rows: DataFrame, more_than: int = 0) -> bool:
    """Check if the row count exceeds ``more_than``. Unlike ``isEmpty``, runs only needed tasks."""
    return bool(rows.select().offset(more_than).take(1))


def write_parquet(rows: DataFrame, folder: str) -> int:
    """Write ``rows`` to a new folder and return the row count."""
    counter = RowCounter(rows)
    counter.rows.write.parquet(folder)
    return counter.count


def append_parquet(
    rows: DataFrame,
    folder: str,
    *partition_by: str,
    sort_by: Sequence[str] = (),
    **options: str
) -> int:
    """Append ``rows`` to a partitioned folder and return the row count."""
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    counter = RowCounter(rows.hint("rebalance", *partition_by))
    # With the default attempt ID of 0, the commit would also include files left by a killed job.
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    rows = (
        counter.rows.sortWithinPartitions(*partition_by, *sort_by)
        if sort_by
        else counter.rows
    )
    writer = rows.write.mode("append").options(**attempt_options, **options)
    writer.partitionBy(*partition_by).parquet(folder)
    return counter.count
