"""Replay historical data through a streaming job to backfill or rebuild its tables.

The data is split into batches. The job is started after each one and stops when it has caught
up, just as it does under a scheduler, so it resumes from its checkpoint alone.
"""

from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, unix_micros

from gustline.sources import storage
from gustline.sources.landing import LandingZone
from gustline.sources.tables import read_table
from gustline.sources.workspace import new_temp_path
from gustline.streaming.runtime import StreamJob

DEFAULT_REPLAY_BATCHES = 3


def replay_table(
    job: StreamJob,
    data_dir: str,
    table_name: str,
    num_batches: int = DEFAULT_REPLAY_BATCHES,
) -> None:
    """Replay all rows of ``table_name`` in ``data_dir`` through ``job``, in their stored order.

    Each batch contains the next row range of every file, which reproduces late arrivals.
    """
    spark = job.spark
    source = read_table(spark, data_dir, table_name)
    airports = read_table(spark, data_dir, "airports")
    row_index = col("_metadata.row_index")
    max_file_rows = source.agg(F.max(row_index) + 1).first()[0] or 0
    boundaries = {
        (index * max_file_rows + num_batches - 1) // num_batches
        for index in range(num_batches + 1)
    }
    staging_dir = new_temp_path(spark, "deliveries")
    input_dir = new_temp_path(spark, "inbox")

    storage.make_folder(spark, input_dir)
    # A single write partitioned by batch would make every task sort all of its rows first.
    for index, (start, stop) in enumerate(pairwise(sorted(boundaries))):
        batch_dir = storage.join(staging_dir, str(index))
        source.filter(row_index.between(start, stop - 1)).write.parquet(batch_dir)
        storage.rename(spark, batch_dir, storage.join(input_dir, str(index)))
        job.watch(input_dir, airports).awaitTermination()


def replay_files(
    job: StreamJob, data_dir: str, num_batches: int = DEFAULT_REPLAY_BATCHES
) -> None:
    """Replay raw files from ``data_dir`` in arrival order into a new landing zone for ``job``."""
    spark = job.spark
    files = read_table(spark, data_dir, "landing_files")
    airports = read_table(spark, data_dir, "airports")
    arrival_micros = unix_micros("modified_at")
    probabilities = [(index + 1) / num_batches for index in range(num_batches)]
    quantiles = files.agg(percentile_approx(arrival_micros, probabilities)).first()[0]
    if quantiles is None:
        return

    zone = LandingZone(spark, new_temp_path(spark, "landing"))
    for cutoff in sorted(set(quantiles[:-1])):
        zone.write(files.filter(arrival_micros <= cutoff))
        job.watch(zone.root, airports).awaitTermination()
        files = files.filter(arrival_micros > cutoff)
    zone.write(files)
    job.watch(zone.root, airports).awaitTermination()
