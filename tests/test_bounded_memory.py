"""Test that pipeline steps use bounded memory regardless of input size."""

import tracemalloc
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from gustline.operators import forecasts
from gustline.plans.curate import curate_run
from gustline.plans.ingest import land_raw_responses
from gustline.session import session_settings
from gustline.sources.landing import LandingZone
from gustline.streaming.forecasts import stream_latest_forecast
from gustline.streaming.replay import replay_table
from tests.support import (
    HOME,
    hours_after_start,
    write_data_folder,
    document,
    forecast_hour,
    create_input_df,
    physical_plan,
    raw_file,
    response,
)

# The padding field is synthetic and only inflates the document size.
LARGE_DOCUMENT = document(padding="x" * 500_000)
LARGE_FILES = [raw_file(f"{i}.json", LARGE_DOCUMENT) for i in range(20)]


@pytest.fixture
def small_batches_only(spark, monkeypatch):
    """Patch ``mapInArrow`` to fail if an input or output batch exceeds 4 MB."""
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def check_sizes(batches):
        for batch in batches:
            if batch.nbytes > 4 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    def patched_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: check_sizes(func(check_sizes(batches))), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)


def test_files_are_written_in_bounded_batches(spark, tmp_path, small_batches_only):
    data_dir = write_data_folder(tmp_path, landing_files=LARGE_FILES)
    zone = LandingZone(spark, str(tmp_path / "zone"))
    assert zone.write(spark.read.parquet(f"{data_dir}/landing_files.parquet")) == 20
    assert [row.content for row in zone.read().collect()] == [LARGE_DOCUMENT] * 20


def test_stream_does_not_launch_file_listing_jobs(spark, tmp_path):
    def count_jobs(num_files: int) -> int:
        zone = LandingZone(spark, str(tmp_path / f"zone-{num_files}"))
        files = [raw_file(f"{i}.json", document()) for i in range(num_files)]
        zone.write(create_input_df(spark, "landing_files", files))
        writer = (
            zone.read_stream(100).writeStream.format("noop").trigger(availableNow=True)
        )
        query = writer.start(checkpointLocation=str(tmp_path / f"progress-{num_files}"))
        query.awaitTermination()
        assert query.lastProgress["numInputRows"] == num_files
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))
        )

    assert count_jobs(100) == count_jobs(1) > 0


def test_landed_files_are_read_in_bounded_batches(spark, tmp_path, small_batches_only):
    responses = [response(i, body=LARGE_DOCUMENT) for i in range(22)]
    landed = land_raw_responses(
        spark, write_data_folder(tmp_path, api_responses=responses)
    ).collect()
    assert sorted((row.fetch_id, row.hour_count) for row in landed) == [
        (n, 3) for n in range(22)
    ]


def test_curation_stages_files_in_bounded_batches(spark, tmp_path, small_batches_only):
    snapshot_df = curate_run(
        spark, write_data_folder(tmp_path, landing_files=LARGE_FILES), target=60
    )
    assert [row.data_source for row in snapshot_df.collect()] == ["real_api"] * 60


@pytest.fixture
def bytes_held(spark, tmp_path, monkeypatch):
    """Return a function that lists Python task memory usage, in bytes, after each batch."""
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    log_path = tmp_path / "held.txt"

    def track_memory(batches):
        # Warm up: a worker's first Arrow array imports pandas, which would add 25 MB to the total.
        pa.array([0])
        baseline = pa.total_allocated_bytes()
        tracemalloc.start()
        try:
            for batch in batches:
                usage = (
                    tracemalloc.get_traced_memory()[0]
                    + pa.total_allocated_bytes()
                    - baseline
                )
                with log_path.open("a") as log_file:
                    print(usage, file=log_file)
                yield batch
        finally:
            tracemalloc.stop()

    def patched_map_in_arrow(df, func, schema):
        return map_in_arrow(df, lambda batches: track_memory(func(batches)), schema)

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
    return lambda: [int(line) for line in log_path.read_text().split()]


@pytest.mark.parametrize("count", [40, 160])
def test_curation_task_memory_stays_bounded_as_file_count_grows(
    spark, tmp_path, bytes_held, count
):
    files = [raw_file(f"{i}.json", LARGE_DOCUMENT) for i in range(count)]
    snapshot_df = curate_run(
        spark, write_data_folder(tmp_path, landing_files=files), target=3 * count
    )
    assert [row.data_source for row in snapshot_df.collect()] == [
        "real_api"
    ] * 3 * count
    assert len(LARGE_DOCUMENT) < max(bytes_held()) < 10 << 20


@pytest.fixture
def partition_columns(monkeypatch):
    """Record the columns passed to ``partitionBy``, which each write task must sort by."""
    seen = set()
    partition_by = DataFrameWriter.partitionBy

    def patched_partition_by(writer, *columns):
        seen.update(columns)
        return partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", patched_partition_by)
    return seen


@pytest.mark.parametrize(("rows", "ends"), [(10, [4, 7, 10]), (2, [1, 2]), (0, [])])
def test_replay_preserves_order_without_sorting(
    spark, tmp_path, partition_columns, rows, ends
):
    delivered_ids = []

    def fake_watch(input_dir, _airports):
        input_df = spark.read.parquet(input_dir, recursiveFileLookup=True)
        delivered_ids.append(sorted(row.forecast_id for row in input_df.collect()))
        return SimpleNamespace(awaitTermination=lambda: None)

    data_dir = write_data_folder(
        tmp_path, weather_hours=[forecast_hour(n) for n in range(rows)]
    )
    replay_table(
        SimpleNamespace(spark=spark, watch=fake_watch), data_dir, "weather_hours"
    )
    assert delivered_ids == [list(range(end)) for end in ends]
    assert not partition_columns


def test_latest_forecast_does_not_sort_history(spark, tmp_path, partition_columns):
    hours = [forecast_hour(i, fetched_at=hours_after_start(i)) for i in (1, 2, 0)]
    data_dir = write_data_folder(tmp_path, airports=[HOME], weather_hours=hours)
    latest_df = stream_latest_forecast(spark, data_dir)
    assert [row.forecast_id for row in latest_df.collect()] == [2]
    assert "delivery" not in partition_columns


def test_latest_forecast_scan_stage_has_no_sort(spark, tmp_path):
    hours = [forecast_hour(i, fetched_at=hours_after_start(i)) for i in (1, 0)]
    data_dir = write_data_folder(tmp_path, airports=[HOME], weather_hours=hours)
    latest_df = stream_latest_forecast(spark, data_dir)
    scan_stage = physical_plan(latest_df).rpartition("Exchange")[2]
    assert "FileScan" in scan_stage
    assert "Sort" not in scan_stage
    assert [row.forecast_id for row in latest_df.collect()] == [1]


@pytest.mark.parametrize("rows", [20_000, 80_000])
def test_partition_sizes_stay_bounded_with_skewed_hour_key(spark, rows):
    hours_df = spark.range(rows, numPartitions=rows // 2000).selectExpr(
        "'HOME' AS airport_code",
        "timestamp_seconds(3600 * IF(id % 2 = 0, 0, id % 1000)) AS hour_utc",
        "timestamp_seconds(id) AS fetched_at",
        "id AS forecast_id",
        "0 AS hour_pos",
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with session_settings(spark, small_partition_conf):
        partitioned_df = forecasts.repartition_by_airport_hour(hours_df).withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = Counter(partitioned_df.toArrow()["task"].to_pylist())
        latest_ids = sorted(
            row.forecast_id for row in forecasts.newest_rows(hours_df).collect()
        )
    assert partition_sizes.total() == rows
    assert max(partition_sizes.values()) <= 5000
    assert latest_ids == sorted([rows - 2, *range(rows - 999, rows, 2)])
