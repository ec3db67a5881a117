"""Streaming job behavior across batches: late data, duplicates, restarts and batch replays."""

from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.sources import changes
from gustline.sources.landing import LandingZone
from gustline.sources.tables import TABLE_SCHEMAS
from gustline.sources.versions import VersionStore
from gustline.streaming.curation import LandingCuration
from gustline.streaming.dashboards import DelayDistribution, SlidingSeverity
from gustline.streaming.forecasts import DelayAlerts, LatestForecasts
from gustline.streaming.outages import FeedOutages
from gustline.streaming.repeats import SeenKeyStore
from gustline.streaming.replay import replay_table
from gustline.streaming.responses import ResponseFeed
from gustline.streaming.runtime import StreamJob, read_parquet_stream
from tests.support import (
    HOME,
    arrow_table,
    assert_same_rows,
    hours_after_start,
    document,
    forecast_hour,
    create_input_df,
    physical_plan,
    raw_file,
    records,
    response,
)

STORM = {"weather_main": "Thunderstorm", "wind_speed": 20.0}


@dataclass
class StreamHarness:
    """Feeds rows of one table to a streaming job, restarting the job for each delivery."""

    job: StreamJob
    table: str
    airports: DataFrame | None = None

    def deliver(self, *rows: dict) -> None:
        input_dir = Path(self.job.root) / "inbox"
        stream_df = read_parquet_stream(
            self.job.spark, str(input_dir), TABLE_SCHEMAS[self.table]
        )
        if rows:
            pq.write_table(
                arrow_table(self.table, rows), input_dir / f"{uuid4().hex}.parquet"
            )
        lookup_dfs = [] if self.airports is None else [self.airports]
        self.job.start(stream_df, *lookup_dfs).awaitTermination()

    def deliver_and_crash(
        self, monkeypatch, fail_after_writes: int, *rows: dict
    ) -> None:
        """Fail the batch after `fail_after_writes` output writes, before it is committed."""
        original_write = VersionStore.write
        write_results = []

        def write_then_fail(*args, **kwargs):
            write_results.append(original_write(*args, **kwargs))
            if len(write_results) == fail_after_writes:
                raise ConnectionError("planned failure")
            return write_results[-1]

        with monkeypatch.context() as patch:
            patch.setattr(VersionStore, "write", write_then_fail)
            with pytest.raises(StreamingQueryException, match="planned failure"):
                self.deliver(*rows)


@pytest.fixture
def airports(spark):
    return create_input_df(spark, "airports", [HOME])


def test_curation_reads_only_new_files_after_restart(spark, airports, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "zone"))
    job = LandingCuration(spark, str(tmp_path / "job"))
    for file_name, expected_count in (("a.json", 3), ("late/b.JSON", 6)):
        zone.write(
            create_input_df(spark, "landing_files", [raw_file(file_name, document())])
        )
        query = job.watch(zone.root, airports)
        query.awaitTermination()
        assert query.lastProgress["numInputRows"] == 1
        assert job.read().count() == expected_count


@pytest.mark.parametrize(
    "job_type", [DelayDistribution, LatestForecasts, SlidingSeverity, DelayAlerts]
)
def test_batch_replay_is_idempotent(spark, airports, tmp_path, monkeypatch, job_type):
    first = [
        forecast_hour(1, 0, **STORM),
        forecast_hour(1, 1, obs_time_utc=hours_after_start(30)),
    ]
    second = [
        forecast_hour(2, 0),
        forecast_hour(2, 1, obs_time_utc=hours_after_start(60), **STORM),
    ]
    baseline, crashed = (
        StreamHarness(job_type(spark, str(tmp_path / name)), "weather_hours", airports)
        for name in "ab"
    )
    baseline.deliver(*first, *second)

    crashed.deliver(*first)
    crashed.deliver_and_crash(monkeypatch, 1, *second)
    crashed.deliver()

    assert_same_rows(crashed.job.read(), records(baseline.job.read()))


def test_responses_are_processed_exactly_once(spark, airports, tmp_path, monkeypatch):
    harness = StreamHarness(
        ResponseFeed(spark, str(tmp_path)), "api_responses", airports
    )
    error_response = response(2, http_status=503)
    harness.deliver(response(1), error_response)
    harness.deliver_and_crash(monkeypatch, 2, response(1), error_response, response(3))
    harness.deliver(response(3))

    assert sorted(row.fetch_id for row in harness.job.hours().collect()) == [
        1,
        1,
        1,
        3,
        3,
        3,
    ]
    assert_same_rows(
        harness.job.quarantine(), [error_response | {"outcome": "http_error"}]
    )


def test_cross_batch_deduplication_is_idempotent_on_replay(spark, tmp_path):
    emitted_ids = []
    key_store = SeenKeyStore(str(tmp_path / "seen"), ["fetch_id"], "fetched_at")
    process_batch = key_store.first_arrivals_to(
        lambda batch_df, _: emitted_ids.append(
            sorted(row.fetch_id for row in batch_df.collect())
        )
    )
    for batch_id, fetch_ids in (
        (0, [1, 1, 90]),
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [90, 2, 3]),
    ):
        process_batch(
            create_input_df(spark, "api_responses", map(response, fetch_ids)), batch_id
        )
    assert emitted_ids == [[1, 90], [2], [2], [3]]


@pytest.mark.parametrize("job_type", [LatestForecasts, SlidingSeverity, DelayAlerts])
def test_duplicate_and_invalid_rows_leave_output_unchanged(
    spark, airports, tmp_path, job_type
):
    harness = StreamHarness(job_type(spark, str(tmp_path)), "weather_hours", airports)
    harness.deliver(forecast_hour(1, lat=None))
    harness.deliver(forecast_hour(2, **STORM))
    stored_rows = records(harness.job.read())
    harness.deliver(forecast_hour(2, **STORM), forecast_hour(3, obs_time_utc=None))

    assert stored_rows
    assert_same_rows(harness.job.read(), stored_rows)


def test_upsert_keeps_newer_forecast_and_writes_only_affected_partitions(
    spark, airports, tmp_path
):
    harness = StreamHarness(
        LatestForecasts(spark, str(tmp_path)), "weather_hours", airports
    )
    harness.deliver(
        forecast_hour(5, 0), forecast_hour(5, 1, obs_time_utc=hours_after_start(500))
    )
    harness.deliver(forecast_hour(9, fetched_at=hours_after_start(-100)))

    assert [row.forecast_id for row in harness.job.read().collect()] == [5, 5]
    written_partitions = [
        path.name for path in tmp_path.glob("forecasts/v0000000001-*/day=*")
    ]
    assert written_partitions == ["day=2025-10-25"]


def test_alert_is_raised_once_and_notifies_only_on_change(spark, airports, tmp_path):
    harness = StreamHarness(
        DelayAlerts(spark, str(tmp_path)), "weather_hours", airports
    )
    storm_forecast = forecast_hour(1, fetched_at=hours_after_start(-9), **STORM)
    harness.deliver(
        storm_forecast, forecast_hour(1, 1, obs_time_utc=hours_after_start(1))
    )
    harness.deliver(storm_forecast)
    harness.deliver(forecast_hour(2, fetched_at=hours_after_start(-3)))

    notices = harness.job.notices().select("batch_id", "notice", "status").collect()
    assert sorted(notices) == [(0, "raised", "active"), (2, "changed", "withdrawn")]


def test_late_response_splits_existing_outage(spark, tmp_path):
    harness = StreamHarness(FeedOutages(spark, str(tmp_path)), "api_responses")

    def get_outage_hours():
        return sorted(row.silent_seconds / 3600 for row in harness.job.read().collect())

    harness.deliver(response(0), response(40, http_status=500))
    assert get_outage_hours() == [40]
    harness.deliver(response(41), response(15))
    assert get_outage_hours() == [15, 26]
    harness.deliver(response(12))
    assert get_outage_hours() == [26]


def test_outage_state_stays_bounded_for_healthy_feed(spark, airports, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    pq.write_table(
        arrow_table("api_responses", map(response, range(500))), input_dir / "a.parquet"
    )
    job = FeedOutages(spark, str(tmp_path / "job"), state_partitions=2)
    query = job.watch(str(input_dir), airports)
    query.awaitTermination()

    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 2
    assert spark.read.format("statestore").load(f"{job.root}/progress").count() == 1


def test_job_with_trigger_interval_keeps_running(spark, airports, tmp_path):
    job = LatestForecasts(spark, str(tmp_path / "job"), interval="100 milliseconds")
    query = job.watch(str(tmp_path / "inbox"), airports)
    try:
        for forecast_id in range(2):
            staging_path = tmp_path / f"{forecast_id}.parquet"
            pq.write_table(
                arrow_table("weather_hours", [forecast_hour(forecast_id)]), staging_path
            )
            staging_path.rename(tmp_path / "inbox" / staging_path.name)
            query.processAllAvailable()
            assert job.read().first().forecast_id == forecast_id
    finally:
        query.stop()


@pytest.mark.parametrize(("max_lateness", "row_count"), [(None, 2), ("2 days", 1)])
def test_late_row_is_counted_only_within_allowed_lateness(
    spark, airports, tmp_path, max_lateness, row_count
):
    job = SlidingSeverity(spark, str(tmp_path), max_lateness=max_lateness)
    harness = StreamHarness(job, "weather_hours", airports)
    harness.deliver(
        forecast_hour(1), forecast_hour(2, obs_time_utc=hours_after_start(999))
    )
    harness.deliver(forecast_hour(1), forecast_hour(3))

    counts = {row["window_start"]: row["row_count"] for row in records(job.read())}
    assert counts[hours_after_start(-3)] == counts[hours_after_start(0)] == row_count


def test_quadrupling_batch_count_at_most_doubles_rows_written(
    spark, sample_dir, tmp_path
):
    rows_written = []
    for num_batches in (3, 12):
        job = LatestForecasts(spark, str(tmp_path / str(num_batches)))
        replay_table(job, sample_dir, "weather_hours", num_batches)
        rows_written.append(
            sum(pq.read_metadata(p).num_rows for p in Path(job.root).rglob("*.parquet"))
        )
    assert rows_written[1] <= 2 * rows_written[0]


def test_change_sets_are_compacted_when_larger_than_base(spark, tmp_path, monkeypatch):
    def sum_by_hour(df: DataFrame) -> DataFrame:
        return df.groupBy("hour").agg(F.sum("total").alias("total"))

    monkeypatch.setattr(changes, "MERGE_SETS", 3)
    table = changes.ChangeTable(
        spark, str(tmp_path), "hour timestamp, total long", "hour", sum_by_hour
    )
    file_counts = []
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(
            spark.createDataFrame([(hours_after_start(0), 10**batch_id)], table.schema),
            batch_id,
        )
        file_counts.append(len(table.read().inputFiles()))
    assert file_counts == [1, 2, 1, 1, 2]
    assert_same_rows(table.read(), [{"hour": hours_after_start(0), "total": 1111}])


def test_batch_reads_only_stored_keys_in_its_range(spark, tmp_path):
    key_store = SeenKeyStore(str(tmp_path), ["fetch_id"], "fetched_at")
    record_keys = key_store.first_arrivals_to(lambda *_: None)
    record_keys(create_input_df(spark, "api_responses", map(response, range(40))), 0)
    stored_keys_df = key_store.before(
        create_input_df(spark, "api_responses", map(response, [3, 5, 30])), 1
    )
    assert sorted(row.fetch_id for row in stored_keys_df.collect()) == [3, 4, 5, 30]
    assert "GreaterThanOrEqual(fetch_id,30)" in physical_plan(stored_keys_df)
