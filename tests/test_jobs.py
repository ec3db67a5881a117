"""Tests for batch job reports, outputs, failure recovery and idempotency."""

import json
import logging
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gustline.operators.calls import CALL_LOG_SCHEMA
from gustline.plans import archive, backfill, extracts, history, quarantine
from gustline.plans.ingest import IngestReport, ingest
from gustline.plans.repair import RepairReport, repair_hours
from gustline.plans.sql import CURATE_ALL_HOURS
from gustline.sources.landing import LandingZone
from gustline.sources.tables import read_table
from gustline.sources.versions import VersionStore
from tests.support import (
    HOME,
    assert_same_rows,
    hours_after_start,
    document,
    read_files_recursively,
    forecast_hour,
    create_input_df,
    raw_file,
    records,
    response,
    served_hour,
)

# Synthetic test data: a truncated JSON document.
TRUNCATED_DOCUMENT = document()[:-9]


@pytest.fixture
def airports(spark):
    return create_input_df(spark, "airports", [HOME])


def _fail(*_):
    raise ConnectionError("planned failure")


def test_ingest_lands_latest_valid_response_and_logs_rejections(spark, tmp_path):
    responses = [
        response(1, fetched_at=hours_after_start(1e-4), body='{"call": 1}'),
        *[response(2, fetched_at=hours_after_start(0))] * 2,
        response(3, fetched_at=hours_after_start(2e-4), body=TRUNCATED_DOCUMENT),
        response(4, http_status=429),
        response(5, http_status=None),
    ]
    zone = LandingZone(spark, str(tmp_path / "zone"))
    log_store = VersionStore(spark, str(tmp_path / "log"))
    rejected = {"no_answer": 1, "http_error": 1, "bad_body": 1}

    for _ in range(2):
        report = ingest(
            create_input_df(spark, "api_responses", responses), zone, log_store
        )
        assert report == IngestReport(responses=5, rejected=rejected, files_landed=1)
        landed = read_files_recursively(tmp_path / "zone")
        assert landed == {"raw/onecall/HOME_20251025_000000.json": b'{"call": 1}'}
    assert (
        log_store.read_latest(CALL_LOG_SCHEMA)
        .filter("outcome = 'bad_body'")
        .first()
        .body
        == TRUNCATED_DOCUMENT
    )


def _row_key(row):
    return tuple(row[name] for name in sorted(row))


def test_repair_applies_only_unambiguous_fixes_and_is_idempotent(
    spark, airports, tmp_path
):
    repairable = forecast_hour(1, lat=53.42, weather_main=" RAIN ", temp_c=283.15)
    unrepairable = forecast_hour(
        2, lat=50.0, weather_main="rainy", temp_c=999.0, feels_like_c=None
    )
    first_run_dir = str(tmp_path / "once")
    second_run_dir = str(tmp_path / "twice")

    report = repair_hours(
        create_input_df(spark, "weather_hours", [repairable, unrepairable]),
        airports,
        first_run_dir,
    )

    repaired = forecast_hour(
        1, weather_main="Rain", repairs="position,condition,kelvin"
    )
    assert_same_rows(
        spark.read.parquet(first_run_dir), [repaired, unrepairable | {"repairs": ""}]
    )
    assert report == RepairReport(2, {"position": 1, "condition": 1, "kelvin": 1})
    second_report = repair_hours(
        spark.read.parquet(first_run_dir).drop("repairs"), airports, second_run_dir
    )
    assert not any(second_report.repaired.values())


def test_refresh_extracts_replaces_every_panel(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    for code in ("OLD", "NEW"):
        served = create_input_df(
            spark, "served_hours", [served_hour(airport_code=code)]
        )
        extracts.refresh_extracts(served, store)
    labels = extracts.read_extracts(store).select("panel", "label").collect()
    assert sorted(labels) == [("airport", "NEW"), ("weather", "Clear"), ("wind", "<7")]


def test_quarantine_preserves_invalid_file_content(spark, tmp_path):
    files = [
        raw_file("good.json", document()),
        raw_file("cut.json", TRUNCATED_DOCUMENT),
    ]
    quarantine_dir = str(tmp_path / "quarantine")
    report = quarantine.quarantine_files(
        create_input_df(spark, "landing_files", files), quarantine_dir
    )
    assert report == quarantine.QuarantineReport(checked=2, accepted=1, faulty=1)
    assert spark.read.parquet(quarantine_dir).first().content == TRUNCATED_DOCUMENT


def test_union_of_accepted_and_quarantined_hours_equals_input(
    spark, awkward_dir, tmp_path
):
    hours = read_table(spark, awkward_dir, "weather_hours")
    output_dirs = str(tmp_path / "accepted"), str(tmp_path / "quarantine")
    report = quarantine.quarantine_hours(hours, *output_dirs)
    accepted, quarantined = map(spark.read.parquet, output_dirs)

    assert (report.accepted, report.faulty) == (accepted.count(), quarantined.count())
    assert_same_rows(accepted.unionByName(quarantined.drop("faults")), records(hours))


def test_archive_excludes_uncommitted_output_of_killed_run(spark, tmp_path):
    files = create_input_df(spark, "landing_files", [raw_file("a.json", document())])
    orphaned_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202510250000_0001_m_000000"
    )
    archive.archive_files(files, str(orphaned_task_dir))

    assert archive.archive_files(files, str(tmp_path)) == 1
    assert archive.read_archive(spark, str(tmp_path)).count() == 1


def test_get_current_files_returns_latest_version(spark, tmp_path):
    versions = [
        raw_file("a.json", document([hour]), hours_after_start(hour))
        for hour in range(2)
    ]
    for version in versions:
        archive.archive_files(
            create_input_df(spark, "landing_files", [version]),
            str(tmp_path / "archive"),
        )
    archived = archive.read_archive(spark, str(tmp_path / "archive"))

    assert archived.count() == 2
    assert_same_rows(archive.get_current_files(archived), versions[1:])


def test_backfill_processes_only_new_files_and_their_partitions(
    spark, airports, tmp_path
):
    table = backfill.IncrementalTable(spark, str(tmp_path))
    old_file = raw_file("a.json", document([0, 24]))
    new_file = raw_file("b.json", document([25, 48]))
    unaffected_partition = tmp_path / "hours" / "obs_date=2025-10-25"
    table.load(create_input_df(spark, "landing_files", [old_file]), airports)
    before = read_files_recursively(unaffected_partition)

    loads = [
        table.load(
            create_input_df(spark, "landing_files", [old_file, new_file]), airports
        )
        for _ in range(2)
    ]

    assert [(load.files, load.rows) for load in loads] == [(1, 2), (0, 0)]
    assert before and read_files_recursively(unaffected_partition) == before
    assert table.read().count() == 4


def test_backfill_retry_after_partial_write_creates_no_duplicates(
    spark, airports, tmp_path, monkeypatch
):
    table = backfill.IncrementalTable(spark, str(tmp_path))
    files = create_input_df(spark, "landing_files", [raw_file("a.json", document())])
    with monkeypatch.context() as patch:
        patch.setattr(backfill, "write_parquet", _fail)
        with pytest.raises(ConnectionError):
            table.load(files, airports)
    assert table.read().isEmpty()
    table.load(files, airports)
    assert table.read().count() == 3


def test_history_supports_point_in_time_queries(spark, airports):
    hours = [
        forecast_hour(i, fetched_at=hours_after_start(i), weather_main=condition)
        for i, condition in enumerate(["Clear", "Clear", "Rain", "Clear"])
    ]
    versions = history.build_severity_versions(
        create_input_df(spark, "weather_hours", hours), airports
    )
    snapshots = [
        [
            (v.version_no, v.severity_score)
            for v in history.get_versions_as_of(
                versions, hours_after_start(h)
            ).collect()
        ]
        for h in (-1, 1.5, 2, 9)
    ]
    assert snapshots == [[], [(1, 5)], [(2, 30)], [(3, 5)]]


def test_reverted_content_becomes_current_version(spark, tmp_path):
    arrivals = [(0, "A"), (1, "B"), (2, "A"), (3, "A"), (1, "B")]
    batches = (
        create_input_df(
            spark, "landing_files", [raw_file("a.json", c, hours_after_start(h))]
        )
        for h, c in arrivals
    )
    assert [archive.archive_files(files, str(tmp_path)) for files in batches] == [
        1,
        1,
        1,
        0,
        0,
    ]
    current = archive.get_current_files(archive.read_archive(spark, str(tmp_path)))
    assert_same_rows(current, [raw_file("a.json", "A", hours_after_start(2))])
