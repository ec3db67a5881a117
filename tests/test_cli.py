"""Test the CLI commands end to end, in the order an operator would run them."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gustline import cli
from gustline.cli import commands
from gustline.cli.names import STREAMS
from gustline.sources.landing import LandingZone
from tests.support import (
    arrow_table,
    write_data_folder,
    document,
    forecast_hour,
    create_input_df,
    raw_file,
    response,
    served_hour,
)


@pytest.fixture
def command(spark):
    def run(*args: str, **options: object) -> dict:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return cli.execute(spark, cli.parse([*args, *flags]))

    return run


@pytest.fixture
def data(tmp_path) -> Path:
    tables = {
        "api_responses": [response(1), response(2), response(3, http_status=500)],
        "weather_hours": [forecast_hour(1), forecast_hour(2, humidity=130)],
        "served_hours": [served_hour()] * 2,
    }
    return Path(write_data_folder(tmp_path / "data", **tables))


@pytest.fixture
def raw(spark, tmp_path) -> Path:
    files_df = create_input_df(spark, "landing_files", [raw_file("a.json", document())])
    LandingZone(spark, str(tmp_path / "raw")).write(files_df)
    return tmp_path / "raw"


def test_run_command_executes_all_stages(command, data, raw, tmp_path):
    report = command(
        "run",
        run_dir=tmp_path / "runs" / "run_no=7",
        responses=data / "api_responses.parquet",
        raw=raw,
        snapshots=tmp_path / "curated",
        serving=tmp_path / "serving",
        target="all",
    )
    assert report["published"]["rows_inserted"] == 9
    assert command("rescore", snapshots=tmp_path / "curated")["changed_rows"] == 0

    command("run-log", runs=tmp_path / "runs", out=tmp_path / "log")
    log = pq.read_table(tmp_path / "log").to_pylist()
    written_counts = {
        (entry["run_no"], entry["stage"]): entry["written_count"] for entry in log
    }
    assert written_counts == {(7, "ingest"): 2, (7, "curate"): 9, (7, "publish"): 9}


def test_commands_can_read_archive_instead_of_raw_files(command, raw, tmp_path):
    archive = tmp_path / "archive"
    assert command("archive", raw=raw, archive=archive) == {"files_added": 1}

    flags = (f"--raw={archive}", "--from-archive")
    assert (
        command("curate", *flags, snapshots=tmp_path / "runs", target="all")[
            "final_rows"
        ]
        == 3
    )
    assert (
        command("check-files", *flags, quarantine=tmp_path / "faulty")["accepted"] == 1
    )
    assert command("backfill", *flags, out=tmp_path / "days")["rows"] == 3
    assert command("backfill", raw=raw, out=tmp_path / "days")["rows"] == 0


def test_commands_can_use_inventory_instead_of_file_listing(
    spark, command, raw, tmp_path
):
    files_df = create_input_df(
        spark, "landing_files", [raw_file("b.json", document(range(5)))]
    )
    LandingZone(spark, str(raw)).write(files_df)
    files_df.select("path").write.parquet(str(tmp_path / "inventory"))

    flags = (f"--raw={raw}", f"--inventory={tmp_path / 'inventory'}")
    assert (
        command("curate", *flags, snapshots=tmp_path / "runs", target="all")[
            "final_rows"
        ]
        == 5
    )
    assert command("backfill", *flags, out=tmp_path / "days")["rows"] == 5
    assert command("backfill", raw=raw, out=tmp_path / "days")["rows"] == 3


def test_validates_and_repairs_hourly_rows_then_writes_history(command, data, tmp_path):
    hours_path = data / "weather_hours.parquet"
    report = command(
        "check-hours",
        hours=hours_path,
        out=tmp_path / "ok",
        quarantine=tmp_path / "bad",
    )
    assert report == {"checked": 2, "accepted": 1, "faulty": 1}
    assert (
        command("repair", hours=tmp_path / "ok", out=tmp_path / "mended")["rows"] == 1
    )
    assert (
        command("history", hours=tmp_path / "mended", out=tmp_path / "history")["rows"]
        == 1
    )


def test_query_writes_result_and_returns_preview(command, data, tmp_path):
    report = command("query", "wind_band_severity", data=data, out=tmp_path / "bands")
    assert report["rows"] == 1
    assert '"wind_band":"<7","row_count":2' in report["preview"][0]


def test_stream_resumes_from_checkpoint(spark, command, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "job"
    input_dir.mkdir()
    for batch_id in range(2):
        hours = arrow_table("weather_hours", [forecast_hour(batch_id)])
        pq.write_table(hours, input_dir / f"{batch_id}.parquet")
        assert command("stream", "distribution", source=input_dir, out=output_dir) == {
            "last_batch": batch_id
        }
    assert STREAMS["distribution"](spark, str(output_dir)).read().first().row_count == 2


def test_reads_secrets_from_argument_file(tmp_path):
    # The JDBC URL and password are dummy values.
    secrets_file = tmp_path / "database.args"
    secrets_file.write_text(
        "--serving=jdbc:postgresql://db.invalid/x\n--jdbc-property=password=a=b\n"
    )
    options = cli.parse(["publish", "--snapshots=curated", f"@{secrets_file}"])
    assert options.jdbc_property == [("password", "a=b")]


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["curate", "--raw=a"],
        ["curate", "--raw=a", "--snapshots=b", "--target=many"],
        ["query", "no_such_report", "--data=a", "--out=b"],
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.parse(arguments)


def test_fetch_requests_only_airports_currently_due(command, data, monkeypatch):
    monkeypatch.setattr(commands, "http_service", lambda _: lambda airport: (200, "{}"))
    stale_path = data / "api_responses.parquet"
    fresh_path = data / "first"
    assert command("fetch", url_template="", due_after=stale_path, out=fresh_path) == {
        "responses": 4
    }
    assert command("fetch", url_template="", due_after=fresh_path, out=data / "b") == {
        "responses": 0
    }
