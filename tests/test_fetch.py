"""Tests for the fetch job using a mocked weather service. No test opens a network connection."""

import urllib.request
from unittest.mock import MagicMock
from urllib.error import HTTPError, URLError

import pytest

from gustline.plans.fetch import fetch, http_service
from gustline.plans.ingest import IngestReport, ingest
from gustline.reports.feed import find_due_airports
from gustline.sources.landing import LandingZone
from gustline.sources.tables import default_airports, read_parquet
from gustline.sources.versions import VersionStore
from tests.support import HOME

# Dummy URL used only in tests.
URL_TEMPLATE = "https://weather.invalid/forecast?lat={lat}&lon={lon}"


def test_failed_calls_do_not_block_others_and_remain_due(spark, tmp_path):
    failures = {"ORK": (429, "Too Many Requests"), "NOC": (None, None)}
    airports = default_airports(spark)
    output_dir = str(tmp_path / "responses")

    call_count = fetch(
        airports,
        lambda airport: failures.get(airport["airport_code"], (200, "{}")),
        output_dir,
    )

    responses = read_parquet(spark, output_dir, "api_responses")
    zone = LandingZone(spark, str(tmp_path / "zone"))
    log_store = VersionStore(spark, str(tmp_path / "log"))
    rejected = {"no_answer": 1, "http_error": 1, "bad_body": 0}
    assert call_count == 4
    assert ingest(responses, zone, log_store) == IngestReport(
        4, rejected, files_landed=2
    )
    assert {
        row.airport_code for row in find_due_airports(airports, responses).collect()
    } == {*failures}


def test_http_service_requests_airport_coordinates(monkeypatch):
    urlopen = MagicMock()
    mock_response = urlopen.return_value.__enter__.return_value
    mock_response.status, mock_response.read.return_value = 200, '{"sky": "☂"}'.encode()
    monkeypatch.setattr(urllib.request, "urlopen", urlopen)

    assert http_service(URL_TEMPLATE)(HOME) == (200, '{"sky": "☂"}')
    assert urlopen.call_args.args == (
        "https://weather.invalid/forecast?lat=53.4213&lon=-6.2701",
    )


@pytest.mark.parametrize(
    ("error", "stored"),
    [
        (
            HTTPError(URL_TEMPLATE, 401, "Unauthorized", None, None),
            (401, "Unauthorized"),
        ),
        (URLError("no such host"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_service_returns_errors_as_responses(monkeypatch, error, stored):
    monkeypatch.setattr(urllib.request, "urlopen", MagicMock(side_effect=error))
    assert http_service(URL_TEMPLATE)(HOME) == stored
