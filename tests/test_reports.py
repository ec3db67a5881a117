"""Tests for reports on small inputs with hand-calculated expected results."""

import math

import pytest

from gustline.reports.feed import find_due_airports
from gustline.reports.spatial import find_alternate_airports
from tests.support import (
    HOME,
    hours_after_start,
    create_input_df,
    records,
    response,
    served_hour,
)


@pytest.mark.parametrize(
    ("hour", "due"), [(0, True), (7, False), (7.01, True), (9999, True)]
)
def test_airport_is_due_six_hours_after_last_successful_call(spark, hour, due):
    responses = create_input_df(
        spark, "api_responses", [response(1), response(5, http_status=500)]
    )
    result = find_due_airports(
        create_input_df(spark, "airports", [HOME]),
        responses,
        as_of=hours_after_start(hour),
    )
    assert result.count() == due


def test_each_delayed_hour_gets_nearest_alternate_or_null(spark):
    airports = [
        {"airport_code": f"A{n:02}", "lat": 0.0, "lon": n / 100} for n in range(12)
    ]
    airports.append({"airport_code": "ALONE", "lat": 40.0, "lon": 0.0})
    delayed = [("A00", 0), ("A00", 1), ("A00", 2), ("A01", 2), ("ALONE", 0), ("UNK", 0)]
    on_time = [("A01", 0), ("A02", 0), ("A11", 1)]
    served = [
        served_hour(
            airport_code=code,
            obs_time_utc=hours_after_start(hour),
            is_delayed=(code, hour) in delayed,
        )
        for code, hour in delayed + on_time
    ]
    result = find_alternate_airports(
        create_input_df(spark, "served_hours", served),
        create_input_df(spark, "airports", airports),
    )
    assert sorted(
        tuple(row.values()) for row in records(result.drop("delay_minutes"))
    ) == [
        ("A00", hours_after_start(0), "A01", 1112),
        ("A00", hours_after_start(1), "A11", 12231),
        ("A00", hours_after_start(2), None, None),
        ("A01", hours_after_start(2), None, None),
        ("ALONE", hours_after_start(0), None, None),
    ]
