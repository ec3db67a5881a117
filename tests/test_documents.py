"""Test weather document parsing. The malformed JSON samples are synthetic."""

import json

from gustline.functions.strict_json import is_json
from gustline.operators.documents import flatten, has_type_mismatch, parse_documents
from gustline.reports import schema_drift
from gustline.reports.schema_drift import profile_fields
from tests.support import (
    hours_after_start,
    document,
    create_input_df,
    physical_plan,
    raw_file,
    records,
)

VALID = [
    "{}",
    "[]",
    "0",
    '"text"',
    "null",
    ' {"a": 1, "a": 2}\n',
    "1e999",
    '{"closed": false}',
]
INVALID = [
    "",
    " ",
    "{} x",
    "{}{}",
    "{},{}",
    "{}]",
    "{}}",
    '{},"more":{}',
    '1,"closed":true}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": -Infinity}',
    '{"a": 01}',
    '{"a": [1,]}',
    '{"a": "line\nbreak"}',
    '{"a": "\\q"}',
    '{"a": 1} // note',
    "﻿{}",
]


def _create_files_df(spark, *contents):
    files = [raw_file(f"{i:03d}.json", content) for i, content in enumerate(contents)]
    return create_input_df(spark, "landing_files", files)


def _hours(spark, *contents) -> list[dict]:
    hours_df = flatten(parse_documents(_create_files_df(spark, *contents)), "path")
    return records(hours_df.orderBy("path", "doc_pos", "hour_pos"))


def test_is_json_accepts_only_a_single_standard_json_value(spark):
    valid_df = _create_files_df(spark, *VALID, *INVALID, None).filter(
        is_json("content")
    )
    assert [row.content for row in valid_df.collect()] == VALID


def test_invalid_json_parses_to_null_and_has_no_fields(spark):
    files_df = _create_files_df(spark, *INVALID)
    assert parse_documents(files_df).filter("documents IS NOT NULL").isEmpty()
    assert profile_fields(files_df).isEmpty()


def test_truncated_document_produces_no_rows(spark):
    content = document()
    assert _hours(spark, *(content[:length] for length in range(len(content)))) == []


def test_hourly_entry_flattens_to_one_typed_row(spark):
    assert _hours(spark, document([5], timezone="Europe/Dublin")) == [
        {
            "path": "raw/onecall/000.json",
            "doc_pos": 0,
            "hour_pos": 0,
            "lat": 53.4213,
            "lon": -6.2701,
            "timezone": "Europe/Dublin",
            "temp_c": 10.0,
            "feels_like_c": 9.5,
            "humidity": 80,
            "wind_speed": 8.5,
            "clouds": 75,
            "weather_main": "Rain",
            "weather_description": "showers",
            "obs_time_utc": hours_after_start(5),
            "data_source": "real_api",
        }
    ]


def test_type_mismatch_nulls_only_the_affected_value(spark):
    invalid_values = ["80", "NaN", "", True, [80], {"value": 80}]
    hourly = [{"temp": 1, "humidity": value, "clouds": 2} for value in invalid_values]
    hours = _hours(
        spark, json.dumps({"hourly": [*hourly, "no entry", hourly[0]], "lat": 3})
    )

    expected_row = (1.0, None, 2, 3.0)
    actual = [(h["temp_c"], h["humidity"], h["clouds"], h["lat"]) for h in hours]
    assert actual == [expected_row] * len(invalid_values) + [
        (None, None, None, 3.0),
        expected_row,
    ]


def test_numeric_overflow_returns_null_without_failing_job(spark):
    (hour,) = _hours(
        spark, '{"hourly": [{"dt": 1e30, "humidity": 1e12, "clouds": -7.9}]}'
    )
    assert (hour["obs_time_utc"], hour["humidity"], hour["clouds"]) == (None, None, -7)


def test_ambiguous_dst_hour_keeps_distinct_timestamps(spark):
    # Daylight saving time ends between these two hours in the session time zone.
    hours = _hours(spark, document([196, 197]))
    assert [hour["obs_time_utc"] for hour in hours] == [
        hours_after_start(196),
        hours_after_start(197),
    ]


def test_profile_fields_handles_deeply_nested_json(spark):
    nested = '{"a":' * 60 + "[true]" + "}" * 60
    leaf = (
        profile_fields(_create_files_df(spark, nested))
        .filter("json_type = 'boolean'")
        .first()
    )
    assert leaf.field_path == ".".join("a" * 60) + "[]"


def test_profile_fields_avoids_python_udfs_and_logs_skipped_files(
    spark, caplog, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        schema_drift, "materialize", lambda df, _: captured_dfs.append(df) or df
    )
    too_deep = '{"a":' * 1200 + "1" + "}" * 1200
    files_df = _create_files_df(
        spark, '{"a": 1, "a": [[], "2", null, 1.5], "b": {}}', "{", too_deep
    )
    actual = (
        profile_fields(files_df)
        .select("field_path", "json_type", "value_count")
        .collect()
    )

    element_rows = [
        ("a[]", json_type, 1) for json_type in ("array", "null", "number", "string")
    ]
    assert sorted(actual) == [("a", "array", 1), *element_rows, ("b", "object", 1)]
    assert "2 files are corrupt or nested too deeply" in caplog.text
    assert not any(
        keyword in physical_plan(captured_dfs[0]) for keyword in ("Python", "Arrow")
    )


def test_duplicate_key_does_not_mask_type_mismatch(spark):
    content = '{"x": 1, "x": 2, "hourly": [{"humidity": "80", "temp": 3}]}'
    assert (
        parse_documents(_create_files_df(spark, content))
        .select(has_type_mismatch())
        .first()[0]
    )
    assert [(hour["humidity"], hour["temp_c"]) for hour in _hours(spark, content)] == [
        (None, 3)
    ]
