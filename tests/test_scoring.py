"""Tests for scoring rule thresholds, and for noise against an independent hash implementation."""

import itertools
import math
import struct

import pytest
import xxhash
from pyspark.sql.functions import lit

from gustline.functions import scoring
from gustline.operators.airports import with_airport
from gustline.operators.scoring import with_scores
from gustline.sources.tables import default_airports
from tests.support import (
    HOME,
    hours_after_start,
    forecast_hour,
    create_input_df,
    records,
    served_hour,
)


def test_severity_sums_points_at_every_threshold(spark):
    condition_points = {
        "Thunderstorm": 45,
        "Snow": 35,
        "Rain": 25,
        "Fog": 18,
        "Drizzle": 15,
    }
    condition_points |= dict.fromkeys(["Mist", "rain", "Rain ", None], 0)
    wind_points = {
        None: 0,
        -1.0: 0,
        6.99: 0,
        7.0: 8,
        9.99: 8,
        10.0: 18,
        14.0: 30,
        math.nan: 30,
    }
    cloud_points = {None: 0, 69: 0, 70: 5, 89: 5, 90: 10, 250: 10}
    cases = list(itertools.product(condition_points, wind_points, cloud_points))
    hours = [served_hour(weather_main=m, wind_speed=w, clouds=c) for m, w, c in cases]

    scored = records(with_scores(create_input_df(spark, "served_hours", hours)))

    assert [row["severity_score"] for row in scored] == [
        5 + condition_points[m] + wind_points[w] + cloud_points[c] for m, w, c in cases
    ]
    assert all(
        r["delay_minutes"] == r["noise"] // 8 + r["severity_score"] // 2 for r in scored
    )


@pytest.mark.parametrize(
    ("minutes", "delayed", "bucket"),
    [
        (14, False, "On-time"),
        (15, True, "15–29"),
        (29, True, "15–29"),
        (30, True, "30–59"),
        (59, True, "30–59"),
        (60, True, "60+"),
    ],
)
def test_delay_flag_and_bucket_boundaries(spark, minutes, delayed, bucket):
    delay = lit(minutes)
    labels = spark.range(1).select(
        scoring.is_delayed(delay), scoring.delay_bucket(delay)
    )
    assert tuple(labels.first()) == (delayed, bucket)


def _chained_hash(row: dict) -> int:
    time = row["obs_time_utc"]
    condition = row["weather_main"]
    parts = [
        row["airport_code"].encode(),
        None if time is None else struct.pack("<q", round(time.timestamp() * 1e6)),
        None if condition is None else condition.encode(),
    ]
    digest = 42
    for part in parts:
        digest = digest if part is None else xxhash.xxh64_intdigest(part, seed=digest)
    return struct.unpack("<q", struct.pack("<Q", digest))[0]


def test_noise_matches_chained_hash_of_airport_time_and_condition(spark):
    keys = itertools.product(
        ["DUB", "UNK"],
        [hours_after_start(0), hours_after_start(0.5), None],
        ["Rain", "", "é" * 40, None],
    )
    hours = [
        served_hour(airport_code=a, obs_time_utc=t, weather_main=m) for a, t, m in keys
    ]
    scored = records(with_scores(create_input_df(spark, "served_hours", hours)))
    assert [row["noise"] for row in scored] == [
        _chained_hash(row) % 100 for row in hours
    ]


def test_airport_lookup_requires_exact_coordinates(spark):
    coordinates = [
        (53.4213, -6.2701),
        (52.69, -8.9248),
        (53.42130001, -6.2701),
        (None, None),
    ]
    hours = [
        forecast_hour(i, lat=lat, lon=lon) for i, (lat, lon) in enumerate(coordinates)
    ]
    result = with_airport(
        create_input_df(spark, "weather_hours", hours), default_airports(spark)
    )
    codes = [row.airport_code for row in result.orderBy("forecast_id").collect()]
    assert codes == ["DUB", "SNN", "UNK", "UNK"]


def test_airport_lookup_does_not_match_nan_join_keys(spark):
    hours = create_input_df(spark, "weather_hours", [forecast_hour(1, lat=math.nan)])
    airports = create_input_df(spark, "airports", [HOME | {"lat": math.nan}])
    assert with_airport(hours, airports).first().airport_code == "UNK"
