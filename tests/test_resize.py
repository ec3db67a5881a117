"""Tests for resizing to an exact row count and jittering synthetic replicas."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from gustline.operators import ranks, resize
from gustline.operators.scoring import with_scores
from gustline.sources.tables import read_table
from tests.support import assert_same_rows, forecast_hour, create_input_df, records

UNCHANGED_COLUMNS = (
    "lat",
    "lon",
    "timezone",
    "weather_main",
    "weather_description",
    "obs_time_utc",
)
JITTERED_COLUMNS = ("temp_c", "feels_like_c", "wind_speed", "humidity", "clouds")


def _hours(spark, count):
    df = create_input_df(
        spark, "weather_hours", [forecast_hour(i) for i in range(count)]
    )
    return df.withColumn("row_id", xxhash64("forecast_id"))


def _key(row):
    return row["forecast_id"], row["hour_pos"]


def _within(value, low, high):
    return math.isnan(value) if math.isnan(low) else low <= value <= high


def _assert_is_jittered_copy(replica, source_row):
    assert replica["data_source"] == "synthetic"
    assert [repr(replica[name]) for name in UNCHANGED_COLUMNS] == [
        repr(source_row[name]) for name in UNCHANGED_COLUMNS
    ]
    for name in ("temp_c", "feels_like_c"):
        original = source_row[name]
        assert (
            replica[name] is None
            if original is None
            else _within(replica[name], original - 2, original + 2)
        )
    clamped_columns = (
        ("wind_speed", 3, math.inf),
        ("humidity", 10, 100),
        ("clouds", 15, 100),
    )
    for name, max_jitter, upper_bound in clamped_columns:
        original = source_row[name]
        low, high = (
            (0, 0)
            if original is None
            else np.clip([original - max_jitter, original + max_jitter], 0, upper_bound)
        )
        assert _within(replica[name], low, high)


@pytest.mark.parametrize("target", [0, 1, 39, 40, 41, 80, 101, 40 * 64, 40 * 65, 9001])
def test_resize_returns_exact_target_row_count(spark, target):
    rows = records(resize.resize(_hours(spark, 40), 40, target))
    real_ids = [row["forecast_id"] for row in rows if row["data_source"] == "real_api"]
    counts_per_id = Counter(row["forecast_id"] for row in rows).values()

    assert len(rows) == target
    assert len(real_ids) == len(set(real_ids)) == min(40, target)
    assert max(counts_per_id, default=0) - min(counts_per_id, default=0) <= 1


def test_resize_of_empty_input_returns_empty_result(spark):
    assert resize.resize(_hours(spark, 0), 0, 100).isEmpty()


def test_resize_is_independent_of_partitioning(spark):
    hours = _hours(spark, 50)
    assert_same_rows(
        resize.resize(hours.repartition(7), 50, 175),
        records(resize.resize(hours.coalesce(1), 50, 175)),
    )


def test_histogram_search_finds_key_at_any_rank(spark, monkeypatch):
    monkeypatch.setattr(ranks, "MAX_SORTED_KEYS", 2)
    rng = Random(3)
    leading_keys = [
        -(2**63),
        -1,
        0,
        2**62,
        2**62 + 1,
        2**62 + 10**9,
        2**63 - 1,
    ] + [17] * 5
    keys = [
        (rng.choice(leading_keys), rng.choice([0, 1, rng.getrandbits(30)]))
        for _ in range(400)
    ]
    df = spark.createDataFrame(keys, "a long, b int")
    for rank in (1, 2, 57, 200, 311, 399, 400):
        assert ranks.find_key_at_rank(df, ["a", "b"], rank) == sorted(keys)[rank - 1]
    with pytest.raises(ValueError, match="fewer rows"):
        ranks.find_key_at_rank(df, ["a", "b"], 401)


def test_jitter_is_uniform_and_independent(spark):
    replicas = records(resize.replicate(_hours(spark, 100), 200))
    source_row = forecast_hour(0)
    deltas = np.array(
        [
            [replica[name] - source_row[name] for name in JITTERED_COLUMNS]
            for replica in replicas
        ]
    )
    tolerance = 5 / math.sqrt(len(replicas))

    assert set(deltas[:, 3]) == set(range(-10, 11))
    assert set(deltas[:, 4]) == set(range(-15, 16))
    assert deltas.var(axis=0) == pytest.approx(
        [4 / 3, 4 / 3, 3, 440 / 12, 80], rel=tolerance
    )
    assert np.abs(deltas.mean(axis=0) / deltas.std(axis=0)).max() < tolerance
    assert np.abs(np.corrcoef(deltas.T) - np.eye(5)).max() < tolerance


def test_each_row_gets_three_jittered_and_rescored_replicas(spark, any_dir):
    source_rows = records(read_table(spark, any_dir, "weather_hours"))
    replicas_df = resize.jitter_replicas(spark, any_dir)
    replicas = records(replicas_df)

    expected = Counter(
        (*_key(row), rep_id) for row in source_rows for rep_id in range(3)
    )
    assert (
        Counter((*_key(replica), replica["rep_id"]) for replica in replicas) == expected
    )
    by_key = {_key(row): row for row in source_rows}
    for replica in replicas:
        _assert_is_jittered_copy(replica, by_key[_key(replica)])
    assert with_scores(replicas_df).drop("noise").exceptAll(replicas_df).isEmpty()


def test_duplicate_rows_get_distinct_jitter(spark, awkward_dir):
    temperatures = defaultdict(list)
    for replica in records(
        resize.jitter_replicas(spark, awkward_dir).filter("abs(temp_c) < 500")
    ):
        temperatures[_key(replica)].append(replica["temp_c"])
    assert max(map(len, temperatures.values())) > 3
    assert all(len(set(samples)) == len(samples) for samples in temperatures.values())


def test_expansion_keeps_real_rows_and_assigns_extra_replicas_to_earliest(
    spark, any_dir
):
    source_rows = sorted(records(read_table(spark, any_dir, "weather_hours")), key=_key)
    rows = records(resize.expand_to_target(spark, any_dir))

    expected = Counter(
        (*_key(row), rep_id) for row in source_rows for rep_id in (None, 0)
    )
    expected.update((*_key(row), 1) for row in source_rows[: len(source_rows) // 2])
    assert Counter((*_key(row), row["rep_id"]) for row in rows) == expected
    by_key = {_key(row): row for row in source_rows}
    for row in rows:
        if row["rep_id"] is None:
            assert row["data_source"] == "real_api"
            assert all(
                repr(row[name]) == repr(by_key[_key(row)][name])
                for name in JITTERED_COLUMNS
            )
        else:
            _assert_is_jittered_copy(row, by_key[_key(row)])
