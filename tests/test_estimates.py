"""Test that approximate reports match brute-force results within their stated error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from gustline.reports import estimates
from gustline.sources.tables import read_table
from tests.support import hours_after_start, write_data_folder, records, served_hour


def test_quantile_rank_error_is_within_half_a_percent(spark, any_dir):
    values = defaultdict(list)
    for row in records(read_table(spark, any_dir, "served_hours")):
        for measure in ("delay_minutes", "wind_speed"):
            if row[measure] is not None and math.isfinite(row[measure]):
                values[row["airport_code"], measure].append(row[measure])
                values[None, measure].append(row[measure])

    actual = estimates.approx_delay_quantiles(spark, any_dir).collect()

    expected_keys = Counter((*key, pct) for key in values for pct in (50, 90, 99))
    assert Counter(row[:3] for row in actual) == expected_keys
    for airport_code, measure, pct, count, estimate in actual:
        group = np.array(values[airport_code, measure])
        assert count == len(group)
        assert (group < estimate).sum() <= (pct / 100 + 0.005) * count + 1
        assert (group <= estimate).sum() >= (pct / 100 - 0.005) * count - 1


def _check_coverage(spark, data_dir):
    hours = defaultdict(list)
    for row in records(read_table(spark, data_dir, "curated_runs")):
        if row["obs_time_utc"] is not None and row["airport_code"] != "UNK":
            hour = row["obs_time_utc"].timestamp() // 3600
            hours[row["run_ts"], row["weather_main"]].append(
                (row["airport_code"], hour)
            )

    actual = estimates.approx_airport_hour_coverage(spark, data_dir).collect()

    assert {row[:2]: row.row_count for row in actual} == {
        k: len(v) for k, v in hours.items()
    }
    for run_ts, condition, _, run_estimate, cumulative_estimate in actual:
        history = [
            hours[run, main]
            for run, main in hours
            if main == condition and run <= run_ts
        ]
        assert run_estimate == pytest.approx(
            len(set(hours[run_ts, condition])), rel=0.05, abs=2
        )
        assert cumulative_estimate == pytest.approx(
            len(set().union(*history)), rel=0.05, abs=2
        )


def test_coverage_is_within_five_percent(spark, any_dir):
    _check_coverage(spark, any_dir)


def test_coverage_sketches_stay_accurate_at_high_cardinality(spark, tmp_path):
    rows = [
        served_hour(
            run_ts=f"run{run}",
            airport_code=f"A{n % 97}",
            obs_time_utc=hours_after_start(n // 97),
        )
        for run in range(3)
        for n in range(20_000 * run, 20_000 * run + 50_000)
    ]
    _check_coverage(spark, write_data_folder(tmp_path, curated_runs=rows))


def _stratum(row):
    return row["airport_code"], row["delay_bucket"]


def test_sample_contains_weighted_source_rows_from_every_stratum(spark, any_dir):
    source_rows = records(read_table(spark, any_dir, "served_hours"))
    sample = records(estimates.stratified_dashboard_sample(spark, any_dir))
    sizes = Counter(map(_stratum, source_rows))

    assert Counter(map(_stratum, sample)) == {
        key: min(size, 25) for key, size in sizes.items()
    }
    for row in sample:
        size = sizes[_stratum(row)]
        assert row.pop("sample_weight") == pytest.approx(size / min(size, 25))
    assert Counter(map(repr, sample)) <= Counter(map(repr, source_rows))


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    rows = [served_hour(delay_minutes=0)] * 2000 + [served_hour(delay_minutes=1)] * 2000
    data_dir = write_data_folder(tmp_path, served_hours=rows)
    sample_df = estimates.stratified_dashboard_sample(spark, data_dir, per_stratum=400)
    assert sample_df.filter("delay_minutes = 1").count() == pytest.approx(200, abs=50)
