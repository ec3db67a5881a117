"""Tests that partitioning a merge by hour span shuffles less, with the same results and bounded tasks."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from gustline.operators.airports import to_airport_hours, read_airport_hours
from gustline.operators.forecasts import (
    SPAN_HOURS,
    repartition_by_airport_hour,
    newest_rows,
)
from gustline.plans import merge
from gustline.session import session_settings
from tests.support import (
    HOME,
    assert_same_rows,
    hours_after_start,
    forecast_hour,
    create_input_df,
    records,
    work_done,
)

PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


# With few airports, columns compress well in any row order, so the savings are smaller.
@pytest.mark.parametrize(("sites", "at_most"), [(200, 0.85), (20, 0.95)])
def test_span_partitioning_shuffles_fewer_bytes_than_hourly_partitioning(
    spark, tmp_path, sites, at_most
):
    airports = spark.range(sites).selectExpr(
        "concat('A', id) AS airport_code", "sin(id) AS lat", "cos(id) AS lon"
    )
    hours = spark.range(sites * 100 * 48, numPartitions=1).selectExpr(
        "id DIV 48 AS forecast_id",
        "int(id % 48) AS hour_pos",
        f"timestamp_seconds(1761350400 + forecast_id DIV {sites} * 6 * 3600) AS fetched_at",
        f"sin(forecast_id % {sites}) AS lat",
        f"cos(forecast_id % {sites}) AS lon",
        "'Europe/Dublin' AS timezone",
        *(
            f"pmod(hash(id, '{c}'), 300) / 10 AS {c}"
            for c in ("temp_c", "feels_like_c")
        ),
        *(
            f"pmod(hash(id, '{c}'), 50) AS {c}"
            for c in ("humidity", "wind_speed", "clouds")
        ),
        "'Clear' AS weather_main",
        "'clear sky' AS weather_description",
        "timestamp_seconds(unix_seconds(fetched_at) + 3600 * hour_pos) AS obs_time_utc",
    )

    def measure_shuffle_bytes(df):
        with work_done(spark, tmp_path) as metrics:
            df.write.save(format="noop", mode="append")
        return metrics["bytes_shuffled"]

    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        baseline_bytes = measure_shuffle_bytes(
            newest_rows(to_airport_hours(hours, airports))
        )
        assert (
            measure_shuffle_bytes(merge.build_serving_updates(hours, airports))
            < at_most * baseline_bytes
        )


def test_span_partitioning_selects_same_latest_rows_on_edge_cases(spark, awkward_dir):
    hours = read_airport_hours(spark, awkward_dir)
    assert_same_rows(newest_rows(hours, in_spans=True), records(newest_rows(hours)))


def test_each_hour_in_span_has_one_update_despite_duplicates_and_nulls(spark):
    times = [
        hours_after_start(hour + 0.5) for hour in (-500_000, *range(-1, SPAN_HOURS + 1))
    ]
    rows = [
        forecast_hour(
            forecast_id, pos, obs_time_utc=time, humidity=forecast_id, weather_main=None
        )
        for forecast_id in (2, 1, 2)
        for pos, time in enumerate(times)
    ]
    null_key_rows = [forecast_hour(3, obs_time_utc=None), forecast_hour(4, lat=None)]
    hours = create_input_df(spark, "weather_hours", rows + null_key_rows)
    updates = records(
        merge.build_serving_updates(hours, create_input_df(spark, "airports", [HOME]))
    )
    assert sorted(row["obs_time_utc"] for row in updates) == times
    assert {(row["humidity"], row["weather_main"]) for row in updates} == {(2, None)}


@pytest.mark.parametrize("rows", [20_000, 80_000])
def test_skewed_span_is_split_across_partitions(spark, rows):
    hours = spark.range(rows, numPartitions=rows // 2000).selectExpr(
        "'HOME' AS airport_code",
        "timestamp_seconds(3600 * IF(id % 2 = 0, 0, id % 1000)) AS hour_utc",
        "timestamp_seconds(id) AS fetched_at",
        "id AS forecast_id",
    )
    settings = {
        PARTITION_SIZE_SETTING: "32k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with session_settings(spark, settings):
        repartitioned = repartition_by_airport_hour(hours, in_spans=True).withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = Counter(repartitioned.toArrow()["task"].to_pylist())
    assert partition_sizes.total() == rows
    assert max(partition_sizes.values()) <= 5000
