"""Tests that the star schema export is lossless and is replaced atomically."""

import math

import pytest
from pyspark.sql.functions import count, count_distinct, struct

from gustline.plans import star_export
from gustline.plans.star_export import (
    CONDITION_COLUMNS,
    DIMENSION_KEYS,
    SITE_COLUMNS,
    export_dashboard_model,
    export_model,
    read_model,
)
from gustline.sources.versions import VersionStore
from tests.support import (
    assert_same_rows,
    hours_after_start,
    inject_write_failure,
    create_input_df,
    records,
    run_sql,
    served_hour,
)


@pytest.fixture
def exports(spark, tmp_path):
    return VersionStore(spark, str(tmp_path / "model"))


def _without_keys(df):
    return df.drop(*DIMENSION_KEYS.values())


def test_star_schema_round_trips_serving_table_with_unique_dimension_keys(
    spark, any_dir
):
    model = export_dashboard_model(spark, any_dir)
    assert_same_rows(_without_keys(model), run_sql("FROM served_hours", any_dir))
    rows = records(model)
    for key, columns in (
        ("site_key", SITE_COLUMNS),
        ("condition_key", CONDITION_COLUMNS),
    ):
        pairs = model.select(key, struct(*columns).alias("member")).distinct()
        counts = pairs.agg(
            count("*"), count_distinct(key), count_distinct("member")
        ).first()
        assert len(set(counts)) == 1
    for row in rows:
        time = row["obs_time_utc"]
        assert row["date_key"] == (int(time.strftime("%Y%m%d")) if time else 0)


def test_null_nan_and_spelling_variants_are_distinct_dimension_members(spark, exports):
    coordinates = [
        (None, 1.0),
        (1.0, None),
        (math.nan, 1.0),
        (math.nan, 1.0),
        (None, None),
    ]
    conditions = [
        ("Rain", None),
        (None, "Rain"),
        ("Rain ", None),
        ("rain", None),
        ("Rain", ""),
    ]
    rows = [
        served_hour(
            lat=lat, lon=lon, weather_main=main, weather_description=description
        )
        for (lat, lon), (main, description) in zip(coordinates, conditions, strict=True)
    ]
    report = export_model(create_input_df(spark, "served_hours", rows * 2), exports)
    assert (report.facts, report.sites, report.conditions) == (10, 4, 5)
    assert_same_rows(_without_keys(read_model(exports)), rows * 2)


def test_date_dimension_is_contiguous_and_has_row_for_null_timestamps(spark, exports):
    rows = [
        served_hour(obs_time_utc=hours_after_start(hours))
        for hours in (5 * 24 + 23, 8 * 24)
    ]
    report = export_model(create_input_df(spark, "served_hours", rows), exports)
    days = records(spark.read.parquet(f"{report.folder}/calendar").orderBy("date_key"))
    assert [day["date_key"] for day in days] == [
        0,
        20251030,
        20251031,
        20251101,
        20251102,
    ]
    assert [day["iso_weekday"] for day in days] == [None, 4, 5, 6, 7]


def test_colliding_hash_keys_are_never_stored(spark, exports, monkeypatch):
    original_hash_key = star_export._hash_key
    monkeypatch.setattr(
        star_export,
        "_hash_key",
        lambda columns, seed: original_hash_key(columns, seed) * seed,
    )
    rows = [served_hour(), served_hour(airport_code="AWAY", weather_main="Fog")]
    export_model(create_input_df(spark, "served_hours", rows), exports)
    assert_same_rows(_without_keys(read_model(exports)), rows)


def test_export_replaces_previous_version_atomically(spark, exports):
    old_rows = [served_hour()]
    new_rows = [served_hour(airport_code="AWAY")]
    export_model(create_input_df(spark, "served_hours", old_rows), exports)
    with pytest.raises(Exception, match="planned failure"):
        export_model(
            inject_write_failure(
                create_input_df(spark, "served_hours", new_rows), "clouds = 50"
            ),
            exports,
        )
    assert_same_rows(_without_keys(read_model(exports)), old_rows)
    export_model(create_input_df(spark, "served_hours", new_rows), exports)
    assert_same_rows(_without_keys(read_model(exports)), new_rows)
