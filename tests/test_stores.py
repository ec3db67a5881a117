"""Tests for the landing zone, snapshots, versions and serving tables, including failure handling."""

import math

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from gustline.session import session_settings
from gustline.sources import storage, workspace
from gustline.sources.landing import LandingZone, filter_selected_files
from gustline.sources.tables import read_table
from gustline.sources.versions import VersionStore
from tests.support import (
    assert_same_rows,
    hours_after_start,
    read_files_recursively,
    create_input_df,
    raw_file,
    records,
    served_hour,
)

JOB_FAILURE = (PySparkException, Py4JJavaError)
OLD = [served_hour(airport_code="OLD")]
NEW = [
    served_hour(delay_minutes=-7, obs_time_utc=None, humidity=None, weather_main=""),
    served_hour(
        weather_description="é☂ 'x'\n" * 9000,
        weather_main="Rain ",
        obs_time_utc=hours_after_start(1e-6),
    ),
    *[served_hour(delay_minutes=20, delay_bucket="15–29")] * 2,
]


def test_files_with_any_name_round_trip_and_stay_inside_landing_zone(
    spark, awkward_dir, tmp_path
):
    files = read_table(spark, awkward_dir, "landing_files").select("path", "content")
    zone = LandingZone(spark, str(tmp_path / "the zone"))

    assert zone.write(files) == files.count()
    assert_same_rows(
        zone.read().drop("modified_at"), records(filter_selected_files(files))
    )
    assert all(
        path.startswith("the zone/raw/onecall/")
        for path in read_files_recursively(tmp_path)
    )


def test_open_by_path_returns_selected_files_and_skips_missing(
    spark, awkward_dir, tmp_path
):
    files = read_table(spark, awkward_dir, "landing_files")
    zone = LandingZone(spark, str(tmp_path / "the zone"))
    zone.write(files)
    listing = files.union(
        create_input_df(spark, "landing_files", [raw_file("never landed.json", "{}")])
    )

    assert_same_rows(
        zone.open(listing.drop("content")), records(filter_selected_files(files))
    )


def test_read_packs_small_files_into_partitions_and_preserves_session_config(
    spark, tmp_path
):
    zone = LandingZone(spark, str(tmp_path))
    open_cost_key = "spark.sql.files.openCostInBytes"
    file_count = 80 * spark.sparkContext.defaultParallelism
    zone.write(
        create_input_df(
            spark,
            "landing_files",
            [raw_file(f"{n}.json", "{}") for n in range(file_count)],
        )
    )
    with session_settings(spark, {open_cost_key: "4MB"}):
        assert zone.read().rdd.getNumPartitions() <= file_count / 40
        assert spark.conf.get(open_cost_key) == "4MB"


def test_write_overwrites_file_with_same_name(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    for content in ("a longer, older text", "newer"):
        zone.write(
            create_input_df(spark, "landing_files", [raw_file("a (1).json", content)])
        )
    assert read_files_recursively(tmp_path) == {"raw/onecall/a (1).json": b"newer"}


def test_rewriting_version_does_not_duplicate_rows(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    for version in (0, 1, 1):
        store.write(spark.range(version, version + 1), version)
    storage.make_folder(spark, str(tmp_path / "v0000000002-00000000"))

    assert_same_rows(store.read_all("id long"), [{"id": 0}, {"id": 1}])
    assert_same_rows(store.read_latest("id long"), [{"id": 1}])


def test_staging_uses_shared_folder_and_removes_only_staged_files(spark, tmp_path):
    (tmp_path / "other").write_text("stays")
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {workspace.SHARED_FOLDER_SETTING: str(tmp_path)}):
            with workspace.staged(spark.range(5), "numbers") as staged_df:
                assert all(str(tmp_path) in path for path in staged_df.inputFiles())
                assert staged_df.count() == 5
    assert read_files_recursively(tmp_path) == {"other": b"stays"}
