"""Tests that the run log records what each stage of each run read, skipped and wrote."""

import json

import pytest
from gustline.plans.run_log import LOG_SCHEMA, daily_run_log
from gustline.plans.sql import DAILY_RUN_COUNTS
from gustline.schema import SERVING_COLUMNS
from gustline.sources.tables import create_empty_df
from tests.support import (
    assert_same_rows,
    hours_after_start,
    document,
    records,
    run_sql,
)


def _counts(log):
    return {(row.run_no, row.stage): tuple(row[2:5]) for row in log.collect()}


def test_run_log_has_counts_and_previews_for_all_stages(spark, any_dir):
    log = daily_run_log(spark, any_dir)
    assert log.dtypes == create_empty_df(spark, LOG_SCHEMA).dtypes
    assert_same_rows(log.drop("preview"), run_sql(DAILY_RUN_COUNTS, any_dir))
    for entry in records(log):
        if entry["stage"] == "ingest":
            assert entry["preview"] is None
        else:
            columns = [tuple(row) for row in json.loads(entry["preview"])]
            assert columns == [SERVING_COLUMNS] * min(entry["written_count"], 3)
