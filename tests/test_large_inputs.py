"""Tests for the code paths that handle large or skewed input, forced by lowering thresholds."""

import re
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from gustline.operators import components, joins, ranks, runs
from gustline.operators.airports import airport_lookup
from gustline.operators.documents import flatten_hourly
from gustline.operators.forecasts import latest_forecast_per_hour
from gustline.operators.resize import cap_to_target, expand_to_target
from gustline.operators.scoring import score_severity
from gustline.reports.dashboards import worst_airports_per_day
from gustline.reports.estimates import stratified_dashboard_sample
from gustline.reports.fidelity import synthetic_fidelity
from gustline.reports.forecast_skill import forecast_error_by_lead
from gustline.reports.raw_files import (
    hidden_weather_conditions,
    raw_to_delay_distribution,
)
from gustline.reports.spatial import neighbour_delay_overlap
from gustline.reports.storms import storm_systems
from gustline.reports.timelines import coverage_gaps, fill_missing_wind
from gustline.session import session_settings
from tests.support import hours_after_start, physical_plan, served_hour


def _name(query):
    return query.__name__


def test_broadcast_threshold_determines_join_strategy(spark, sample_dir, monkeypatch):
    coordinate_join_pattern = r"(\w+Join) \[\S*lat#"
    plan = physical_plan(airport_lookup(spark, sample_dir))
    assert re.findall(coordinate_join_pattern, plan) == ["BroadcastHashJoin"]
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    plan = physical_plan(airport_lookup(spark, sample_dir))
    assert re.findall(coordinate_join_pattern, plan) == ["SortMergeJoin"]


def test_large_lookup_is_not_replicated_without_skew(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    joined = joins.lookup_join(spark.range(5000), spark.range(1000), ["id"])
    assert not re.search("Generate|Broadcast", physical_plan(joined))
    assert joined.count() == 1000


def test_skewed_join_key_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    skewed_df = spark.range(0, 8000, 1, 16).selectExpr("IF(id % 4 = 0, id, 7L) AS id")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = joins.lookup_join(skewed_df, spark.range(8000), ["id"])
        partition_sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 3000


def test_cap_to_target_is_exact_with_many_ties(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(ranks, "MAX_SORTED_KEYS", 1)
    for target in range(100, 2000, 400):
        assert cap_to_target(spark, awkward_dir, target).count() == target


def test_connected_components_handles_chains_stars_and_isolated_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 150)
    node_ids = Random(5).sample(range(-(10**15), 10**15), 3000)
    chain = node_ids[:2000]
    star = node_ids[2000:2990]
    isolated = node_ids[2990:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], node_id) for node_id in star),
    ]

    labelled = components.with_component(
        spark.createDataFrame([(node_id,) for node_id in node_ids], "node long"),
        spark.createDataFrame(edges, "a long, b long"),
    )

    nodes_by_component = {}
    for node, component in labelled.collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [chain, star, *([node_id] for node_id in isolated)]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize("query", [score_severity, cap_to_target], ids=_name)
def test_rows_are_not_shuffled(spark, sample_dir, query):
    assert "Exchange" not in physical_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [fill_missing_wind, stratified_dashboard_sample, worst_airports_per_day],
    ids=_name,
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"WindowGroupLimit .*, Partial", physical_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query", [expand_to_target, neighbour_delay_overlap, coverage_gaps], ids=_name
)
def test_plan_has_no_cartesian_or_nested_loop_join(spark, sample_dir, query):
    plan = physical_plan(query(spark, sample_dir))
    assert "CartesianProduct" not in plan
    assert "NestedLoop" not in plan


@pytest.mark.parametrize(
    "query",
    [flatten_hourly, hidden_weather_conditions, raw_to_delay_distribution],
    ids=_name,
)
def test_optimizer_does_not_duplicate_json_parsing(spark, sample_dir, query):
    assert (
        physical_plan(query(spark, sample_dir)).count("from_json(StructField(values")
        == 1
    )
