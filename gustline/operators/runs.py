"""Gaps-and-islands operators that find runs of consecutive hours or equal values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    first,
    lag,
    lead,
    max_by,
    row_number,
    spark_partition_id,
    when,
)

from gustline.operators.joins import lookup_join
from gustline.sources.workspace import cached, materialize

MAX_GROUP_ROWS = 500_000


def hour_streak_id(*keys: str) -> Column:
    """Return an ID shared by consecutive hours of a key. Requires one row per key and ``hour``.

    Rows per key are bounded by the number of hours in the date range, so one task can sort them.
    """
    return col("hour") - row_number().over(Window.partitionBy(*keys).orderBy("hour"))


def with_range_slice(
    rows: DataFrame, order: Sequence[str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition rows by ``order`` into similarly sized slices with ascending ``slice`` IDs.

    Range boundaries are sampled and vary between executions, so materialize any derived result
    before reading it twice.
    """
    partition_args = [] if num_slices is None else [num_slices]
    return rows.repartitionByRange(*partition_args, *order).withColumn(
        "slice", spark_partition_id()
    )


def _find_runs_within_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Find runs in groups that each fit in a single task. Both window passes share one sort."""
    window = Window.partitionBy(*keys).orderBy(*order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_ends = rows.select(
        *keys,
        *order,
        value_col,
        dense_rank().over(window).alias("place"),
        first(order[0]).over(cumulative_window).alias("group_start"),
        lead(order[0]).over(window).alias("ends_at"),
        lead(value_col).over(window).alias("next_value"),
    ).filter(~col(value_col).eqNullSafe(col("next_value")))
    return run_ends.select(
        *keys,
        row_number().over(window).cast("long").alias("run_no"),
        value_col,
        coalesce(lag("ends_at").over(window), "group_start").alias("starts_at"),
        (col("place") - lag("place", 1, 0).over(window))
        .cast("long")
        .alias("row_count"),
        "ends_at",
    )


def _merge_slice_runs(
    slice_runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Merge runs across a group's slices. Only each slice's first and last runs go to a single task."""
    run_no = col("run_no")
    is_boundary = (run_no == 1) | col("ends_at").isNull()
    window = Window.partitionBy(*keys).orderBy("slice", "run_no")
    run_increment = (
        when(run_no > 1, run_no - lag("run_no").over(window))
        .when(col(value_col) == lag(value_col).over(window), 0)
        .otherwise(1)
    )
    ends_at = coalesce("ends_at", lead("starts_at").over(window))
    boundary_runs = (
        slice_runs.filter(is_boundary)
        .withColumns({"step": run_increment, "ends_at": ends_at})
        .withColumn("group_run_no", F.sum("step").over(window))
    )
    merged_runs = boundary_runs.groupBy(
        *keys, col("group_run_no").alias("run_no"), value_col
    ).agg(
        F.min("starts_at").alias("starts_at"),
        F.sum("row_count").alias("row_count"),
        max_by("ends_at", "slice").alias("ends_at"),
    )
    offsets = boundary_runs.filter(run_no == 1).selectExpr(
        *keys, "slice", "group_run_no - 1 AS runs_before"
    )
    interior_runs = (
        slice_runs.filter(~is_boundary)
        .join(offsets, [*keys, "slice"])
        .withColumn("run_no", run_no + col("runs_before"))
    )
    return merged_runs.unionByName(interior_runs.select(*merged_runs.columns))


def find_value_runs(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per maximal run of equal ``value_col`` within ``keys``. Duplicates count once.

    Each run has a 1-based ``run_no``, ``row_count``, ``starts_at`` (the first ``order`` column of
    its first row) and ``ends_at`` (the start of the next run). Input columns must be non-null.
    Groups with more than ``MAX_GROUP_ROWS`` rows are processed in range-partitioned slices.
    """
    rows = rows.select(*keys, *order, value_col)
    with cached(
        rows.groupBy(*keys).count().filter(col("count") > MAX_GROUP_ROWS)
    ) as skewed_groups:
        skewed_row_count = skewed_groups.agg(F.sum("count")).first()[0]
        if not skewed_row_count:
            return _find_runs_within_groups(rows, keys, order, value_col)
        skewed_keys = materialize(skewed_groups.select(*keys), "heavy-groups")

    non_skewed_rows = lookup_join(rows, skewed_keys, keys, "anti")
    sliced_rows = with_range_slice(
        lookup_join(rows, skewed_keys, keys, "semi").distinct(),
        [*keys, *order],
        math.ceil(skewed_row_count / MAX_GROUP_ROWS),
    )
    slice_runs = materialize(
        _find_runs_within_groups(sliced_rows, [*keys, "slice"], order, value_col),
        "sliced-runs",
    )
    return _find_runs_within_groups(
        non_skewed_rows, keys, order, value_col
    ).unionByName(_merge_slice_runs(slice_runs, keys, value_col))
