"""Compare airports with a two-way fixed effects model of delay by airport and weather condition.

Given the condition effects, an airport's effect is its mean residual. The airport effects, of which
there may be millions, can therefore be eliminated, leaving only one unknown per condition.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from gustline.operators.served import filter_known_airports, real_rows
from gustline.sources.tables import read_table, create_local_df
from gustline.sources.workspace import ScratchSpace, materialize

# Up to this many conditions, the system is solved on the driver; larger ones are solved on Spark.
MAX_DIRECT_CONDITIONS = 500
# The distributed solver fails after this many consecutive iterations without a lower residual.
STALLED_STEPS = 30

_RELATIVE_RESIDUAL = 1e-11
_RANK_TOLERANCE = 1e-12


class StalledFitError(RuntimeError):
    """Raised when the iterative solver stops converging."""


def _make_overlap_aggregator(
    size: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function as a closure, so executors do not need this package."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            cells = batch["cells"].flatten()
            airport_indices = np.repeat(
                np.arange(batch.num_rows), batch["cells"].value_lengths()
            )
            counts = np.zeros((batch.num_rows, size))
            counts[airport_indices, cells.field("number")] = cells.field("hours")
            totals = np.column_stack([counts, batch["delay"]])
            sums += counts.T @ (totals / counts.sum(axis=1, keepdims=True))
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"entry": nonzero_indices, "value": sums.ravel()[nonzero_indices]}
        )

    return aggregate_partition


def _solve_directly(cells_df: DataFrame, conditions: list[Row]) -> DataFrame:
    """Aggregate the normal equations in one pass and solve them for the condition effects."""
    spark = cells_df.sparkSession
    size = len(conditions)
    keys = [row.condition for row in conditions]
    index_df = create_local_df(
        spark, list(enumerate(keys)), "number int, condition array<string>"
    )
    entries = (
        cells_df.join(broadcast(index_df), "condition")
        .groupBy("airport_code")
        .agg(
            expr("collect_list(struct(number, hours)) AS cells"),
            F.sum("delay").alias("delay"),
        )
        .mapInArrow(_make_overlap_aggregator(size), "entry long, value double")
        .groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    overlap = np.zeros((size, size + 1))
    overlap.flat[entries["entry"].to_numpy()] = entries["value"].to_numpy()

    # Scaling by the square root of the row counts puts the eigenvalues in [0, 1]. Dropping the
    # null space selects the solution whose effects have a row-weighted mean of zero.
    sqrt_counts = np.sqrt([row.hours for row in conditions])
    eigvals, eigvecs = np.linalg.eigh(
        np.eye(size) - overlap[:, :size] / np.outer(sqrt_counts, sqrt_counts)
    )
    is_nonzero = eigvals > _RANK_TOLERANCE
    rhs = (np.array([row.delay for row in conditions]) - overlap[:, size]) / sqrt_counts
    effects = (
        eigvecs[:, is_nonzero]
        @ (eigvecs[:, is_nonzero].T @ rhs / eigvals[is_nonzero])
        / sqrt_counts
    )
    solution = list(zip(keys, effects.tolist(), strict=True))
    return create_local_df(spark, solution, "condition array<string>, effect double")


def _sum_airport_residuals(cells_df: DataFrame, value_expr: str) -> DataFrame:
    """Demean ``value_expr`` by airport and sum the residuals per condition as ``excess``."""
    means_df = cells_df.groupBy("airport_code").agg(
        expr(f"sum({value_expr}) / sum(hours) AS mean")
    )
    residual_sum = expr(f"sum({value_expr} - hours * mean) AS excess")
    return (
        cells_df.join(means_df, "airport_code").groupBy("condition").agg(residual_sum)
    )


def _residual_size(state_df: DataFrame) -> float:
    return state_df.selectExpr("sum(residual * residual / hours)").first()[0]


def _solve_conjugate_gradient(cells_df: DataFrame, conditions: DataFrame) -> DataFrame:
    """Solve for the condition effects by conjugate gradient, keeping all vectors in DataFrames."""
    initial_df = conditions.join(
        _sum_airport_residuals(cells_df, "delay"), "condition"
    ).selectExpr(
        "condition",
        "hours",
        "0D AS effect",
        "excess AS residual",
        "excess / hours AS direction",
    )
    tolerance = (
        conditions.selectExpr("sum(pow(delay, 2) / hours)").first()[0]
        * _RELATIVE_RESIDUAL**2
    )
    with ScratchSpace(cells_df.sparkSession) as scratch:
        state_df = scratch.write(initial_df, "effects")
        squared_norms = [_residual_size(state_df)]
        while not squared_norms[-1] <= tolerance:
            if (
                len(squared_norms) - 1 - squared_norms.index(min(squared_norms))
                >= STALLED_STEPS
            ):
                raise StalledFitError(
                    f"the residual stays at {min(squared_norms):g}, above {tolerance:g}"
                )
            direction_df = cells_df.join(
                state_df.select("condition", "direction"), "condition"
            )
            matvec_df = _sum_airport_residuals(direction_df, "hours * direction")
            state_df = scratch.write(state_df.join(matvec_df, "condition"), "effects")
            scratch.keep_only(state_df)
            step_size = (
                squared_norms[-1]
                / state_df.selectExpr("sum(direction * excess)").first()[0]
            )
            state_df = state_df.withColumns(
                {
                    "effect": col("effect") + step_size * col("direction"),
                    "residual": col("residual") - step_size * col("excess"),
                }
            ).drop("excess")
            squared_norms.append(_residual_size(state_df))
            next_direction = expr("residual / hours") + squared_norms[
                -1
            ] / squared_norms[-2] * col("direction")
            state_df = state_df.withColumn("direction", next_direction)
        return materialize(state_df.select("condition", "effect"), "effects")


def compute_adjusted_means(hours: DataFrame) -> DataFrame:
    """Return the row count and the raw and adjusted mean delay per airport and per condition.

    An airport's adjusted mean is its expected delay under the overall weather distribution. A
    condition's adjusted mean is its expected delay under the overall airport distribution.
    """
    # Wrap the condition in an array to make it a null-safe join key.
    cells_df = materialize(
        hours.groupBy("airport_code", "weather_main")
        .agg(count("*").alias("hours"), F.sum("delay_minutes").alias("delay"))
        .selectExpr(
            "airport_code", "array(weather_main) AS condition", "hours", "delay"
        ),
        "airport-conditions",
    )
    sum_exprs = (F.sum("hours").alias("hours"), F.sum("delay").alias("delay"))
    conditions_df = cells_df.groupBy("condition").agg(*sum_exprs)
    condition_rows = conditions_df.take(MAX_DIRECT_CONDITIONS + 1)
    if len(condition_rows) <= MAX_DIRECT_CONDITIONS:
        effects_df = _solve_directly(cells_df, condition_rows)
    else:
        effects_df = _solve_conjugate_gradient(cells_df, conditions_df)

    raw_stat_exprs = ("hours AS row_count", "delay / hours AS raw_mean")
    airport_means_df = (
        cells_df.join(effects_df, "condition")
        .groupBy(col("airport_code").alias("label"))
        .agg(
            *sum_exprs,
            expr("sum(delay - hours * effect) / sum(hours) AS adjusted_mean"),
        )
        .selectExpr("'airport' AS factor", "label", *raw_stat_exprs, "adjusted_mean")
    )
    overall_mean = cells_df.selectExpr("sum(delay) / sum(hours)").scalar()
    condition_means_df = (
        conditions_df.join(effects_df, "condition")
        .withColumn("adjusted_mean", col("effect") + overall_mean)
        .selectExpr(
            "'weather' AS factor",
            "condition[0] AS label",
            *raw_stat_exprs,
            "adjusted_mean",
        )
    )
    return airport_means_df.unionByName(condition_means_df)


def airport_weather_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate each airport's baseline delay from the effect of its observed weather."""
    return compute_adjusted_means(
        filter_known_airports(real_rows(read_table(spark, data_dir, "served_hours")))
    )
