"""Attribute each hour's delay, in minutes, to condition, wind, cloud, temperature and humidity.

Uses a generalised additive model (GAM) with one step function per factor, fitted jointly by least
squares. It captures thresholds and plateaus that a linear model would miss, and does not attribute
delay to a factor that is merely correlated with another, as humidity is with rain. In an additive
model, a factor's Shapley value is exactly its curve's deviation from that curve's mean.
"""

import logging
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, when

from gustline.models.levels import (
    LEVEL_COLUMNS,
    LEVEL_COUNTS,
    lookup_by_level,
    with_levels,
)
from gustline.operators.served import real_rows
from gustline.sources.tables import read_table

log = logging.getLogger(__name__)

# The levels of all factors share one global index, in which each factor has a contiguous slice.
_FACTOR_END_OFFSETS = dict(
    zip(LEVEL_COUNTS, accumulate(LEVEL_COUNTS.values()), strict=True)
)
_FACTOR_SLICES = {
    factor: slice(end - LEVEL_COUNTS[factor], end)
    for factor, end in _FACTOR_END_OFFSETS.items()
}
_TOTAL_LEVELS = sum(LEVEL_COUNTS.values())

# Ridge penalty, in pseudo-observations. Shrinks effects towards zero to stabilise rare levels.
_PRIOR_ROWS = 0.5


@dataclass(frozen=True)
class DelayCurves:
    """Fitted additive model: the mean delay and the effect of each factor level, in minutes.

    ``r_squared`` is the fraction of delay variance explained by the curves.
    """

    baseline: float
    curves: dict[str, np.ndarray]
    r_squared: float | None

    def explain(self, hours_df: DataFrame) -> DataFrame:
        """Add ``FACTOR_minutes`` and ``baseline_minutes``, which sum to ``predicted_delay``.

        ``unexplained_minutes`` is the residual against the stored delay. ``main_factor`` is the
        factor with the largest positive contribution, or null if none is positive.
        """
        contributions = {
            f"{factor}_minutes": lookup_by_level(factor, c)
            for factor, c in self.curves.items()
        }
        factor_structs = [
            f"({factor}_minutes AS minutes, '{factor}' AS factor)"
            for factor in self.curves
        ]
        top_factor = expr(f"greatest({', '.join(factor_structs)})")
        return (
            with_levels(hours_df)
            .withColumns({"baseline_minutes": lit(self.baseline), **contributions})
            .withColumn(
                "predicted_delay",
                expr(" + ".join(["baseline_minutes", *contributions])),
            )
            .withColumn("unexplained_minutes", expr("delay_minutes - predicted_delay"))
            .withColumn(
                "main_factor", when(top_factor["minutes"] > 0, top_factor["factor"])
            )
            .drop(*LEVEL_COLUMNS.values())
        )


def _normal_equations(hours_df: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the level co-occurrence matrix and the per-level sums of delay and squared delay.

    All are computed in one pass. The fixed set of levels bounds the number of rows collected.
    """
    columns = list(LEVEL_COLUMNS.values())
    cells_df = (
        with_levels(hours_df)
        .groupBy(*columns)
        .agg(
            count("*").alias("hours"),
            F.sum("delay_minutes").alias("delay"),
            F.sum(F.pow("delay_minutes", 2)).alias("squares"),
        )
    )
    grouping_sets = [[column] for column in columns] + [
        list(pair) for pair in combinations(columns, 2)
    ]
    marginals_df = cells_df.groupingSets(grouping_sets, *columns).sum(
        "hours", "delay", "squares"
    )

    gram = np.zeros((_TOTAL_LEVELS, _TOTAL_LEVELS))
    delay_sums = np.zeros(_TOTAL_LEVELS)
    square_sums = np.zeros(_TOTAL_LEVELS)
    for *row_levels, hour_count, total_delay, total_squares in marginals_df.collect():
        slice_levels = zip(_FACTOR_SLICES.values(), row_levels, strict=True)
        indices = [
            factor_slice.start + level
            for factor_slice, level in slice_levels
            if level is not None
        ]
        gram[indices[0], indices[-1]] = gram[indices[-1], indices[0]] = hour_count
        if len(indices) == 1:
            delay_sums[indices[0]], square_sums[indices[0]] = total_delay, total_squares
    return gram, delay_sums, square_sums


def fit_curves(hours_df: DataFrame) -> DelayCurves:
    """Fit the curves to ``delay_minutes``. Each curve has zero mean over ``hours_df``."""
    gram, delay_sums, square_sums = _normal_equations(hours_df)
    counts = np.diag(gram)
    row_count = max(counts[_FACTOR_SLICES["condition"]].sum(), 1)
    mean = delay_sums[_FACTOR_SLICES["condition"]].sum() / row_count

    centred_gram = gram - np.outer(counts, counts) / row_count
    centred_sums = delay_sums - counts * mean
    coefficients = np.linalg.solve(
        centred_gram + _PRIOR_ROWS * np.eye(_TOTAL_LEVELS), centred_sums
    )
    curves = {
        factor: coefficients[factor_slice]
        - counts[factor_slice] @ coefficients[factor_slice] / row_count
        for factor, factor_slice in _FACTOR_SLICES.items()
    }
    ss_total = square_sums[_FACTOR_SLICES["condition"]].sum() - row_count * mean**2
    ss_explained = coefficients @ (2 * centred_sums - centred_gram @ coefficients)
    return DelayCurves(
        float(mean), curves, float(ss_explained / ss_total) if ss_total > 0 else None
    )


def delay_driver_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the predicted delay of every served hour to the five weather factors.

    The curves are fitted on real rows only, since synthetic rows duplicate those observations.
    """
    served_df = read_table(spark, data_dir, "served_hours")
    hours_df = served_df.select(
        "airport_code",
        "obs_time_utc",
        "data_source",
        "weather_main",
        "wind_speed",
        "clouds",
        "temp_c",
        "humidity",
        "delay_minutes",
    )
    model = fit_curves(real_rows(served_df))
    log.info(
        "share of the variance in delay that the weather explains: %s", model.r_squared
    )
    return model.explain(hours_df)
