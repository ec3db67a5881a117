"""Discretise hourly weather into one level per factor, so models can fit nonlinear effects.

Levels are fixed rather than learned. A table of any size therefore reduces to a bounded number of
level combinations for training, and every reading, including outliers, has a level when scored.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, zeroifnull

from gustline.schema import CONDITIONS

MISSING, NOT_A_NUMBER, FIRST_BAND = 0, 1, 2


@dataclass(frozen=True)
class Bands:
    """Equal-width bins from ``low`` to ``high``. Out-of-range readings go to the outer bins."""

    column: str
    low: int
    high: int
    width: int

    @property
    def level_count(self) -> int:
        """The number of bands, plus one level for null and one for NaN."""
        return FIRST_BAND + (self.high - self.low) // self.width + 1

    def level(self) -> Column:
        """Return an expression that maps the reading to its level."""
        clamped = f"least(greatest({self.column}, {self.low}), {self.high})"
        return expr(
            f"CASE WHEN {self.column} IS NULL THEN {MISSING} "
            f"WHEN isnan({self.column}) THEN {NOT_A_NUMBER} "
            f"ELSE {FIRST_BAND} + CAST(({clamped} - ({self.low})) / {self.width} AS int) END"
        )


BANDS = {
    "wind": Bands("wind_speed", 0, 20, 1),
    "cloud": Bands("clouds", 0, 100, 10),
    "temperature": Bands("temp_c", -20, 30, 10),
    "humidity": Bands("humidity", 0, 80, 20),
}

LEVEL_COUNTS = {
    "condition": len(CONDITIONS) + 1,
    **{factor: bands.level_count for factor, bands in BANDS.items()},
}
LEVEL_COLUMNS = {factor: f"{factor}_level" for factor in LEVEL_COUNTS}


def with_levels(hours_df: DataFrame) -> DataFrame:
    """Add the zero-based ``LEVEL_COLUMNS``. Unknown and missing conditions share level 0."""
    condition_index = array_position(lit(list(CONDITIONS)), col("weather_main"))
    levels = {
        "condition": zeroifnull(condition_index).cast("int"),
        **{factor: bands.level() for factor, bands in BANDS.items()},
    }
    return hours_df.withColumns(
        {LEVEL_COLUMNS[factor]: level for factor, level in levels.items()}
    )


def _array_literal(values: np.ndarray) -> str:
    items = (
        _array_literal(value) if value.ndim else f"{float(value)}D" for value in values
    )
    return f"array({', '.join(items)})"


def lookup_by_level(factor: str, values: np.ndarray) -> Column:
    """Look up each row's ``factor`` level in ``values``, which has a scalar or vector per level."""
    return expr(f"{_array_literal(values)}[{LEVEL_COLUMNS[factor]}]")
