"""Identify weather regimes by k-means clustering on temperature, wind, humidity and cloud cover."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    expr,
    lit,
    row_number,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from gustline.functions.numeric import varies
from gustline.models.kmeans import fit_centres
from gustline.operators.served import real_rows
from gustline.schema import PLAUSIBLE_PERCENTAGE, PLAUSIBLE_TEMPERATURE, PLAUSIBLE_WIND
from gustline.sources.tables import read_table
from gustline.sources.workspace import staged

# Clustering features: maps each short name to its column and plausible range.
_READINGS = {
    "temp": ("temp_c", *PLAUSIBLE_TEMPERATURE),
    "wind": ("wind_speed", *PLAUSIBLE_WIND),
    "humidity": ("humidity", *PLAUSIBLE_PERCENTAGE),
    "clouds": ("clouds", *PLAUSIBLE_PERCENTAGE),
}
_COLUMNS = [column for column, _, _ in _READINGS.values()]
_SCALED_COLUMNS = [f"scaled_{name}" for name in _READINGS]

REGIME_COUNT = 6


@dataclass(frozen=True)
class RegimeModel:
    """Cluster centres over the readings, each standardised as ``(reading - mean) * factor``."""

    means: list[float]
    factors: list[float]
    centres: np.ndarray

    def scale(self, hours_df: DataFrame) -> DataFrame:
        """Add the scaled readings."""
        scaling_params = zip(
            _SCALED_COLUMNS, _COLUMNS, self.means, self.factors, strict=True
        )
        return hours_df.withColumns(
            {name: (col(c) - mean) * f for name, c, mean, f in scaling_params}
        )

    def assign(self, hours_df: DataFrame) -> DataFrame:
        """Add the scaled readings, the nearest ``centre`` and the squared ``distance`` to it."""
        diff_exprs = [
            [
                f"({name} - {coordinate}D)"
                for name, coordinate in zip(_SCALED_COLUMNS, centre, strict=True)
            ]
            for centre in self.centres.tolist()
        ]
        distances_sql = ", ".join(
            " + ".join(f"{diff} * {diff}" for diff in diffs) for diffs in diff_exprs
        )
        return (
            self.scale(hours_df)
            .withColumn("distances", expr(f"array({distances_sql})"))
            .withColumn("distance", array_min("distances"))
            .withColumn("centre", expr("array_position(distances, distance)"))
            .drop("distances")
        )


def filter_plausible_readings(hours_df: DataFrame) -> DataFrame:
    """Keep rows whose four readings are all non-null and within their plausible ranges."""
    predicates = (
        f"{column} BETWEEN {low} AND {high}" for column, low, high in _READINGS.values()
    )
    return hours_df.filter(" AND ".join(predicates))


def fit_regimes(hours_df: DataFrame, count: int = REGIME_COUNT) -> RegimeModel:
    """Fit up to ``count`` cluster centres. Expects rows with plausible readings."""
    scale_factors = (
        when(varies(c), try_divide(lit(1), stddev_pop(c))) for c in _COLUMNS
    )
    moments = hours_df.agg(
        F.count("*").alias("rows"),
        array(*(zeroifnull(avg(column)) for column in _COLUMNS)).alias("means"),
        array(*map(zeroifnull, scale_factors)).alias("factors"),
    ).first()
    model = RegimeModel(moments.means, moments.factors, np.zeros((1, len(_COLUMNS))))
    if moments.rows == 0:
        return model

    scaled_df = model.scale(
        hours_df.groupBy(*_COLUMNS).agg(F.count("*").alias("weight"))
    )
    with staged(
        scaled_df.select(array(*_SCALED_COLUMNS).alias("point"), "weight"), "points"
    ) as points_df:
        return replace(model, centres=fit_centres(points_df, count, len(_COLUMNS)))


def describe_regimes(hours_df: DataFrame, model: RegimeModel) -> DataFrame:
    """Return each regime's size, mean readings, mean delay and inertia, numbered by ascending delay."""
    variance_sql = " + ".join(f"var_pop({name})" for name in _SCALED_COLUMNS)
    summary_df = (
        model.assign(hours_df)
        .groupBy("centre")
        .agg(
            F.count("*").alias("row_count"),
            *(
                avg(column).alias(f"mean_{name}")
                for name, (column, _, _) in _READINGS.items()
            ),
            avg("delay_minutes").alias("mean_delay"),
            expr(f"count(*) * ({variance_sql})").alias("spread"),
        )
    )
    regime = row_number().over(Window.orderBy("mean_delay", "centre")).alias("regime")
    return summary_df.select(regime, "*").drop("centre")


def weather_regimes(
    spark: SparkSession, data_dir: str, count: int = REGIME_COUNT
) -> DataFrame:
    """Cluster the real served hours into weather regimes and summarise the delay of each."""
    hours_df = filter_plausible_readings(
        real_rows(read_table(spark, data_dir, "served_hours"))
    )
    return describe_regimes(hours_df, fit_regimes(hours_df, count))
