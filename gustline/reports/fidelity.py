"""Report on how much synthetic rows distort the distributions shown in dashboards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    expr,
    lit,
    try_divide,
    zeroifnull,
)

from gustline.functions.numeric import is_finite
from gustline.operators.runs import with_range_slice
from gustline.schema import REAL, SYNTHETIC
from gustline.sources.tables import read_table
from gustline.sources.workspace import materialize

MEASURES = (
    "temp_c",
    "feels_like_c",
    "humidity",
    "wind_speed",
    "clouds",
    "severity_score",
    "delay_minutes",
)

_DATA_SOURCES = {"real": REAL, "synthetic": SYNTHETIC}


def _value_counts(served: DataFrame) -> DataFrame:
    """Count the occurrences of each finite value per measure and data source."""
    data_source = col("data_source")
    return (
        served.filter(data_source.isin(*_DATA_SOURCES.values()))
        .unpivot("data_source", list(MEASURES), "measure", "value")
        .filter(is_finite("value"))
        .groupBy("measure", "value")
        .agg(
            *(
                count_if(data_source == label).alias(source)
                for source, label in _DATA_SOURCES.items()
            )
        )
    )


def _with_ecdf(counts: DataFrame) -> DataFrame:
    """Add each data source's empirical CDF at ``value``.

    Jittered readings are nearly all distinct, so a measure is too large for one window partition.
    Cumulative sums are computed per range slice, then offset by the total of the preceding slices.
    """
    sliced = materialize(with_range_slice(counts, ["measure", "value"]), "value-counts")
    slice_window = Window.partitionBy("measure").orderBy("slice")
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sliced.groupBy("measure", "slice")
        .agg(*(F.sum(source).alias(source) for source in _DATA_SOURCES))
        .select(
            "measure",
            "slice",
            *(
                zeroifnull(F.sum(source).over(preceding_slices)).alias(
                    f"{source}_before"
                )
                for source in _DATA_SOURCES
            ),
            *(
                F.sum(source).over(all_slices).alias(f"{source}_total")
                for source in _DATA_SOURCES
            ),
        )
    )
    value_window = Window.partitionBy("measure", "slice").orderBy("value")
    cumulative_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Safe to broadcast: a slice is a shuffle partition, with at most one offset row per measure.
    return sliced.join(broadcast(offsets), ["measure", "slice"]).withColumns(
        {
            f"{source}_share": try_divide(
                col(f"{source}_before") + F.sum(source).over(cumulative_window),
                f"{source}_total",
            )
            for source in _DATA_SOURCES
        }
    )


def compare_sources(served: DataFrame) -> DataFrame:
    """Compare real and synthetic measures by count, mean and exact Kolmogorov-Smirnov distance."""
    stats = (
        _with_ecdf(_value_counts(served))
        .groupBy("measure")
        .agg(
            *(expr(f"sum({source}) AS {source}_count") for source in _DATA_SOURCES),
            *(
                expr(f"try_divide(sum(value * {s}), sum({s})) AS {s}_mean")
                for s in _DATA_SOURCES
            ),
            expr("max(abs(real_share - synthetic_share)) AS ks_distance"),
        )
    )
    measure_names = explode(lit(list(MEASURES))).alias("measure")
    all_measures = served.sparkSession.range(0, 1, 1, 1).select(measure_names)
    return all_measures.join(stats, "measure", "left").fillna(
        0, [f"{source}_count" for source in _DATA_SOURCES]
    )


def synthetic_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the readings and delays of the serving table's synthetic rows with the real ones."""
    return compare_sources(read_table(spark, data_dir, "served_hours"))
