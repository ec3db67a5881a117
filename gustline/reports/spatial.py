"""Spatial reports based on the distance from airports to a position or to each other."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnull,
    row_number,
    struct,
    when,
)

from gustline.functions.clock import hour_start
from gustline.functions.geo import is_valid_position
from gustline.functions.numeric import correlation
from gustline.operators.airports import POSITION_COLUMNS, sites
from gustline.operators.joins import lookup_join, shuffle_join
from gustline.operators.proximity import NEIGHBOUR_DISTANCE_M, join_within_distance
from gustline.operators.served import filter_known_airports, real_rows, with_hour
from gustline.sources.counting import has_rows
from gustline.sources.tables import read_table
from gustline.sources.workspace import materialize, staged

RECOVERY_DISTANCE_M = 5_000
FIRST_RING_AIRPORTS = 2

_DELAYED_HOUR_KEY = ["airport_a", "hour", "delay_a"]


def _nearest_candidate(code_column: str) -> Column:
    """Return an aggregate expression for the nearest candidate's ``metres`` and ``code``.

    Distances are rounded to the micrometre, and ties are broken by the smallest code.
    """
    return F.min(
        struct(F.round("distance_m", 6).alias("metres"), col(code_column).alias("code"))
    )


def _find_neighbour_pairs(airports: DataFrame, max_distance_m: float) -> DataFrame:
    """Pair each airport with all others within ``max_distance_m``, materialized for size checks."""
    pairs = join_within_distance(airports, airports, max_distance_m).selectExpr(
        "airport_code AS airport_a", "other_airport_code AS airport_b", "distance_m"
    )
    return materialize(pairs.filter("airport_a != airport_b"), "neighbours")


def _aggregate_worst_per_hour(served: DataFrame, suffix: str) -> DataFrame:
    """Aggregate real rows to maxima per airport and hour, suffixing all columns but ``hour``."""
    return (
        with_hour(real_rows(served))
        .groupBy(col("airport_code").alias(f"airport_{suffix}"), "hour")
        .agg(
            F.max("severity_score").alias(f"severity_{suffix}"),
            F.max("delay_minutes").alias(f"delay_{suffix}"),
            bool_or("is_delayed").alias(f"delayed_{suffix}"),
        )
    )


def find_nearest_airports(
    weather_hours: DataFrame,
    airports: DataFrame,
    max_distance_m: float = RECOVERY_DISTANCE_M,
) -> DataFrame:
    """Find each unmatched position's nearest airport within ``max_distance_m`` (null if none)."""
    has_valid_position = is_valid_position(col("lat"), col("lon"))
    airport_sites = sites(airports.filter(has_valid_position))
    unmatched = (
        weather_hours.filter(has_valid_position)
        .groupBy(*POSITION_COLUMNS)
        .agg(count("*").alias("row_count"))
        .join(airport_sites, POSITION_COLUMNS, "anti")
    )
    unmatched = materialize(unmatched, "unmatched-positions")
    nearest = (
        join_within_distance(unmatched, airport_sites, max_distance_m)
        .groupBy(*POSITION_COLUMNS, "row_count")
        .agg(_nearest_candidate("other_airport_code").alias("best"))
    )
    return unmatched.join(nearest, [*POSITION_COLUMNS, "row_count"], "left").selectExpr(
        *POSITION_COLUMNS,
        "row_count",
        "best.code AS nearest_code",
        "CAST(round(best.metres) AS int) AS distance_m",
    )


def compute_delay_overlap(
    served: DataFrame, airports: DataFrame, max_distance_m: float = NEIGHBOUR_DISTANCE_M
) -> DataFrame:
    """Count shared hours and overlapping delays for each airport pair within ``max_distance_m``."""
    pairs = (
        _find_neighbour_pairs(airports, max_distance_m)
        .filter("airport_a < airport_b")
        .drop("distance_m")
    )
    hours_a = lookup_join(_aggregate_worst_per_hour(served, "a"), pairs, ["airport_a"])
    shared_hours = shuffle_join(
        hours_a, _aggregate_worst_per_hour(served, "b"), ["airport_b", "hour"]
    )
    # Union a null-padded row per pair to keep pairs with no shared hours; aggregates ignore it.
    return (
        shared_hours.unionByName(pairs, allowMissingColumns=True)
        .groupBy("airport_a", "airport_b")
        .agg(
            count("hour").alias("shared_hours"),
            expr("count_if(delayed_a AND delayed_b)").alias("both_delayed"),
            expr("count_if(delayed_a != delayed_b)").alias("one_delayed"),
            correlation("severity_a", "severity_b").alias("severity_corr"),
        )
    )


def find_alternate_airports(
    served: DataFrame, airports: DataFrame, max_distance_m: float = NEIGHBOUR_DISTANCE_M
) -> DataFrame:
    """Find the nearest on-time airport within ``max_distance_m`` for each delayed airport hour.

    The alternate is null if there is none. An hour is on time if it has real rows and none of them
    is delayed. Neighbours are searched nearest first in rings of increasing size, and only hours
    that still have no alternate are carried into the next iteration.
    """
    known_airport_rows = filter_known_airports(served)
    pending = _aggregate_worst_per_hour(known_airport_rows, "a").filter("delayed_a")
    on_time = _aggregate_worst_per_hour(known_airport_rows, "b").filter("NOT delayed_b")
    distance_window = Window.partitionBy("airport_a").orderBy(
        F.round("distance_m", 6), "airport_b"
    )
    ranked = _find_neighbour_pairs(airports, max_distance_m).withColumn(
        "rank", row_number().over(distance_window)
    )
    with staged(ranked, "ranked-neighbours") as neighbours:
        results, min_rank, max_rank = [], 1, FIRST_RING_AIRPORTS
        while not results or has_rows(pending):
            ring = neighbours.filter(col("rank").between(min_rank, max_rank))
            candidates = lookup_join(
                pending.select(*_DELAYED_HOUR_KEY), ring, ["airport_a"], "left"
            )
            # Avoid skew on a null join key: hours with no neighbour use their own airport.
            candidates = candidates.withColumn(
                "airport_b", coalesce("airport_b", "airport_a")
            )
            joined = shuffle_join(candidates, on_time, ["airport_b", "hour"], "left")
            on_time_candidate = when(
                ~col("delayed_b"), struct("rank", "airport_b", "distance_m")
            )
            nearest = joined.groupBy(*_DELAYED_HOUR_KEY).agg(
                F.min(on_time_candidate).alias("best"),
                F.max("rank").eqNullSafe(max_rank).alias("has_more"),
            )
            nearest, is_pending = materialize(nearest, "alternates"), isnull(
                "best"
            ) & col("has_more")
            results.append(nearest.filter(~is_pending))
            pending, min_rank, max_rank = (
                nearest.filter(is_pending),
                max_rank + 1,
                4 * max_rank,
            )
    return reduce(DataFrame.unionByName, results).select(
        col("airport_a").alias("airport_code"),
        hour_start(col("hour")).alias("hour_utc"),
        col("delay_a").alias("delay_minutes"),
        col("best.airport_b").alias("alternate_code"),
        F.round("best.distance_m").cast("int").alias("distance_m"),
    )


def nearest_airport_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the likely airport for each position with no exact match, e.g. due to rounding."""
    weather_hours = read_table(spark, data_dir, "weather_hours")
    return find_nearest_airports(weather_hours, read_table(spark, data_dir, "airports"))


def neighbour_delay_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often nearby airports are delayed together and so cannot serve as alternates."""
    served = read_table(spark, data_dir, "served_hours")
    return compute_delay_overlap(served, read_table(spark, data_dir, "airports"))


def diversion_alternates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the nearest available diversion airport for each delayed airport hour."""
    served = read_table(spark, data_dir, "served_hours")
    return find_alternate_airports(served, read_table(spark, data_dir, "airports"))
