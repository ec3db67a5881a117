"""Weather systems: clusters of severe airport hours connected in space and time.

Airports are grouped into areas small enough that all airports in an area are neighbours. Each run
of consecutive severe hours in an area is then a single graph node, regardless of airport density.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from gustline.functions.clock import hour_start
from gustline.functions.numeric import varies
from gustline.operators.airports import POSITION_COLUMNS
from gustline.operators.components import with_component
from gustline.operators.joins import lookup_join, shuffle_join
from gustline.operators.proximity import (
    NEIGHBOUR_DISTANCE_M,
    grid_cell_id,
    distance_to_other,
    join_within_distance,
)
from gustline.operators.runs import hour_streak_id
from gustline.operators.served import real_rows, with_hour
from gustline.sources.tables import read_table
from gustline.sources.workspace import cached, materialize, staged

STORM_SEVERITY = 40

_AREA_HOUR = ["area", "hour"]


def _area_severe_periods(cells: DataFrame) -> DataFrame:
    """Return one row per area and severe hour, with a ``node`` ID per run of consecutive hours.

    Node IDs are non-deterministic, so materialize the result before using it.
    """
    period_window = Window.partitionBy("area", "spell")
    return (
        cells.select(*_AREA_HOUR)
        .distinct()
        .withColumn("spell", hour_streak_id("area"))
        .withColumn("serial", monotonically_increasing_id())
        .select(*_AREA_HOUR, F.min("serial").over(period_window).alias("node"))
    )


def _nearby_areas(airports: DataFrame, radius_m: float) -> DataFrame:
    """Pair each airport with the other areas that may contain a neighbour (a few dozen at most).

    Any airport can represent its area, since all others in it are within ``radius_m``.
    """
    site = struct(*POSITION_COLUMNS)
    area_sites = airports.groupBy("area").agg(
        F.min(site).alias("site"),
        when(varies(site), 2 * radius_m).otherwise(radius_m).alias("reach"),
    )
    return (
        join_within_distance(
            airports, area_sites.select("area", "site.*", "reach"), 2 * radius_m
        )
        .filter("area != other_area AND distance_m <= other_reach")
        .select("airport_code", "other_area")
    )


def _adjacent_period_edges(
    cells: DataFrame, nearby_areas: DataFrame, radius_m: float
) -> DataFrame:
    """Return edges between periods that have cells within ``radius_m`` in the same or next hour.

    The semi join stops at the first match, which avoids enumerating airport pairs.
    """
    probes = lookup_join(cells, nearby_areas, ["airport_code"]).selectExpr(
        "node AS a",
        *POSITION_COLUMNS,
        "other_area",
        "explode(array(hour, hour + 1)) AS other_hour",
    )
    candidates = cells.selectExpr(
        *_AREA_HOUR, "lat AS other_lat", "lon AS other_lon", "node AS b"
    )
    same_area_hour = expr("area = other_area AND hour = other_hour")
    matched = shuffle_join(
        probes, candidates, same_area_hour & (distance_to_other() <= radius_m), "semi"
    )
    periods = candidates.select(*_AREA_HOUR, "b").distinct()
    return shuffle_join(matched, periods, same_area_hour).select("a", "b")


def weather_systems(
    served: DataFrame,
    airports: DataFrame,
    min_severity: int = STORM_SEVERITY,
    radius_m: float = NEIGHBOUR_DISTANCE_M,
) -> DataFrame:
    """Return one row per weather system, with its extent and delay.

    A system is a connected component of real airport hours with at least ``min_severity``. Two
    airport hours are adjacent if they are at most one hour and ``radius_m`` metres apart.
    """
    severe_hours = (
        with_hour(real_rows(served))
        .filter(col("severity_score") >= min_severity)
        .groupBy("airport_code", "hour")
        .agg(F.max("delay_minutes").alias("delay"))
    )
    fallback_area = concat(lit("airport "), "airport_code")
    airports = airports.withColumn(
        "area", coalesce(grid_cell_id(radius_m), fallback_area)
    )
    with (
        cached(lookup_join(severe_hours, airports, ["airport_code"])) as located_hours,
        staged(_area_severe_periods(located_hours), "storm-spells") as periods,
        staged(_nearby_areas(airports, radius_m), "storm-areas") as nearby_areas,
    ):
        cells = materialize(
            shuffle_join(located_hours, periods, _AREA_HOUR), "storm-cells"
        )
        components = with_component(
            cells, _adjacent_period_edges(cells, nearby_areas, radius_m)
        )
    return (
        components.groupBy("component")
        .agg(
            hour_start(F.min("hour")).alias("first_hour"),
            min_by("airport_code", struct("hour", "airport_code")).alias(
                "first_airport"
            ),
            hour_start(F.max("hour")).alias("last_hour"),
            count("*").alias("cell_count"),
            count_distinct("airport_code").alias("airport_count"),
            F.sum("delay").alias("total_delay"),
            F.max("delay").alias("peak_delay"),
        )
        .drop("component")
    )


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group severe airport hours into weather systems, and total the delay of each system."""
    served = read_table(spark, data_dir, "served_hours")
    return weather_systems(served, read_table(spark, data_dir, "airports"))
