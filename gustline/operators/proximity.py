"""Spatial distance joins, implemented as equi-joins on grid cells."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, explode, floor, sequence, when

from gustline.functions.geo import EARTH_RADIUS_M, to_cartesian, haversine_distance_m
from gustline.functions.numeric import is_finite

NEIGHBOUR_DISTANCE_M = 50_000

_GRID_CELL_COLUMNS = ["_x", "_y", "_z"]

# Tolerance so that rounding errors do not affect pairs exactly at the distance threshold.
_MARGIN_M = 1.0


def _has_finite_position() -> Column:
    return is_finite("lat") & is_finite("lon")


def distance_to_other() -> Column:
    """Return the great-circle distance in metres from ``lat``/``lon`` to ``other_lat``/``other_lon``."""
    return haversine_distance_m(
        col("lat"), col("lon"), col("other_lat"), col("other_lon")
    )


def grid_cell_id(max_distance_m: float) -> Column:
    """Return the ID of a position's 3D grid cell, or null for missing or non-finite coordinates.

    Any two positions in the same cell are at most ``max_distance_m`` apart.
    """
    diagonal = (
        2 * EARTH_RADIUS_M * math.sin(max_distance_m / (2 * EARTH_RADIUS_M)) - _MARGIN_M
    )
    if diagonal <= 0:
        raise ValueError(f"cannot form areas of {max_distance_m} metres")
    cell_size = diagonal / math.sqrt(3)
    cell_indices = (
        floor(coord / cell_size) for coord in to_cartesian(col("lat"), col("lon"))
    )
    return when(_has_finite_position(), concat_ws("/", *cell_indices))


def join_within_distance(
    points: DataFrame, other_points: DataFrame, max_distance_m: float
) -> DataFrame:
    """Join ``points`` to all ``other_points`` within a great-circle distance of ``max_distance_m``.

    Both inputs need ``lat`` and ``lon``. The result has the columns of ``points``, the columns of
    ``other_points`` prefixed with ``other_``, and ``distance_m``.

    Grid cells are cubes twice as wide as the search radius, so the sphere around a point
    intersects at most eight of them. Distances are computed only for candidates in those cells.
    """
    radius = max_distance_m + _MARGIN_M
    cell_size = 2 * radius
    coords = dict(
        zip(_GRID_CELL_COLUMNS, to_cartesian(col("lat"), col("lon")), strict=True)
    )

    grid_index = other_points.filter(_has_finite_position()).select(
        *(col(name).alias(f"other_{name}") for name in other_points.columns),
        *(floor(coord / cell_size).alias(name) for name, coord in coords.items()),
    )
    probes = points.filter(_has_finite_position())
    for name, coord in coords.items():
        cells = sequence(
            floor((coord - radius) / cell_size), floor((coord + radius) / cell_size)
        )
        probes = probes.withColumn(name, explode(cells))

    candidates = (
        probes.join(grid_index, _GRID_CELL_COLUMNS)
        .drop(*_GRID_CELL_COLUMNS)
        .withColumn("distance_m", distance_to_other())
    )
    return candidates.filter(col("distance_m") <= max_distance_m)
