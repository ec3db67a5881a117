"""Coordinates and distances on a spherical earth. Angles are in degrees, lengths in metres."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, coalesce, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000.0


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check that latitude and longitude are in range. False for null and NaN."""
    return coalesce(lat.between(-90, 90) & lon.between(-180, 180), lit(False))


def haversine_distance_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the haversine distance, accurate for nearby points and across the date line."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return asin(sqrt(least(F.abs(haversine), lit(1.0)))) * (2 * EARTH_RADIUS_M)


def to_cartesian(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert to Cartesian coordinates, avoiding edge cases at the poles and the date line."""
    xy_radius = cos(radians(lat)) * EARTH_RADIUS_M
    return (
        xy_radius * cos(radians(lon)),
        xy_radius * sin(radians(lon)),
        sin(radians(lat)) * EARTH_RADIUS_M,
    )
