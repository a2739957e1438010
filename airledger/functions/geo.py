"""Coordinate conversions and distances on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred x, y, z in metres, so grids need no special case for the antimeridian or poles."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    xy_radius = EARTH_RADIUS_M * F.cos(lat)
    return {
        "x": xy_radius * F.cos(lon),
        "y": xy_radius * F.sin(lon),
        "z": EARTH_RADIUS_M * F.sin(lat),
    }


def chord_length_m(distance_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))


def haversine_distance_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the great-circle distance in metres, using the haversine formula."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = (
        F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(lat_term + lon_term, F.lit(1.0))))
