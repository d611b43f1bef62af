"""Coordinate and distance calculations on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, floor, radians, sin, sqrt, struct, when

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert coordinates to an (x, y, z) struct in km, avoiding edge cases at the poles and the antimeridian.

    Those points have multiple latitude/longitude representations, which all map to the same Cartesian position.
    """
    parallel_radius = (
        when(F.abs(latitude) == 90, 0.0).otherwise(cos(radians(latitude)))
        * EARTH_RADIUS_KM
    )
    longitude_rad = radians(when(longitude == 180, -180.0).otherwise(longitude))
    return struct(
        (parallel_radius * cos(longitude_rad)).alias("x"),
        (parallel_radius * sin(longitude_rad)).alias("y"),
        (sin(radians(latitude)) * EARTH_RADIUS_KM).alias("z"),
    )


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two positions. It preserves great-circle distance ordering."""
    return sqrt(sum((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in AXES))


def arc_to_chord(arc_km: float) -> float:
    """Convert a great-circle distance to the equivalent chord length in km."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def grid_cell(
    latitude: Column, longitude: Column, cell_size_deg: int
) -> tuple[Column, Column]:
    """Return the ``row`` and ``column`` of a point's grid cell. Southern and western edges are inclusive."""
    row = floor(
        when(latitude == 90, 90 - cell_size_deg / 2).otherwise(latitude) / cell_size_deg
    )
    column = floor(when(longitude == 180, -180).otherwise(longitude) / cell_size_deg)
    return row.alias("row"), column.alias("column")
