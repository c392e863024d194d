"""Geographic coordinates as 3D Cartesian points.

Chord (Euclidean) distance between these points increases monotonically with great-circle
distance, and neither the poles nor the antimeridian need special handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, when

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates, in degrees, are non-null and in range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert coordinates to Earth-centred `x`, `y` and `z` in kilometres."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    # Force 0 at the poles, where rounding error in the cosine would give each longitude its own point.
    xy_radius = when(F.abs(latitude) == 90, 0.0).otherwise(
        cos(lat_rad) * EARTH_RADIUS_KM
    )
    return {
        "x": xy_radius * cos(lon_rad),
        "y": xy_radius * sin(lon_rad),
        "z": sin(lat_rad) * EARTH_RADIUS_KM,
    }


def arc_to_chord_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to a chord distance."""
    angle = min(great_circle_km / EARTH_RADIUS_KM, math.pi)
    return 2 * EARTH_RADIUS_KM * math.sin(angle / 2)


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a chord distance to a great-circle distance."""
    return asin(least(chord_km / (2 * EARTH_RADIUS_KM), lit(1.0))) * (
        2 * EARTH_RADIUS_KM
    )
