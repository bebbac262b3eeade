"""Geospatial expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_M = 6_371_000


def position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Build a (latitude, longitude) struct in degrees, or null if either coordinate is null."""
    lat, lon = col(latitude), col(longitude)
    return when(
        lat.isNotNull() & lon.isNotNull(),
        struct(lat.alias("latitude"), lon.alias("longitude")),
    )


def distance_m(start: Column, end: Column) -> Column:
    """Return the haversine distance between two positions, rounded to whole metres."""
    start_lat = radians(start["latitude"])
    end_lat = radians(end["latitude"])
    sin_half_dlat = sin((end_lat - start_lat) / 2)
    sin_half_dlon = sin(radians(end["longitude"] - start["longitude"]) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(start_lat) * cos(end_lat) * F.pow(
        sin_half_dlon, 2
    )
    return chord_to_distance_m(2 * EARTH_RADIUS_M * sqrt(F.abs(haversine)))


def chord_to_distance_m(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, rounded to whole metres."""
    sin_half_angle = chord_m / (2 * EARTH_RADIUS_M)
    return floor(
        2
        * EARTH_RADIUS_M
        * asin(when(sin_half_angle > 1, 1.0).otherwise(sin_half_angle))
        + 0.5
    )


def to_cartesian(point: Column) -> Column:
    """Convert a position to an (x, y, z) struct in metres, avoiding discontinuities at the poles and antimeridian."""
    lat = radians(point["latitude"])
    lon = radians(point["longitude"])
    xy_radius = EARTH_RADIUS_M * cos(lat)
    return struct(
        (xy_radius * cos(lon)).alias("x"),
        (xy_radius * sin(lon)).alias("y"),
        (EARTH_RADIUS_M * sin(lat)).alias("z"),
    )
