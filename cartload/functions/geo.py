"""Distances on a spherical Earth. Coordinates are in degrees, longitude first."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_378_100.0

# Bounding box padding in degrees, so rounding error never excludes a point exactly on the radius.
BOX_MARGIN = 1e-6


class Point(NamedTuple):
    """A geographic coordinate."""

    lon: float
    lat: float


def is_valid_coordinate(lon: Column, lat: Column) -> Column:
    """Check whether both coordinates are in range. A missing coordinate evaluates to null."""
    return lon.between(-180, 180) & lat.between(-90, 90)


def haversine_distance_m(lon: Column, lat: Column, centre: Point) -> Column:
    """Return the great-circle distance to `centre` in metres, using the haversine formula."""
    sin_half_dlat = sin(radians(lat - centre.lat) / 2)
    sin_half_dlon = sin(radians(lon - centre.lon) / 2)
    cos_lat_product = cos(radians(lat)) * math.cos(math.radians(centre.lat))
    half_chord = sqrt(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def in_bounding_box(lon: Column, lat: Column, centre: Point, radius_m: float) -> Column:
    """Build a prefilter that keeps all points within `radius_m`, with no per-row trigonometry."""
    angular_radius = radius_m / EARTH_RADIUS_M
    half_height = math.degrees(angular_radius) + BOX_MARGIN
    in_lat_range = lat.between(centre.lat - half_height, centre.lat + half_height)
    if abs(centre.lat) + half_height >= 90:
        return in_lat_range
    max_dlon = math.asin(math.sin(angular_radius) / math.cos(math.radians(centre.lat)))
    half_width = math.degrees(max_dlon) + BOX_MARGIN
    if abs(centre.lon) + half_width >= 180:
        return in_lat_range
    return in_lat_range & lon.between(centre.lon - half_width, centre.lon + half_width)
