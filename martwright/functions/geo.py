"""Distances on a spherical Earth. Coordinates are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import atan2, cos, hypot, radians, sin

from martwright.functions import ColumnOrName

EARTH_RADIUS_KM = 6371.0


def distance_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the great-circle distance, or null if any coordinate is null."""
    east, north, up = _east_north_up_vector(lat_a, lng_a, lat_b, lng_b)
    return atan2(hypot(east, north), up) * EARTH_RADIUS_KM


def bearing(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the initial bearing from point A to point B, in radians clockwise from north."""
    east, north, _ = _east_north_up_vector(lat_a, lng_a, lat_b, lng_b)
    return atan2(east, north)


def _east_north_up_vector(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Return point B's unit vector in the local east-north-up (ENU) frame of point A."""
    lat_a_rad = radians(lat_a)
    lat_b_rad = radians(lat_b)
    delta_lng = radians(lng_b) - radians(lng_a)
    meridian_component = cos(lat_b_rad) * cos(delta_lng)
    east = cos(lat_b_rad) * sin(delta_lng)
    north = cos(lat_a_rad) * sin(lat_b_rad) - sin(lat_a_rad) * meridian_component
    up = sin(lat_a_rad) * sin(lat_b_rad) + cos(lat_a_rad) * meridian_component
    return east, north, up
