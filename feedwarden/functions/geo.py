"""Geospatial column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Return true for in-range coordinates other than (0, 0), which feeds send when they have no GPS fix."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def haversine_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two structs of `latitude` and `longitude` in degrees."""
    lat_term = F.sin(F.radians(end.latitude - start.latitude) / 2) ** 2
    lon_term = F.sin(F.radians(end.longitude - start.longitude) / 2) ** 2
    haversine = (
        lat_term
        + F.cos(F.radians(start.latitude)) * F.cos(F.radians(end.latitude)) * lon_term
    )
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )
