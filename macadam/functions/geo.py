"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

from macadam.functions import ColumnOrName

EARTH_RADIUS_KM = 6371.0

Point = tuple[ColumnOrName, ColumnOrName]
"""A (latitude, longitude) pair in degrees."""


def haversine_km(a: Point, b: Point) -> Column:
    """Compute the great-circle distance in kilometres using the haversine formula."""
    lat_a, lon_a, lat_b, lon_b = map(radians, (*a, *b))
    lon_term = cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    haversine = sin((lat_b - lat_a) / 2) ** 2 + lon_term
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )
