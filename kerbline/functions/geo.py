"""Distances on a spherical earth. Arguments are column names or SQL expressions, in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def distance_m(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Return the great-circle distance between two points, in metres."""
    dlat = f"{latitude_b} - {latitude_a}"
    dlon = f"{longitude_b} - {longitude_a}"
    return haversine_m(dlat, dlon, latitude_a, latitude_b)


def haversine_m(dlat: str, dlon: str, latitude_a: str, latitude_b: str) -> Column:
    """Return the haversine distance in metres for the given latitude and longitude deltas."""
    cos_product = f"cos(radians({latitude_a})) * cos(radians({latitude_b}))"
    hav = f"pow(sin(radians({dlat}) / 2), 2) + {cos_product} * pow(sin(radians({dlon}) / 2), 2)"
    return expr(f"{2 * EARTH_RADIUS_M} * asin(sqrt({hav}))")
