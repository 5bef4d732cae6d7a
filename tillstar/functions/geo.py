"""Distances on the globe."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

EARTH_KM = 6371.0


def great_circle_km(latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column) -> Column:
    """The great-circle distance between two points in degrees, by the haversine formula."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), F.lit(2))
    h = half(latitude_a, latitude_b) + F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b)) * half(longitude_a, longitude_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
