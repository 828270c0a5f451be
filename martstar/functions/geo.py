"""Distances on the globe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Kilometres between two points given in degrees, by the haversine formula; NULL when a coordinate is."""
    north = F.sin(F.radians(lat_b - lat_a) / 2)
    east = F.sin(F.radians(lng_b - lng_a) / 2)
    chord = north * north + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * east * east
    # Rounding can carry opposite points just beyond 1, where asin has no value.
    return F.when(chord.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))))
