"""Geospatial distance functions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.functions.numbers import is_finite

EARTH_RADIUS_KM = 6371.0


def has_position(lat: str, lng: str) -> Column:
    """Check whether both coordinates are finite numbers."""
    return is_finite(F.col(lat)) & is_finite(F.col(lng))


def distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance between two points given in degrees, or null if unknown."""
    sin_half_dlat = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    sin_half_dlng = F.sin(F.radians(F.col(lng_b) - F.col(lng_a)) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_half_dlng**2
    )
    clamped = F.greatest(F.least(haversine, F.lit(1.0)), F.lit(0.0))
    has_coordinates = has_position(lat_a, lng_a) & has_position(lat_b, lng_b)
    return F.when(has_coordinates, 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped)))


def unit_vector(lat: str, lng: str) -> dict[str, Column]:
    """Convert coordinates to a 3D unit vector, avoiding pole and antimeridian edge cases."""
    cos_lat = F.cos(F.radians(lat))
    return {
        "x": cos_lat * F.cos(F.radians(lng)),
        "y": cos_lat * F.sin(F.radians(lng)),
        "z": F.sin(F.radians(lat)),
    }
