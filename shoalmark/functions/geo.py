"""Coordinates and distances on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, coalesce, cos, least, lit, radians, sin, sqrt

from shoalmark.functions.missing import as_column

EARTH_RADIUS_M = 6_371_000.0


def is_latitude(degrees: Column | str) -> Column:
    """Check whether a value is in [-90, 90]. Never returns null."""
    return coalesce(F.abs(as_column(degrees)) <= 90, lit(False))


def is_longitude(degrees: Column | str) -> Column:
    """Check whether a value is in [-180, 180]. Never returns null."""
    return coalesce(F.abs(as_column(degrees)) <= 180, lit(False))


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def cartesian_m(latitude: Column | str, longitude: Column | str) -> dict[str, Column]:
    """Convert to Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``, in metres.

    A grid over these has no discontinuity at the antimeridian and does not narrow at the poles.
    """
    latitude = radians(latitude)
    longitude = radians(longitude)
    return {
        "x": EARTH_RADIUS_M * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_M * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_M * sin(latitude),
    }


def chord_to_arc_m(chord_m: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance, in metres."""
    return 2 * EARTH_RADIUS_M * asin(least(chord_m / (2 * EARTH_RADIUS_M), lit(1.0)))
