"""Distance calculations using a spherical Earth model."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

COORDINATE_COLUMNS = ("latitude", "longitude")
AXES = ("x", "y", "z")


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_m(origin: Column, destination: Column) -> Column:
    """Return the haversine distance in whole metres between two structs with ``latitude`` and ``longitude``."""
    sin_half_dlat = F.sin(F.radians(destination["latitude"] - origin["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(destination["longitude"] - origin["longitude"]) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(origin["latitude"]))
        * F.cos(F.radians(destination["latitude"]))
        * sin_half_dlon**2
    )
    return F.floor(
        2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) + 0.5
    )


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to geocentric ``x``, ``y`` and ``z`` in metres, avoiding edge cases at the poles and the date line."""
    xy_radius = EARTH_RADIUS_M * F.cos(F.radians(latitude))
    return {
        "x": xy_radius * F.cos(F.radians(longitude)),
        "y": xy_radius * F.sin(F.radians(longitude)),
        "z": EARTH_RADIUS_M * F.sin(F.radians(latitude)),
    }


def arc_to_chord_m(arc_m: float) -> float:
    """Convert the great-circle distance ``arc_m`` to a straight-line chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def length(components: Iterable[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(sum(component**2 for component in components))


def distance_lower_bound_m(chord: Column) -> Column:
    """Return a lower bound on :func:`distance_m` for points at least ``chord`` apart, allowing for rounding error."""
    arc = 2 * EARTH_RADIUS_M * F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    return F.floor(arc + 0.5 - 1e-7)
