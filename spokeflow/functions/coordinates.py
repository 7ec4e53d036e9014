"""Parse and validate coordinates, and convert between degrees and Earth-centred (ECEF) kilometres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, sqrt, when

from spokeflow.functions.geodesic import (
    ECCENTRICITY2,
    EQUATORIAL_RADIUS_KM,
    MEAN_RADIUS_KM,
    valid_point_sql,
)

AXES = ("x", "y", "z")

_DECIMAL_NUMBER = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def parse_decimal(column: str) -> Column:
    """Parse a decimal string with an optional exponent as a double, returning null for anything else.

    A cast alone would also accept ``NaN``, ``Infinity``, hexadecimal and type suffixes such as ``1.5d``.
    """
    text = col(column)
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def is_valid_point(latitude: str, longitude: str) -> Column:
    """Check that both coordinates are non-null and finite and the latitude is in [-90, 90]. Never returns null."""
    return expr(f"coalesce({valid_point_sql(latitude, longitude)}, false)")


def cartesian_km(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Convert a point to ECEF ``x``, ``y`` and ``z``, which need no special handling at the antimeridian or poles."""
    lat = f"radians({latitude})"
    lon = f"radians({longitude} % 360D)"
    normal_radius = (
        f"{EQUATORIAL_RADIUS_KM}D / sqrt(1D - {ECCENTRICITY2}D * pow(sin({lat}), 2D))"
    )
    return {
        "x": expr(f"{normal_radius} * cos({lat}) * cos({lon})"),
        "y": expr(f"{normal_radius} * cos({lat}) * sin({lon})"),
        "z": expr(f"{normal_radius} * sin({lat}) * {1 - ECCENTRICITY2}D"),
    }


def cartesian_to_lat_lon() -> dict[str, Column]:
    """Convert columns ``x``, ``y`` and ``z`` to ``latitude`` and ``longitude``, for points on or near the surface."""
    return {
        "latitude": expr(f"degrees(atan2(z, {1 - ECCENTRICITY2}D * hypot(x, y)))"),
        "longitude": expr("degrees(atan2(y, x))"),
    }


def project_to_surface() -> dict[str, Column]:
    """Project columns ``x``, ``y`` and ``z`` radially onto the Earth's surface."""
    radius = expr(f"greatest(sqrt(x * x + y * y + z * z / {1 - ECCENTRICITY2}D), 1e-9)")
    return {axis: col(axis) * EQUATORIAL_RADIUS_KM / radius for axis in AXES}


def chord2_km(prefix_a: str, prefix_b: str) -> Column:
    """Return the squared chord length between two points in columns ``<prefix>x``, ``<prefix>y``, ``<prefix>z``."""
    deltas = [f"({prefix_a}{axis} - {prefix_b}{axis})" for axis in AXES]
    return expr(" + ".join(f"{delta} * {delta}" for delta in deltas))


def short_geodesic_km(chord2: Column) -> Column:
    """Convert a squared chord length to geodesic distance. The error is under 1 micrometre at 3 km and 1 mm at 40 km."""
    return sqrt(chord2) * (1 + chord2 * (1 / (24 * MEAN_RADIUS_KM**2)))


def short_chord2_km(distance_km: float) -> float:
    """Convert a short geodesic distance to a squared chord length; the inverse of ``short_geodesic_km``."""
    return (distance_km * (1 - distance_km**2 / (24 * MEAN_RADIUS_KM**2))) ** 2
