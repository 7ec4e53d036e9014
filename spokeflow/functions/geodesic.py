"""Geodesic distance between two points on the WGS-84 ellipsoid, as a single Spark SQL expression.

The method depends on how far apart the points are:

* Points within half a degree of each other, which covers nearly every ride, use Gauss's
  mid-latitude series. It is a closed-form expression that supports Spark code generation.
* For all other points the geodesic is solved as a great circle on the auxiliary sphere from Karney's
  "Algorithms for geodesics" (2013). The solver converges everywhere, including for antipodal points.

Both have a relative error of about 1e-10. The formulae are built as SQL strings because Spark parses
them in one call, whereas building the same tree from ``Column`` operators takes hundreds. The D
suffix makes Spark parse a literal as a double rather than a decimal.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache, reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

# The defining parameters of WGS-84.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

MEAN_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING / 3)
ECCENTRICITY2 = FLATTENING * (2 - FLATTENING)

_AXIS_RATIO = 1 - FLATTENING
_SECOND_ECCENTRICITY2 = ECCENTRICITY2 / _AXIS_RATIO**2
_NEAR_DEGREES = 0.5
_ANTIPODAL_DEGREES = 20
_BISECTION_STEPS = 20


def geodesic_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the distance in kilometres between two points, given the names of double columns in degrees.

    Longitudes wrap around. A null coordinate returns null. A latitude outside [-90, 90] or a non-finite
    value fails the job, so guard untrusted input with ``coordinates.is_valid_point``.
    """
    return expr(geodesic_sql(lat1, lon1, lat2, lon2))


def geodesic_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return ``geodesic_km`` as a SQL string, for embedding in other SQL such as an array function."""
    half_delta_lon = f"radians({lon2} % 360D - {lon1} % 360D) * 0.5D"
    east2 = f"pow(2D * sin({half_delta_lon}), 2D)"
    north2 = f"pow(radians({lat2} - {lat1}), 2D)"
    mid_cos2 = f"pow(cos(radians({lat1} + {lat2}) * 0.5D), 2D)"
    is_valid = f"{valid_point_sql(lat1, lon1)} AND {valid_point_sql(lat2, lon2)}"
    is_near = f"{is_valid} AND {east2} + {north2} < {math.radians(_NEAR_DEGREES) ** 2}D"
    # Keep the series outside conditional branches so Spark applies common subexpression elimination to it.
    return f"""coalesce(
        {_short_distance_sql(east2, north2, mid_cos2)} * CASE WHEN {is_near} THEN 1D END,
        CASE
            WHEN {is_valid} THEN {_long_distance_sql(lat1, lat2, f"2D * atan(abs(tan({half_delta_lon})))")}
            WHEN {lat1} + {lon1} + {lat2} + {lon2} IS NOT NULL
            THEN raise_error('Not on the globe: ' || string(array({lat1}, {lon1}, {lat2}, {lon2})))
        END)"""


def valid_point_sql(latitude: str, longitude: str) -> str:
    """Build a SQL predicate for a finite point with latitude in [-90, 90]. NaN fails as Spark orders it above infinity."""
    return f"(abs({latitude}) <= 90D AND abs({longitude}) < double('inf'))"


def _short_distance_sql(east2: str, north2: str, cos2: str) -> str:
    """Build SQL for Gauss's series from the squared coordinate differences and squared cosine of the mid-latitude."""
    e2 = _SECOND_ECCENTRICITY2
    curvature_ratio = _polynomial_sql([1, e2], cos2)
    lon_correction = (
        f"{east2} * {_polynomial_sql([3 / 12, (9 * e2 - 2) / 12, -8 * e2 / 12], cos2)}"
    )
    lat_correction = f"{north2} * {e2 / 4}D * {_polynomial_sql([-1, 2 + 4 * e2, -3 * e2], cos2)} / pow({curvature_ratio}, 2D)"
    meridian_term = f"{north2} * (1D - {lon_correction} + {lat_correction}) / pow({curvature_ratio}, 2D)"
    parallel_term = _polynomial_sql([0, 1, 1 / 12], f"{cos2} * {east2}")
    return f"{EQUATORIAL_RADIUS_KM / _AXIS_RATIO}D * sqrt(({parallel_term} + {meridian_term}) / {curvature_ratio})"


def _long_distance_sql(lat1: str, lat2: str, delta_lon: str) -> str:
    """Build SQL that solves for the arc between two points and returns its length.

    The arc starts at the point closer to a pole, reflected into the southern hemisphere. ``ends`` holds the
    sines and cosines of both reduced latitudes, with the first sine stored as an absolute value.
    """
    reduced_lat1, reduced_lat2 = (
        f"atan({_AXIS_RATIO}D * tan(radians({sql_func}(abs({lat1}), abs({lat2})))))"
        for sql_func in ("greatest", "least")
    )
    endpoints = f"""struct(
        sin({reduced_lat1}) AS sin1, cos({reduced_lat1}) AS cos1, -signum({lat1} * {lat2}) * sin({reduced_lat2}) AS sin2,
        cos({reduced_lat2}) AS cos2, {delta_lon} AS gap)"""
    is_near_antipodal = f"ends.gap > radians(180D - {_ANTIPODAL_DEGREES}D) AND abs({lat1} + {lat2}) < {_ANTIPODAL_DEGREES}D"
    return _let(
        "ends",
        endpoints,
        _let(
            "arc",
            f"if({is_near_antipodal}, {_bisected_arc_sql()}, {_iterated_arc_sql()})",
            _arc_length_sql(),
        ),
    )


def _iterated_arc_sql() -> str:
    """Build SQL that solves for the arc's spherical longitude ``omega`` with two fixed-point iterations."""
    east = "ends.cos2 * sin(omega)"
    north = "ends.cos1 * ends.sin2 + ends.sin1 * ends.cos2 * cos(omega)"
    up = "ends.cos1 * ends.cos2 * cos(omega) - ends.sin1 * ends.sin2"
    azimuth = f"atan2({east}, {north})"
    lon_correction = f"{FLATTENING}D * ends.cos1 * sin({azimuth}) * acos(greatest(least({up}, 1D), -1D))"
    arc = _arc_sql(azimuth, sigma=f"atan2(hypot({east}, {north}), {up})", omega="omega")
    return f"aggregate(array(1, 2), ends.gap, (omega, step) -> ends.gap + {lon_correction}, omega -> {arc})"


def _bisected_arc_sql() -> str:
    """Build SQL that bisects the azimuth for near-antipodal points, as longitude increases monotonically with it."""
    sin0 = "sin(azimuth) * ends.cos1"
    north1 = "cos(azimuth) * ends.cos1"
    north2 = (
        f"sqrt(pow({north1}, 2D) + (ends.sin1 - ends.sin2) * (ends.sin1 + ends.sin2))"
    )
    sigma = f"(atan2(ends.sin1, {north1}) + atan2(ends.sin2, {north2}))"
    omega = (
        f"(atan2({sin0} * ends.sin1, {north1}) + atan2({sin0} * ends.sin2, {north2}))"
    )
    lon_correction = f"{sigma} * {_polynomial_sql([0, FLATTENING - FLATTENING**2 / 4, 0, FLATTENING**2 / 4], sin0)}"
    return f"""aggregate(
        sequence(2, {_BISECTION_STEPS + 1}), pi() * 0.5D,
        (azimuth, step) -> azimuth + pi() * pow(0.5D, double(step)) * signum(ends.gap + {lon_correction} - {omega}),
        azimuth -> {_arc_sql("azimuth", sigma, omega)})"""


def _arc_sql(azimuth: str, sigma: str, omega: str) -> str:
    """Build a SQL struct for an arc of length ``sigma``.

    ``sigma1`` is its start offset from the equator crossing, and ``sin0`` is the sine of the azimuth at that crossing.
    """
    return f"""struct(
        sin({azimuth}) * ends.cos1 AS sin0, -atan2(ends.sin1, cos({azimuth}) * ends.cos1) AS sigma1,
        {sigma} AS sigma, {omega} AS omega)"""


@cache
def _arc_length_sql() -> str:
    """Build SQL for the arc's length on the ellipsoid, corrected for the longitude residual.

    By Clairaut's relation, each radian of residual contributes ``sin0`` equatorial radii. After this correction
    the error is second order in the solver's error, so a few iterations are enough. The integrand is
    expanded into four Fourier harmonics, each with an amplitude fitted as a cubic in ``sin0`` squared.
    """
    sin0_squared = np.linspace(0, 1, 16)
    sigma = np.arange(16) * np.pi / 16
    ds_dsigma = _AXIS_RATIO * np.sqrt(
        1 + _SECOND_ECCENTRICITY2 * np.outer(1 - sin0_squared, np.sin(sigma) ** 2)
    )
    integrand = ds_dsigma + ECCENTRICITY2 * sin0_squared[:, None] / (1 + ds_dsigma)
    harmonics = np.fft.rfft(integrand, norm="forward").real[:, :4]
    amplitudes = np.polynomial.polynomial.polyfit(sin0_squared, harmonics, 3).T
    integrals = (
        f"{2 / n}D * sin({n}D * arc.sigma) * cos({n}D * (2D * arc.sigma1 + arc.sigma))"
        for n in (1, 2, 3)
    )
    terms = (
        f"{_polynomial_sql(a, 'pow(arc.sin0, 2D)')} * {integral}"
        for a, integral in zip(amplitudes, ["arc.sigma", *integrals])
    )
    return f"{EQUATORIAL_RADIUS_KM}D * abs({' + '.join(terms)} + arc.sin0 * (ends.gap - arc.omega))"


def _polynomial_sql(coefficients: Sequence[float], x: str) -> str:
    """Build SQL for a polynomial in Horner form, given coefficients in ascending order of degree."""
    literals = [f"{coefficient}D" for coefficient in reversed(coefficients)]
    return reduce(lambda acc, coefficient: f"({coefficient} + {x} * {acc})", literals)


def _let(name: str, value: str, body: str) -> str:
    """Emulate a let binding in SQL: evaluate ``value`` once and bind it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
