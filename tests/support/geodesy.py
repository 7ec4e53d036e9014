"""Reference geodesic calculations that use different algorithms from the library."""

import duckdb
import numpy as np
import pyarrow as pa

from spokeflow.sql_specs import expand_shared_sql

# The semi-axes of WGS-84 in kilometres.
A = 6378.137
B = 6378.137 * (1 - 1 / 298.257223563)
# The length of one degree along the equator.
KM_PER_DEGREE = A * np.pi / 180


def to_cartesian(latitude, longitude):
    lat = np.radians(latitude)
    lon = np.radians(longitude)
    normal_radius = A**2 / np.hypot(A * np.cos(lat), B * np.sin(lat))
    return (
        np.stack(
            [
                np.cos(lat) * np.cos(lon),
                np.cos(lat) * np.sin(lon),
                (B / A) ** 2 * np.sin(lat),
            ]
        )
        * normal_radius
    )


def approx_distance_km(lat1, lon1, lat2, lon2):
    """Estimate arc length from chord length, accurate to a micrometre within a town and a few percent globally."""
    chord = np.linalg.norm(to_cartesian(lat1, lon1) - to_cartesian(lat2, lon2), axis=0)
    return 2 * A * np.arcsin(np.minimum(chord / (2 * A), 1))


def vincenty_distance_km(lat1, lon1, lat2, lon2):
    """Compute Vincenty distances for coordinate arrays that broadcast to a common shape."""
    arrays = np.broadcast_arrays(lat1, lon1, lat2, lon2)
    with duckdb.connect() as connection:
        connection.register(
            "ends",
            pa.table(
                [a.ravel() for a in arrays], names=["lat1", "lon1", "lat2", "lon2"]
            ),
        )
        return np.reshape(
            connection.sql(
                expand_shared_sql("SELECT {geodesic_km} FROM ends")
            ).fetchall(),
            arrays[0].shape,
        )


def compute_destination(latitude, longitude, azimuth, distance_km, steps=2000):
    """Return destination points by integrating geodesics on the ellipsoid with the Runge-Kutta method."""
    lat = np.radians(latitude)
    lon = np.radians(longitude)
    azimuth = np.radians(azimuth)
    east = np.stack([-np.sin(lon), np.cos(lon), np.zeros_like(lon)])
    north = np.stack(
        [-np.sin(lat) * np.cos(lon), -np.sin(lat) * np.sin(lon), np.cos(lat)]
    )
    heading = east * np.sin(azimuth) + north * np.cos(azimuth)
    scale = 1 / np.array([[A], [A], [B]]) ** 2

    def derivative(state):
        position, velocity = state
        normal = position * scale
        return np.stack(
            [
                velocity,
                -normal * (velocity**2 * scale).sum(axis=0) / (normal**2).sum(axis=0),
            ]
        )

    state, step = (
        np.stack([to_cartesian(latitude, longitude), heading]).astype(np.longdouble),
        distance_km / steps,
    )
    for _ in range(steps):
        k1 = derivative(state)
        k2 = derivative(state + step / 2 * k1)
        k3 = derivative(state + step / 2 * k2)
        state = state + step / 6 * (
            k1 + 2 * k2 + 2 * k3 + derivative(state + step * k3)
        )
    x, y, z = state[0].astype(float)
    return np.degrees(np.arctan2(z, (B / A) ** 2 * np.hypot(x, y))), np.degrees(
        np.arctan2(y, x)
    )
