"""Nearest-neighbour search for alternatives to a full or empty station."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokeflow.functions.coordinates import cartesian_km
from spokeflow.operators.stations import station_points
from spokeflow.spatial.proximity import (
    as_sites,
    find_nearest_sites,
    limit_colocated_sites,
)


def nearest_stations(
    stations: DataFrame, count: int = 3, radius_km: float = 1.0
) -> DataFrame:
    """Return each station's ``count`` nearest neighbours within the radius, omitting stations that have none."""
    points = station_points(stations)
    queries = points.withColumns(cartesian_km()).selectExpr(
        "id AS station_id", "x", "y", "z"
    )
    sites = limit_colocated_sites(as_sites(points), count + 1)
    return (
        find_nearest_sites(
            queries,
            sites,
            ["station_id"],
            radius_km,
            count,
            only_if="site_id != station_id",
        )
        .filter("site_id IS NOT NULL")
        .selectExpr("station_id", "place", "site_id AS neighbour_id", "distance_km")
    )
