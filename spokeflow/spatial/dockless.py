"""Spatial analysis of dockless rides, which report GPS fixes instead of stations.

A fix is valid if both coordinates are finite and the latitude is in [-90, 90]. Longitudes wrap around.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    countDistinct,
    expr,
    format_string,
    struct,
    when,
)

from spokeflow.functions.coordinates import cartesian_km, is_valid_point
from spokeflow.functions.geodesic import geodesic_km, valid_point_sql
from spokeflow.operators.endpoints import ENDPOINTS
from spokeflow.operators.routes import count_and_sum_per_pair
from spokeflow.operators.stations import POINT, station_points
from spokeflow.operators.trips import END, START
from spokeflow.spatial.linkage import with_cluster_id
from spokeflow.spatial.proximity import (
    DISTANCE_SORT_KEY,
    as_sites,
    find_nearest_sites,
    anti_join_within_radius,
    limit_colocated_sites,
)

WALKING_KM = 0.3


def geodesic_distances(rides: DataFrame, strict: bool = False) -> DataFrame:
    """Return each ride's ``status`` ('missing', 'invalid' or 'ok') and, if 'ok', the distance between its endpoints.

    With ``strict``, any ride that is not 'ok' fails the job.
    """
    is_missing = expr(" OR ".join(f"{name} IS NULL" for name in ENDPOINTS))
    validated = rides.withColumn(
        "status",
        when(is_missing, "missing").when(_has_valid_ends(), "ok").otherwise("invalid"),
    )
    is_valid = col("status") == "ok"
    if strict:
        error_message = format_string(
            "The coordinates of ride %s are %s", "ride_id", "status"
        )
        validated = validated.filter(assert_true(is_valid, error_message).isNull())
    return validated.select(
        "ride_id",
        "status",
        when(is_valid, geodesic_km(*ENDPOINTS)).alias("distance_km"),
    )


def track_lengths(rides: DataFrame, min_direct_km: float = 0.05) -> DataFrame:
    """Compute each tracked ride's path length along its valid waypoints and the direct distance between its endpoints.

    Legs are exploded into rows so the distance calculation uses codegen, then partially aggregated before the shuffle.
    """
    tracked = (
        rides.filter(_has_valid_ends())
        .selectExpr(
            "ride_id",
            "struct(start_latitude AS latitude, start_longitude AS longitude) AS origin",
            "struct(end_latitude AS latitude, end_longitude AS longitude) AS destination",
            f"filter(waypoints, fix -> {valid_point_sql('fix.latitude', 'fix.longitude')}) AS waypoints",
        )
        .filter("size(waypoints) > 0")
    )
    # Close the path into a ring so that its first leg (destination to origin) gives the direct distance.
    legs = tracked.selectExpr(
        "ride_id",
        "concat(array(destination, origin), waypoints) AS a",
        "concat(array(origin), waypoints, array(destination)) AS b",
    ).selectExpr("ride_id", "posexplode(arrays_zip(a, b)) AS (position, leg)")
    return (
        legs.withColumn(
            "km",
            geodesic_km(
                "leg.a.latitude", "leg.a.longitude", "leg.b.latitude", "leg.b.longitude"
            ),
        )
        .groupBy("ride_id")
        .agg(
            expr("max(position) - 1 AS waypoint_count"),
            expr("sum(if(position > 0, km, 0D)) AS path_km"),
            expr("sum(if(position = 0, km, 0D)) AS direct_km"),
        )
        .withColumn(
            "detour_ratio",
            when(col("direct_km") >= min_direct_km, expr("path_km / direct_km")),
        )
    )


def rides_to_routes(
    rides: DataFrame, stations: DataFrame, radius_km: float = WALKING_KM
) -> DataFrame:
    """Snap ride endpoints to their nearest stations and aggregate by route, using null if none is within the radius.

    Distances are measured between the rides' own fixes, not between the stations.
    """
    rides_with_distance = rides.filter(_has_valid_ends()).withColumn(
        "ride_km", geodesic_km(*ENDPOINTS)
    )
    sites = limit_colocated_sites(as_sites(station_points(stations)), 1)
    snapped = (
        find_nearest_sites(
            valid_fixes(rides_with_distance, "ride_km"),
            sites,
            ["ride_id", "is_end"],
            radius_km,
            ranked=False,
        )
        .withColumn("offer", expr(f"struct({DISTANCE_SORT_KEY}, site_id)"))
        .groupBy("ride_id")
        .agg(
            expr(f"min_by(site_id, if(is_end, NULL, offer)) AS {START}"),
            expr(f"min_by(site_id, if(is_end, offer, NULL)) AS {END}"),
            F.max("ride_km").alias("distance_km"),
        )
    )
    return count_and_sum_per_pair(snapped)


def find_unserved_hotspots(
    rides: DataFrame,
    stations: DataFrame,
    radius_km: float = WALKING_KM,
    link_km: float = 0.2,
    min_fixes: int = 5,
) -> DataFrame:
    """Cluster ride endpoints beyond walking distance of any station, identifying each cluster by its first fix."""
    return (
        with_cluster_id(unserved_fixes(rides, stations, radius_km), link_km)
        .groupBy("group_id")
        .agg(
            F.min(struct("ride_id", "is_end")).alias("first_fix"),
            count("*").alias("fix_count"),
            countDistinct("ride_id").alias("ride_count"),
        )
        .filter(col("fix_count") >= min_fixes)
        .selectExpr(
            "first_fix.ride_id AS first_ride_id",
            "if(first_fix.is_end, 'end', 'start') AS first_side",
            "fix_count",
            "ride_count",
        )
    )


def unserved_fixes(
    rides: DataFrame, stations: DataFrame, radius_km: float = WALKING_KM
) -> DataFrame:
    """Return the ``valid_fixes`` that have no station within the radius."""
    return anti_join_within_radius(
        valid_fixes(rides), as_sites(station_points(stations)), radius_km
    )


def valid_fixes(rides: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each ride's valid start and end fixes as ``ride_id``, ``is_end``, ``x``, ``y`` and ``z``."""
    endpoints_sql = """inline(array(
        struct(false AS is_end, start_latitude AS latitude, start_longitude AS longitude),
        struct(true AS is_end, end_latitude AS latitude, end_longitude AS longitude)))"""
    fixes = rides.selectExpr("ride_id", endpoints_sql, *extra_columns).filter(
        is_valid_point(*POINT)
    )
    return fixes.withColumns(cartesian_km()).drop(*POINT)


def _has_valid_ends() -> Column:
    return is_valid_point("start_latitude", "start_longitude") & is_valid_point(
        "end_latitude", "end_longitude"
    )
