"""Use locations estimated from trips to detect incorrect registry entries and correct the route summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokeflow.functions.geodesic import geodesic_km
from spokeflow.models.locations import TOWN_KM, estimate_locations
from spokeflow.operators.endpoints import UnknownStationPolicy
from spokeflow.operators.routes import count_per_pair, with_total_distance
from spokeflow.operators.stations import POINT, station_points
from spokeflow.operators.trips import PAIR, complete_trips
from spokeflow.plans.lineage import materialize

# An estimate is trusted if at least this fraction of the id's trips have their other endpoint nearby.
MIN_LOCAL_SHARE = 0.8


def misplaced_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return stations registered more than ``TOWN_KM`` from their estimated location, such as those at (0, 0)."""
    return _join_registered_and_estimated(trips, stations).filter(
        col("offset_km") > TOWN_KM
    )


def route_summary_estimated(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the route summary using estimated locations for unregistered and misplaced stations.

    ``basis`` is 'registered' if both locations come from the registry, 'unlocated' (0 km) if either is missing,
    and 'estimated' otherwise.
    """
    use_estimate = f"coalesce(offset_km > {TOWN_KM}, latitude IS NULL)"
    points = _join_registered_and_estimated(trips, stations).selectExpr(
        "station_id AS id",
        *(f"if({use_estimate}, estimated_{name}, {name}) AS {name}" for name in POINT),
        f"{use_estimate} AS estimated",
    )
    basis = """CASE
        WHEN start_estimated IS NULL OR end_estimated IS NULL THEN 'unlocated'
        WHEN start_estimated OR end_estimated THEN 'estimated'
        ELSE 'registered'
    END"""
    totals = with_total_distance(
        count_per_pair(complete_trips(trips)),
        materialize(points),
        UnknownStationPolicy.ZERO,
    )
    return totals.selectExpr(
        *PAIR, "ride_count", "total_distance_km", f"{basis} AS basis"
    )


def _join_registered_and_estimated(trips: DataFrame, stations: DataFrame) -> DataFrame:
    trusted_estimates = estimate_locations(trips, stations).filter(
        col("local_share") >= MIN_LOCAL_SHARE
    )
    return (
        station_points(stations)
        .withColumnRenamed("id", "station_id")
        .join(trusted_estimates.drop("known", "local_share"), "station_id", "full")
        .withColumn(
            "offset_km",
            geodesic_km(*POINT, "estimated_latitude", "estimated_longitude"),
        )
    )
