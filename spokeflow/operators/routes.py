"""Ride counts and distances per route, where a route is a directed pair of station ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from spokeflow.operators.endpoints import ENDPOINTS, UnknownStationPolicy, with_distance
from spokeflow.operators.stations import station_points
from spokeflow.operators.trips import PAIR, complete_trips


def count_per_pair(rides: DataFrame, *extra_keys: str) -> DataFrame:
    """Return ``ride_count`` per station pair, treating a null id as a regular grouping key.

    Each task partially aggregates its rides before the shuffle, so busy routes do not cause skew.
    """
    return rides.groupBy(*extra_keys, *PAIR).agg(count("*").alias("ride_count"))


def sum_per_pair(rides_with_distance: DataFrame) -> DataFrame:
    """Sum the rides' ``distance_km`` per station pair as ``total_distance_km``."""
    return count_and_sum_per_pair(rides_with_distance).drop("ride_count")


def count_and_sum_per_pair(rides_with_distance: DataFrame) -> DataFrame:
    """Compute ``ride_count`` and ``total_distance_km`` per station pair in a single aggregation."""
    return rides_with_distance.groupBy(*PAIR).agg(
        count("*").alias("ride_count"), F.sum("distance_km").alias("total_distance_km")
    )


def with_total_distance(
    counts: DataFrame, points: DataFrame, on_unknown: UnknownStationPolicy | str
) -> DataFrame:
    """Apply ``with_distance`` to pair counts and add ``total_distance_km``, the distance times ``ride_count``."""
    pairs_with_distance = with_distance(counts, points, on_unknown)
    return pairs_with_distance.withColumn(
        "total_distance_km", expr("ride_count * distance_km")
    )


def route_totals(
    trips: DataFrame,
    stations: DataFrame,
    on_unknown: UnknownStationPolicy | str = UnknownStationPolicy.ZERO,
) -> DataFrame:
    """Return the ride count and total kilometres per route, for rides with both station ids.

    Rides are aggregated first, so the joins and the geodesic calculation run per route rather than per ride.
    """
    counts = count_per_pair(complete_trips(trips))
    totals = with_total_distance(counts, station_points(stations), on_unknown)
    return totals.select(*PAIR, "ride_count", "total_distance_km")


def ride_distances(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return every ride with both stations' coordinates and its distance, null where a station is unknown."""
    return with_distance(trips, station_points(stations)).select(
        "rental_id", *PAIR, *ENDPOINTS, "distance_km"
    )
