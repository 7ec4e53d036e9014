"""Shortest travel times from town hubs to every station over observed routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from spokeflow.network.components import REGULAR_RIDES
from spokeflow.network.propagation import least_labels, with_network_ids
from spokeflow.operators.stations import station_points
from spokeflow.operators.trips import END, PAIR, START, one_way_trips
from spokeflow.plans.lineage import materialize
from spokeflow.plans.percentiles import exact_percentiles, count_frequencies


def travel_times_from_hubs(
    trips: DataFrame, stations: DataFrame, min_rides: int = REGULAR_RIDES
) -> DataFrame:
    """Return each reachable station's shortest time from any hub. Break ties by fewest legs, then lowest hub id.

    A town's hub is the station with the most departures. Each leg is a route with at least ``min_rides``
    trips, weighted by its lower median duration.
    """
    durations = count_frequencies(
        one_way_trips(trips).filter("duration > 0"), PAIR, "duration"
    )
    routes = materialize(
        exact_percentiles(
            durations, PAIR, "duration", {"travel_seconds": 0.5}, interpolate=False
        )
    )
    hubs = (
        routes.groupBy(col(START).alias("id"))
        .agg(F.sum("value_count").alias("departures"))
        .join(station_points(stations, "town").filter("town IS NOT NULL"), "id")
        .groupBy("town")
        .agg(expr("min_by(id, struct(-departures, id)) AS node"))
    )
    edges = routes.filter(col("value_count") >= min_rides).selectExpr(
        f"{START} AS src", f"{END} AS dst", "travel_seconds", "1L AS leg_count"
    )
    seeds = hubs.selectExpr("node", "node AS origin")
    paths = least_labels(
        with_network_ids(edges), seeds, costs=["travel_seconds", "leg_count"]
    )
    return paths.selectExpr(
        "node AS station_id",
        "origin AS hub_id",
        "travel_seconds",
        "int(leg_count) AS leg_count",
    )
