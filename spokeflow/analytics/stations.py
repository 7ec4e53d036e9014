"""Station and district traffic metrics, and bike and dock capacity requirements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    countDistinct,
    desc,
    expr,
    hour,
    row_number,
    to_date,
    when,
)

from spokeflow.functions.times import is_weekend
from spokeflow.operators.endpoints import UnknownStationPolicy
from spokeflow.operators.routes import count_per_pair, with_total_distance
from spokeflow.operators.stations import dock_counts, station_points
from spokeflow.operators.trips import (
    END,
    START,
    explode_endpoints,
    complete_trips,
    current_rentals,
    dated_trips,
)
from spokeflow.plans.joins import lookup_join
from spokeflow.plans.running import RunningSum, with_running_columns

UNKNOWN_PLACE = "(unknown)"


def station_flows(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate departures, arrivals, destinations and outbound kilometres for every station in either input."""
    routes = with_total_distance(
        count_per_pair(trips), station_points(stations), UnknownStationPolicy.ZERO
    )
    traffic = explode_endpoints(
        routes,
        departures=("ride_count", "0L"),
        arrivals=("0L", "ride_count"),
        round_trips=(f"if({START} = {END}, ride_count, 0L)", "0L"),
        destination_count=(f"if({START} != {END}, 1L, 0L)", "0L"),
        outbound_km=("total_distance_km", "0D"),
    )
    known_stations = stations.filter("id IS NOT NULL").selectExpr(
        "id AS station_id", "true AS known"
    )
    agg_exprs = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in traffic.drop("station_id").columns
    )
    return (
        traffic.unionByName(known_stations, allowMissingColumns=True)
        .groupBy("station_id")
        .agg(expr("count(known) > 0 AS known"), *agg_exprs)
        .selectExpr(
            "station_id",
            "known",
            "departures",
            "arrivals",
            "round_trips",
            "arrivals - departures AS net_inflow",
            "destination_count",
            "outbound_km",
        )
    )


def district_flow_matrix(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate rides and kilometres at three grains: district pair, town pair and grand total."""
    district_cols = ["start_town", "start_district", "end_town", "end_district"]
    agg_exprs = F.sum("ride_count").alias("ride_count"), F.sum(
        "total_distance_km"
    ).alias("total_distance_km")
    points = station_points(stations, "town", "district")
    routes = with_total_distance(
        count_per_pair(complete_trips(trips)), points, UnknownStationPolicy.ZERO
    )
    grain_sql = "CASE WHEN start_town IS NULL THEN 'all' WHEN start_district IS NULL THEN 'town' ELSE 'district' END"
    return (
        routes.fillna(UNKNOWN_PLACE, district_cols)
        .groupingSets([district_cols, ["start_town", "end_town"], []], *district_cols)
        .agg(*agg_exprs)
        .selectExpr(f"{grain_sql} AS grain", "*")
    )


def hourly_demand_profile(trips: DataFrame) -> DataFrame:
    """Compute total and mean daily departures per station, day type and hour, and flag each profile's peak hour."""
    day_type = when(is_weekend("ride_day"), "weekend").otherwise("weekday")
    rides = (
        dated_trips(trips)
        .filter(f"{START} IS NOT NULL")
        .withColumn("day_type", day_type)
    )
    day_counts = rides.groupBy("day_type").agg(
        countDistinct("ride_day").alias("day_count")
    )
    hourly_counts = rides.groupBy(
        START, "day_type", hour("start_date").alias("hour_of_day")
    ).agg(count("*").alias("departures"))
    rank_window = Window.partitionBy(START, "day_type").orderBy(
        desc("departures"), "hour_of_day"
    )
    return (
        hourly_counts.withColumn("is_peak", row_number().over(rank_window) == 1)
        # Safe to broadcast: there are only two day types.
        .join(broadcast(day_counts), "day_type").selectExpr(
            START,
            "day_type",
            "hour_of_day",
            "departures",
            "departures / day_count AS mean_per_day",
            "is_peak",
        )
    )


def station_stock_swing(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the bikes and docks required per station and day to serve all rides without rebalancing.

    The running balance resets to 0 each day. Arrivals and departures with the same timestamp are netted first.
    """
    stock_deltas = (
        explode_endpoints(
            current_rentals(trips), at=("start_date", "end_date"), step=("-1", "1")
        )
        .filter("at IS NOT NULL")
        .groupBy("station_id", "at")
        .agg(F.sum("step").alias("step"))
        .withColumn("stock_day", to_date("at"))
    )
    daily_requirements = (
        with_running_columns(
            stock_deltas,
            ["station_id", "stock_day"],
            ["at"],
            balance=RunningSum("step"),
        )
        .groupBy("station_id", "stock_day")
        .agg(
            expr("-least(min(balance), 0) AS bikes_needed"),
            expr("greatest(max(balance), 0) - least(min(balance), 0) AS docks_needed"),
            F.sum("step").alias("net_change"),
        )
    )
    return lookup_join(
        daily_requirements, dock_counts(stations), ["station_id"]
    ).selectExpr(
        *daily_requirements.columns, "docks_needed > docks_count AS over_capacity"
    )
