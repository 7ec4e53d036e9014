"""Route, station, time-series and fleet analytics jobs that run on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.analytics import fleet, outages, routes, stations, trends
from spokeflow.sources.readers import read_stations, read_trips


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 routes by ride count and the top 100 by total distance."""
    return routes.top_routes(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's three most frequent destinations and their shares."""
    return routes.top_destinations(read_trips(spark, data_dir))


def route_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all routes and compute their cumulative share of rides to measure traffic concentration."""
    return routes.route_concentration(read_trips(spark, data_dir))


def route_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two directions of every station pair to find one-way flows."""
    return routes.route_asymmetry(read_trips(spark, data_dir))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's exact median and 90th-percentile duration, and its speed at the median."""
    return routes.route_travel_times(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of ride distances per bike model, in 0.5 km bins."""
    return routes.distance_histogram(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's departures, arrivals, net inflow and outbound kilometres."""
    return stations.station_flows(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def district_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up routes into flows between districts and between towns, with a grand total."""
    return stations.district_flow_matrix(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean hourly departures for weekdays and weekends, and flag the peak hour."""
    return stations.hourly_demand_profile(read_trips(spark, data_dir))


def station_stock_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and docks required per station and day, assuming no rebalancing."""
    return stations.station_stock_swing(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a station had no departures despite expected demand, and estimate the lost rides."""
    return outages.station_outages(read_trips(spark, data_dir))


def weekly_route_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's rides week over week, including newly active and newly inactive routes."""
    return trends.weekly_route_trend(read_trips(spark, data_dir))


def daily_network_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's daily rides, routes and kilometres, with a 7-day rolling sum and a running total."""
    return trends.daily_network_totals(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def bike_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and cumulative distance for each bike."""
    return fleet.bike_mileage(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer rebalancing moves from bikes that change station between rentals."""
    return fleet.bike_relocations(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def chained_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize back-to-back rentals of a bike into journeys with their overall origin and destination."""
    return fleet.chained_journeys(read_trips(spark, data_dir))


def peak_rides_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak number of concurrent rides for fleet sizing."""
    return fleet.peak_rides_in_progress(read_trips(spark, data_dir))
