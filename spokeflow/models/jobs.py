"""Jobs that fit and evaluate the models on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.models import (
    anomalies,
    demand,
    destinations,
    duration,
    gravity,
    locations,
    new_routes,
    registry_repair,
    usage,
)
from spokeflow.sources.locations import output_folder
from spokeflow.sources.readers import read_stations, read_trips
from spokeflow.sources.tables import store


def ride_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ride durations for the last week, training on the earlier weeks."""
    return duration.ride_duration_model(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def gravity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gravity model per town, relating rides between stations to station volume and distance."""
    return gravity.gravity_model(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def station_demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each station's departures in the last week, and store the forecast and baseline errors."""
    forecast = demand.backtest(read_trips(spark, data_dir))
    store(
        demand.backtest_errors(forecast),
        output_folder(spark, output_dir) / "forecast_errors",
    )
    return forecast.drop("baseline_departures")


def destination_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top three destinations for each ride in the last week from its start station and time."""
    return destinations.destination_prediction(read_trips(spark, data_dir))


def station_usage_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group stations into four clusters by hourly usage, and store each cluster's mean profile."""
    stations, profiles = usage.station_usage_clusters(read_trips(spark, data_dir))
    store(profiles, output_folder(spark, output_dir) / "usage_profiles")
    return stations


def new_route_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which nearby station pairs with no prior rides get their first rides in the last two weeks."""
    return new_routes.new_route_prediction(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def unknown_station_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate station coordinates from rides, so that routes with unregistered stations need not default to 0 km."""
    estimates = locations.estimate_locations(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )
    return estimates.drop("local_share")


def misplaced_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered stations whose coordinates are inconsistent with their rides, and propose corrections."""
    return registry_repair.misplaced_stations(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def route_summary_estimated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum kilometres per route, using estimated coordinates for unregistered and misplaced stations."""
    return registry_repair.route_summary_estimated(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def ride_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every rental for signs of theft, misuse or dock faults."""
    return anomalies.ride_anomaly_scores(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )
