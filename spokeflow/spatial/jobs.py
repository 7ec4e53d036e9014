"""Entry points for the spatial jobs, which read a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.sources.readers import read_gps_rides, read_stations, read_trips
from spokeflow.spatial import dockless, siting, stations, traffic


def geodesic_distances(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compute the geodesic distance of every dockless ride, flagging missing or invalid coordinates."""
    return dockless.geodesic_distances(read_gps_rides(spark, data_dir), strict)


def gps_track_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the path length of tracked rides, to show how much the direct distance understates it."""
    return dockless.track_lengths(read_gps_rides(spark, data_dir))


def gps_rides_to_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap dockless rides to their nearest stations and summarise them like docked routes."""
    return dockless.rides_to_routes(
        read_gps_rides(spark, data_dir), read_stations(spark, data_dir)
    )


def ride_traffic_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dockless rides through each map tile at zooms 10 to 18, to show where cycle lanes are needed."""
    return traffic.traffic_map(read_gps_rides(spark, data_dir))


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours within a kilometre."""
    return stations.nearest_stations(read_stations(spark, data_dir))


def unserved_demand_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of dockless ride endpoints beyond walking distance of any station."""
    return dockless.find_unserved_hotspots(
        read_gps_rides(spark, data_dir), read_stations(spark, data_dir)
    )


def new_station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose sites and capacities for new stations to capture dockless demand and relieve overloaded stations."""
    return siting.new_station_sites(
        read_gps_rides(spark, data_dir),
        read_trips(spark, data_dir),
        read_stations(spark, data_dir),
    )
