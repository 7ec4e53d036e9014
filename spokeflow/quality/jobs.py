"""Data-quality jobs that run on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.quality import audit, station_ids, suspect_rides
from spokeflow.sources.readers import read_stations, read_trips


def trip_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trip defects by type and load day."""
    return audit.trip_quality_audit(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def route_overcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rides and kilometres that duplicate and superseded rows add to each published route."""
    return audit.route_overcounts(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def unknown_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unregistered station ids referenced by rides, with their traffic and most frequent name."""
    return station_ids.unknown_stations(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def station_id_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per route after recovering missing station ids from station names."""
    return station_ids.station_id_recovery(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def implausible_speed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides with implausibly high speeds, which inflate the distance report."""
    return suspect_rides.implausible_speed_rides(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides whose duration is an outlier for their route."""
    return suspect_rides.route_duration_outliers(read_trips(spark, data_dir))


def bike_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping rentals of the same bike, which suggest unrecorded returns."""
    return suspect_rides.bike_overlaps(read_trips(spark, data_dir))
