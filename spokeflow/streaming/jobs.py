"""Entry points for the streaming jobs, which replay a directory of Parquet tables.

Each job stores its input files, checkpoints and tables in a subdirectory of ``output_dir`` and resumes from there.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators.trips import PAIR
from spokeflow.sources.locations import output_folder
from spokeflow.sources.readers import dock_event_feed, read_stations, trip_feed
from spokeflow.streaming import rentals, stations, trips
from spokeflow.streaming.replay import replay


def stream_route_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the ride count and total distance per route as trips stream in."""
    feed = trip_feed(spark, data_dir).select("rental_id", *PAIR, "loaded_at")
    job = partial(trips.route_summary, stations=read_stations(spark, data_dir))
    return replay(
        feed,
        output_folder(spark, output_dir) / "stream_route_summary",
        job,
        in_order=False,
    )


def stream_hourly_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rides per hour and route from the trip stream, routing late rows to a separate output."""
    output = output_folder(spark, output_dir) / "stream_hourly_routes"
    return replay(trip_feed(spark, data_dir), output, trips.hourly_routes)


def stream_trip_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each version of a rental exactly once, dropping redeliveries but keeping corrections."""
    feed = trip_feed(spark, data_dir).select(*trips.VERSION_COLUMNS, "loaded_at")
    return replay(
        feed,
        output_folder(spark, output_dir) / "stream_trip_dedup",
        trips.trip_dedup,
        in_order=False,
    )


def stream_ride_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match streaming undock and dock events into rides, flagging open, overdue and orphaned rentals."""
    output = output_folder(spark, output_dir) / "stream_ride_matching"
    job = partial(rentals.ride_matching, stations=read_stations(spark, data_dir))
    return replay(dock_event_feed(spark, data_dir), output, job, in_order=False)


def stream_bike_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each bike's current location and whether a fault has been reported since its last movement."""
    output = output_folder(spark, output_dir) / "stream_bike_status"
    return replay(
        dock_event_feed(spark, data_dir), output, rentals.bike_status, in_order=False
    )


def stream_station_drain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on stations that lose bikes quickly, using a one-hour sliding window over dock events."""
    output = output_folder(spark, output_dir) / "stream_station_drain"
    return replay(dock_event_feed(spark, data_dir), output, stations.station_drain)


def stream_station_busy_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect sessions of continuous activity at each station from the dock event stream."""
    output = output_folder(spark, output_dir) / "stream_station_busy_spells"
    return replay(dock_event_feed(spark, data_dir), output, stations.busy_spells)
