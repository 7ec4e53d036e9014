"""Streaming jobs for trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, window

from spokeflow.functions.times import arrived_within, as_instant, from_instant
from spokeflow.operators.endpoints import UnknownStationPolicy
from spokeflow.operators.routes import count_per_pair, with_total_distance
from spokeflow.operators.stations import station_points
from spokeflow.operators.trips import PAIR, complete_trips
from spokeflow.sources.locations import Location
from spokeflow.streaming.deduplication import deduplicate_stream
from spokeflow.streaming.sinks import (
    StreamingJob,
    appending_writer,
    latest_rows_table,
    merging_writer,
)

# Deduplication key: these columns distinguish a correction from a duplicate delivery.
VERSION_COLUMNS = ("rental_id", *PAIR, "start_date", "end_date")

_PAIR_COUNT_SCHEMA = "start_station_id bigint, end_station_id bigint, ride_count bigint"


def route_summary(
    trips: DataFrame, output: Location, stations: DataFrame
) -> StreamingJob:
    """Maintain ride counts and kilometres per route in ``routes``. Only changed routes are recomputed and written.

    The table already stores every route's count and applies each batch exactly once, so the stream is stateless.
    Each batch increments the ride count, and the total distance uses the route's most recently computed distance.
    """
    table = latest_rows_table(
        output / "routes",
        f"{_PAIR_COUNT_SCHEMA}, distance_km double, total_distance_km double",
        PAIR,
        ride_count=F.sum("ride_count"),
        total_distance_km=F.sum("ride_count") * max_by("distance_km", "batch_id"),
    )
    # A table with a different schema may hold cumulative counts, which must not be summed.
    table.require_same_schema()
    points_df = station_points(stations)

    def compute_route_deltas(batch_df: DataFrame) -> DataFrame:
        return with_total_distance(
            count_per_pair(batch_df), points_df, UnknownStationPolicy.ZERO
        )

    writer = merging_writer(complete_trips(trips), table, compute_route_deltas)
    return StreamingJob([writer], lambda: table.read().drop("distance_km", "batch_id"))


def hourly_routes(
    trips: DataFrame, output: Location, timely_hours: int = 24
) -> StreamingJob:
    """Count on-time rides per hour and route in ``hourly_routes``, and append all other rows to ``diverted``.

    Lateness is based on each row's ``loaded_at``, so it is independent of batch boundaries. When trips
    arrive in that order, the watermark drops no rows and only evicts state for finalized hours.
    """
    is_on_time = arrived_within("start_date", "loaded_at", timely_hours)
    counts_df = (
        complete_trips(trips.filter(is_on_time))
        .withColumn("started", as_instant("start_date"))
        .withWatermark("started", f"{timely_hours} hours")
        .groupBy(window("started", "1 hour"), *PAIR)
        .agg(count("*").alias("ride_count"))
        .select(from_instant("window.start").alias("hour_start"), *PAIR, "ride_count")
    )
    schema = f"hour_start timestamp_ntz, {_PAIR_COUNT_SCHEMA}"
    table = latest_rows_table(output / "hourly_routes", schema, ["hour_start", *PAIR])
    writers = [
        merging_writer(counts_df, table),
        appending_writer(trips.filter(~is_on_time), output / "diverted"),
    ]
    return StreamingJob(writers, lambda: table.read().drop("batch_id"))


def trip_dedup(trips: DataFrame, output: Location) -> StreamingJob:
    """Append each version of a rental to ``versions`` exactly once, no matter how late a duplicate arrives."""
    versions_df = deduplicate_stream(trips.select(*VERSION_COLUMNS))
    location = output / "versions"
    return StreamingJob(
        [appending_writer(versions_df, location)],
        lambda: output.spark.read.schema(versions_df.schema).parquet(location.path),
    )
