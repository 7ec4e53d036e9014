"""Standalone jobs for each step of the route reports, for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.functions import lines
from spokeflow.operators import changes, routes, stations, trips
from spokeflow.operators.endpoints import (
    UnknownStationPolicy,
    with_distance,
    with_endpoints,
)
from spokeflow.operators.trips import PAIR
from spokeflow.sources import schemas
from spokeflow.sources.locations import output_folder
from spokeflow.sources.readers import (
    read_source,
    read_station_changes,
    read_stations,
    read_trips,
)
from spokeflow.sources.text_files import publish_files


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the two station id columns of the trips table."""
    return read_source(spark, f"{data_dir}/trips.parquet", schemas.TRIP_PAIRS)


def scan_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the id and coordinate columns of the station registry."""
    return read_source(spark, f"{data_dir}/stations.parquet", schemas.STATION_POINTS)


def registry_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every registry row's coordinates, failing on null or non-numeric values."""
    return stations.validate_coordinates(read_stations(spark, data_dir)).select(
        "id", *stations.POINT
    )


def station_coordinates(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the change log's manually entered coordinates and flag invalid ones."""
    return changes.parse_coordinates(read_station_changes(spark, data_dir), strict)


def station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the registry to one point per id and report conflicting coordinates."""
    return stations.station_lookup(read_stations(spark, data_dir))


def trip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each ride's directed pair of station ids."""
    return trips.trip_pairs(read_trips(spark, data_dir))


def complete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rides that have both station ids."""
    return trips.complete_trips(read_trips(spark, data_dir)).select("rental_id", *PAIR)


def count_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per station pair, including null ids."""
    return routes.count_per_pair(read_trips(spark, data_dir))


def resolved_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride counts for the pairs whose stations are both in the registry."""
    resolved = with_endpoints(
        count_per_pair(spark, data_dir), _read_station_points(spark, data_dir), "inner"
    )
    return resolved.select(*PAIR, "ride_count")


def endpoints_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's distance, dropping pairs with an unknown station."""
    return _pair_distances(spark, data_dir, UnknownStationPolicy.DROP)


def endpoints_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's distance, using 0 km where a station is unknown."""
    return _pair_distances(spark, data_dir, UnknownStationPolicy.ZERO)


def endpoints_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's distance, using null where a station is unknown."""
    return _pair_distances(spark, data_dir, UnknownStationPolicy.NULL)


def weighted_pair_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resolved pair's distance and its total distance (distance times ride count)."""
    totals = routes.with_total_distance(
        count_per_pair(spark, data_dir),
        _read_station_points(spark, data_dir),
        UnknownStationPolicy.DROP,
    )
    return totals.select(*PAIR, "ride_count", "distance_km", "total_distance_km")


def ride_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every ride with its stations' coordinates and its distance."""
    return routes.ride_distances(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def sum_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum individual ride distances per pair, dropping rides with an unknown station."""
    return routes.sum_per_pair(
        with_distance(
            read_trips(spark, data_dir),
            _read_station_points(spark, data_dir),
            UnknownStationPolicy.DROP,
        )
    )


def count_sum_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides with both ids and sum their distances in one pass; unknown stations contribute 0 km."""
    rides_with_distance = with_distance(
        complete_trips(spark, data_dir),
        _read_station_points(spark, data_dir),
        UnknownStationPolicy.ZERO,
    )
    return routes.count_and_sum_per_pair(rides_with_distance)


def count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render 'start,end,count' for every pair, including null ids."""
    return lines.COUNTS.render(count_per_pair(spark, data_dir))


def distance_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render 'start,end,km' for every resolved pair."""
    return lines.DISTANCES.render(weighted_pair_distance(spark, data_dir))


def summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render 'start,end,count,km' for every pair with both ids."""
    return lines.SUMMARY.render(
        routes.route_totals(read_trips(spark, data_dir), read_stations(spark, data_dir))
    )


def text_sink_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the count lines as a single counts.txt file and read it back."""
    output = output_folder(spark, output_dir)
    publish_files({"counts.txt": count_lines(spark, data_dir)}, output)
    return spark.read.text((output / "counts.txt").path)


def _read_station_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_points(read_stations(spark, data_dir))


def _pair_distances(
    spark: SparkSession, data_dir: str, on_unknown: UnknownStationPolicy
) -> DataFrame:
    pairs_with_distance = with_distance(
        count_per_pair(spark, data_dir),
        _read_station_points(spark, data_dir),
        on_unknown,
    )
    return pairs_with_distance.select(*PAIR, "ride_count", "distance_km")
