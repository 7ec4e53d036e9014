"""Table maintenance jobs that run on a directory of Parquet tables.

When rerun with the same ``output_dir``, a job resumes after its last committed batch and applies only
the rows added since then, regardless of their arrival times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.maintenance import (
    extracts,
    ledger,
    positions,
    registry,
    rentals,
    route_tables,
)
from spokeflow.operators.stations import station_points
from spokeflow.operators.trips import PAIR, VERSION_ORDER
from spokeflow.plans.lineage import materialize
from spokeflow.sources.batches import IngestionLog
from spokeflow.sources.locations import output_folder
from spokeflow.sources.readers import (
    read_dock_events,
    read_station_changes,
    read_stations,
    read_trip_lines,
    read_trips,
    station_change_feed,
    trip_feed,
)
from spokeflow.sources.tables import store


def trip_lines_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw CSV extracts, write valid rows partitioned by day and quarantine the rest with a reason."""
    return extracts.ingest_lines(
        read_trip_lines(spark, data_dir), output_folder(spark, output_dir)
    )


def ride_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one record per rental from warehouse trips, dock events and extracts, and publish the route reports."""
    tables = (
        read(spark, data_dir)
        for read in (read_trips, read_dock_events, read_trip_lines, read_stations)
    )
    return ledger.publish_ledger(*tables, output_folder(spark, output_dir))


def trips_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert successive batches of trips into a table holding the latest version of each rental."""
    table = rentals.rentals_table(output_folder(spark, output_dir) / "current_rentals")
    trips = trip_feed(spark, data_dir).select("rental_id", *VERSION_ORDER, "duration")
    for batch in IngestionLog(table.location / "_inbox", trips).batches(
        table.applied_batches()
    ):
        rentals.upsert_trips(table, batch)
    return table.read()


def route_summary_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored route summary, applying each batch exactly once."""
    table = route_tables.summary_table(
        output_folder(spark, output_dir) / "route_totals"
    )
    points = materialize(station_points(read_stations(spark, data_dir)))
    trips = trip_feed(spark, data_dir).select("rental_id", *PAIR, "loaded_at")
    for batch in IngestionLog(table.location / "_inbox", trips).batches(
        table.applied_batches()
    ):
        route_tables.add_to_summary(table, batch, points)
    return table.read().drop("distance_km")


def daily_routes_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain route totals partitioned by ride day, backfilling past partitions with late-arriving rows."""
    table = route_tables.daily_table(output_folder(spark, output_dir) / "daily_routes")
    points = materialize(station_points(read_stations(spark, data_dir)))
    trips = trip_feed(spark, data_dir).select(
        "rental_id", *PAIR, "start_date", "loaded_at"
    )
    for batch in IngestionLog(table.location / "_inbox", trips).batches(
        table.applied_batches()
    ):
        route_tables.add_to_daily_table(table, batch, points)
    return table.read()


def stations_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change log to the stored registry, quarantining invalid changes."""
    output = output_folder(spark, output_dir)
    quarantine = registry.quarantine_table(output / "rejected_changes")
    table = registry.registry_table(output / "registry", read_stations(spark, data_dir))
    ingestion_log = IngestionLog(
        table.location / "_inbox", station_change_feed(spark, data_dir)
    )
    for batch in ingestion_log.batches(table.applied_batches()):
        registry.quarantine_changes(quarantine, batch)
        registry.apply_changes(table, batch)
    return registry.current_stations(table)


def station_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each station's position history with validity intervals (SCD Type 2)."""
    history = positions.station_history(
        read_stations(spark, data_dir), read_station_changes(spark, data_dir)
    )
    return store(history, output_folder(spark, output_dir) / "station_history")


def route_summary_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each route's kilometres using station positions as of each ride's start time."""
    return positions.route_summary_as_of(
        read_trips(spark, data_dir),
        read_stations(spark, data_dir),
        read_station_changes(spark, data_dir),
    )


def route_summary_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route totals affected by registry corrections, with their old and new kilometres."""
    return positions.route_summary_restated(
        read_trips(spark, data_dir),
        read_stations(spark, data_dir),
        read_station_changes(spark, data_dir),
    )
