"""Ride and bike status derived from dock events.

The state holds each key's earliest or latest event. Neither is affected by duplicates or
arrival order, so these jobs need no deduplication and never drop late events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spokeflow.operators.endpoints import with_distance
from spokeflow.operators.stations import station_points
from spokeflow.operators.trips import END, START
from spokeflow.sources.locations import Location
from spokeflow.streaming.sinks import StreamingJob, latest_rows_table, merging_writer

_RIDES_SCHEMA = """
    rental_id bigint, status string, start_station_id bigint, end_station_id bigint, started_at timestamp_ntz,
    ended_at timestamp_ntz, distance_km double
"""
_BIKES_SCHEMA = "bike_id bigint, status string, station_id bigint, status_since timestamp_ntz, fault_reported boolean"


def ride_matching(
    events: DataFrame, output: Location, stations: DataFrame, overdue_hours: int = 3
) -> StreamingJob:
    """Upsert one row per rental into ``rides``, built from its earliest undock and dock events."""
    status_sql = f"""CASE
        WHEN dock IS NULL THEN 'open'
        WHEN undock IS NULL THEN 'orphan'
        WHEN dock.event_time < undock.event_time THEN 'reversed'
        WHEN dock.event_time - undock.event_time > INTERVAL {overdue_hours} HOURS THEN 'overdue'
        ELSE 'complete'
    END"""
    first_event_aggs = (
        expr(
            f"min(if(kind = '{kind}', struct(event_time, event_id, station_id), NULL)) AS {kind}"
        )
        for kind in ("undock", "dock")
    )
    rides = (
        events.filter(
            "kind IN ('undock', 'dock') AND rental_id IS NOT NULL AND event_time IS NOT NULL"
        )
        .groupBy("rental_id")
        .agg(*first_event_aggs)
        .selectExpr(
            "rental_id",
            f"{status_sql} AS status",
            f"undock.station_id AS {START}",
            f"dock.station_id AS {END}",
            "undock.event_time AS started_at",
            "dock.event_time AS ended_at",
        )
    )
    table = latest_rows_table(output / "rides", _RIDES_SCHEMA, ["rental_id"])
    points = station_points(stations)
    writer = merging_writer(
        rides, table, lambda updates: with_distance(updates, points)
    )
    return StreamingJob([writer], lambda: table.read().drop("batch_id"))


def bike_status(events: DataFrame, output: Location) -> StreamingJob:
    """Upsert one row per bike into ``bikes`` with its latest movement and whether a fault was reported since."""
    bikes = (
        events.filter(
            "kind IN ('undock', 'dock', 'fault') AND bike_id IS NOT NULL AND event_time IS NOT NULL"
        )
        .groupBy("bike_id")
        .agg(
            expr(
                "max(if(kind = 'fault', NULL, struct(event_time, event_id, kind, station_id))) AS move"
            ),
            expr("max(if(kind = 'fault', event_time, NULL)) AS last_fault"),
        )
        .filter("move IS NOT NULL")
        .selectExpr(
            "bike_id",
            "if(move.kind = 'undock', 'riding', 'docked') AS status",
            "move.station_id",
            "move.event_time AS status_since",
            "coalesce(last_fault >= move.event_time, false) AS fault_reported",
        )
    )
    table = latest_rows_table(output / "bikes", _BIKES_SCHEMA, ["bike_id"])
    return StreamingJob(
        [merging_writer(bikes, table)], lambda: table.read().drop("batch_id")
    )
