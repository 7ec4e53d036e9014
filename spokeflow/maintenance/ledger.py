"""Consolidate all feeds into one record per rental, so that the route reports cover the full history.

The warehouse holds most rentals, dock events the newest, and archived extracts the oldest. Where feeds overlap, they
take precedence in that order, and a record never combines fields from multiple feeds.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from spokeflow.maintenance.extracts import parse_lines
from spokeflow.operators.endpoints import with_distance
from spokeflow.operators.stations import station_points
from spokeflow.operators.trips import END, PAIR, START, complete_trips
from spokeflow.plans.concurrency import run_concurrently
from spokeflow.plans.lineage import materialize, release
from spokeflow.reports.route_reports import publish_both
from spokeflow.sources.locations import Location
from spokeflow.sources.tables import store
from spokeflow.sources.text_files import folder_sink

# A rental's fields, in tie-breaking order for warehouse versions with the same load time.
_RECORD = f"struct(end_date, {END}, start_date, {START})"
_DOCK_RECORD = f"""struct(
    dock.event_time AS end_date, dock.station_id AS {END},
    undock.event_time AS start_date, undock.station_id AS {START})"""
_EVENT_REJECTION_REASON = "CASE WHEN rental_id IS NULL THEN 'no_rental_id' WHEN event_time IS NULL THEN 'no_event_time' END"


def publish_ledger(
    trips: DataFrame,
    events: DataFrame,
    lines: DataFrame,
    stations: DataFrame,
    output: Location,
) -> DataFrame:
    """Overwrite the tables ``ledger``, ``rejected_lines`` and ``rejected_events``, then both route reports.

    Returns the stored ledger.
    """
    parsed = materialize(
        parse_lines(lines).withColumn(
            "raw_line", expr("if(status = 'ok', NULL, raw_line)")
        )
    )
    dock_events = events.filter("kind IN ('undock', 'dock')").withColumn(
        "reason", expr(_EVENT_REJECTION_REASON)
    )
    records = ride_records(
        trips, dock_events.filter("reason IS NULL"), parsed.filter("status = 'ok'")
    )
    tables = {
        "ledger": with_distance(records, station_points(stations)).select(
            *records.columns, "distance_km"
        ),
        "rejected_lines": parsed.filter("status != 'ok'").selectExpr(
            *lines.columns, "status AS reason"
        ),
        "rejected_events": dock_events.filter("reason IS NOT NULL"),
    }
    ledger, *_ = run_concurrently(
        output.spark,
        *(partial(store, df, output / name) for name, df in tables.items()),
    )
    release(parsed)

    # All rides on a route have the same distance, so multiply instead of summing to stay independent of row order.
    total_distance = expr(
        "count(*) * coalesce(max(distance_km), 0D) AS total_distance_km"
    )
    totals = (
        complete_trips(ledger)
        .groupBy(*PAIR)
        .agg(count("*").alias("ride_count"), total_distance)
    )
    publish_both(totals, folder_sink(output))
    return ledger


def ride_records(
    trips: DataFrame, dock_events: DataFrame, parsed_lines: DataFrame
) -> DataFrame:
    """Select one record per rental in a single shuffle.

    Prefers the latest trip row, then the earliest undock and dock events, then the last extract line.
    """
    event_struct = "struct(event_time, event_id, station_id)"
    feeds = (
        trips.selectExpr(
            "rental_id", f"struct(loaded_at, {_RECORD} AS record) AS trip"
        ),
        dock_events.selectExpr(
            "rental_id",
            *(
                f"if(kind = '{kind}', {event_struct}, NULL) AS {kind}"
                for kind in ("undock", "dock")
            ),
        ),
        parsed_lines.selectExpr(
            "rental_id", f"struct(line_id, {_RECORD} AS record) AS line"
        ),
    )
    has_dock_event = "undock IS NOT NULL OR dock IS NOT NULL"
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feeds)
        .filter("rental_id IS NOT NULL")
        .groupBy("rental_id")
        .agg(
            *map(
                expr,
                (
                    "max(trip) AS trip",
                    "min(undock) AS undock",
                    "min(dock) AS dock",
                    "max(line) AS line",
                ),
            )
        )
        .selectExpr(
            "rental_id",
            f"CASE WHEN trip IS NOT NULL THEN 'trips' WHEN {has_dock_event} THEN 'dock_events' ELSE 'trip_lines' END AS source",
            f"coalesce(trip.record, if({has_dock_event}, {_DOCK_RECORD}, line.record)) AS record",
        )
        .select(
            "rental_id",
            "source",
            *(f"record.{name}" for name in (*PAIR, "start_date", "end_date")),
        )
    )
