"""Station position history and the effect of relocations on route totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from spokeflow.functions.geodesic import geodesic_km
from spokeflow.operators.changes import build_position_log
from spokeflow.operators.endpoints import with_endpoints
from spokeflow.operators.routes import count_per_pair
from spokeflow.operators.trips import END, PAIR, START, complete_trips
from spokeflow.plans.ranking import max_row_per_group
from spokeflow.plans.running import LastNonNull, RunningSum, with_running_columns
from spokeflow.plans.timelines import Timeline


def station_history(stations: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station positions, with numbered versions from ``valid_from`` to ``valid_to``.

    A null bound is open-ended. A put that does not change the coordinates creates no new version.
    """
    keys, order = ["station_id"], ["changed_at"]
    positions = with_running_columns(
        _position_history(stations, changes),
        keys,
        order,
        before=LastNonNull("struct(point)"),
    )
    position_changes = positions.filter("NOT point <=> before.point")
    versioned = with_running_columns(
        position_changes, keys, order, opened=RunningSum("int(point IS NOT NULL)")
    )
    # A position change closes the current version, if any, and opens the next one unless it is a delete.
    bounds = versioned.selectExpr(
        "station_id",
        """inline(array(
            if(before.point IS NULL, NULL, named_struct(
                'version_no', opened - int(point IS NOT NULL), 'point', before.point,
                'valid_from', NULL, 'valid_to', changed_at)),
            if(point IS NULL, NULL, named_struct(
                'version_no', opened, 'point', point, 'valid_from', changed_at, 'valid_to', NULL))))""",
    )
    return (
        bounds.filter("version_no IS NOT NULL")
        .groupBy(
            "station_id",
            col("version_no").cast("int").alias("version_no"),
            "point.latitude",
            "point.longitude",
        )
        .agg(
            F.max("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
        )
    )


def route_summary_as_of(
    trips: DataFrame, stations: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate rides and kilometres per route, using station coordinates as of each ride's start time.

    Rides without a start date use the registry's coordinates. ``measured_count`` counts the rides
    with coordinates for both endpoints.
    """
    timeline = Timeline(
        _position_history(stations, changes), "station_id", "changed_at", "point"
    )
    rides = complete_trips(trips).select(*PAIR, "start_date")
    for join_key, point_col in ((START, "start_point"), (END, "end_point")):
        rides = timeline.join(rides, join_key, "start_date", point_col)
    return (
        rides.withColumn("distance_km", _km_between("start_point", "end_point"))
        .groupBy(*PAIR)
        .agg(
            count("*").alias("ride_count"),
            count("distance_km").alias("measured_count"),
            expr("coalesce(sum(distance_km), 0D)").alias("total_distance_km"),
        )
    )


def route_summary_restated(
    trips: DataFrame, stations: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the old and new total kilometres for routes with an endpoint that was moved, added or deleted."""
    original_point = expr("max(if(change_id IS NULL, point, NULL))").alias("old")
    latest = max_row_per_group(
        build_position_log(stations, changes),
        ["station_id"],
        ["changed_at", "change_id", "point"],
        original_point,
    )
    points = latest.selectExpr("station_id AS id", "old", "point AS new")
    affected = with_endpoints(count_per_pair(complete_trips(trips)), points).filter(
        "NOT (start_old <=> start_new AND end_old <=> end_new)"
    )
    totals = (
        coalesce(
            col("ride_count") * _km_between(f"start_{version}", f"end_{version}"),
            lit(0.0),
        ).alias(f"{version}_total_km")
        for version in ("old", "new")
    )
    return affected.select(*PAIR, "ride_count", *totals)


def _position_history(stations: DataFrame, changes: DataFrame) -> DataFrame:
    """Deduplicate the position log by station and timestamp, keeping the highest ``change_id``."""
    log = build_position_log(stations, changes)
    return max_row_per_group(
        log, ["station_id", "changed_at"], ["change_id", "point"]
    ).drop("change_id")


def _km_between(start: str, end: str) -> Column:
    return geodesic_km(
        f"{start}.latitude", f"{start}.longitude", f"{end}.latitude", f"{end}.longitude"
    )
