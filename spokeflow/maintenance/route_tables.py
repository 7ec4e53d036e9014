"""Persisted route aggregates, updated incrementally without rereading earlier trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, max_by

from spokeflow.operators.endpoints import UnknownStationPolicy
from spokeflow.operators.routes import with_total_distance
from spokeflow.operators.trips import PAIR, complete_trips, dated_trips
from spokeflow.sources.batches import Batch
from spokeflow.sources.locations import Location
from spokeflow.sources.tables import KeyedTable, StoredTable

LATE_AFTER_DAYS = 2

_SUMMARY_SCHEMA = """
    start_station_id bigint, end_station_id bigint, ride_count bigint, total_distance_km double,
    last_loaded_at timestamp_ntz, distance_km double
"""
_DAILY_SCHEMA = """
    ride_day date, start_station_id bigint, end_station_id bigint, ride_count bigint, late_count bigint,
    total_distance_km double
"""


def summary_table(location: Location) -> KeyedTable:
    """Open the summary table of cumulative rides and kilometres, with one row per route."""
    return KeyedTable(location, _SUMMARY_SCHEMA, PAIR, _merge_totals)


def add_to_summary(table: KeyedTable, batch: Batch, points: DataFrame) -> None:
    """Merge the batch's ride counts into the summary. Replaying a batch is idempotent."""
    counts = (
        complete_trips(batch.rows)
        .groupBy(*PAIR)
        .agg(count("*").alias("ride_count"), F.max("loaded_at").alias("last_loaded_at"))
    )
    table.merge(
        with_total_distance(counts, points, UnknownStationPolicy.ZERO), batch.id
    )


def daily_table(location: Location) -> StoredTable:
    """Open the daily table, which has one row per day and route and is partitioned by day."""
    return StoredTable(location, _DAILY_SCHEMA, partition_by="ride_day")


def add_to_daily_table(table: StoredTable, batch: Batch, points: DataFrame) -> None:
    """Add the batch's rides to the daily counts by start date. Only affected partitions are read and overwritten."""
    rides = dated_trips(complete_trips(batch.rows)).selectExpr(
        "ride_day",
        *PAIR,
        "1L AS ride_count",
        f"bigint(datediff(to_date(loaded_at), ride_day) >= {LATE_AFTER_DAYS}) AS late_count",
    )
    (affected_days,) = rides.agg(collect_set("ride_day")).first()
    existing_counts = (
        table.read()
        .filter(col("ride_day").isin(affected_days))
        .drop("total_distance_km")
    )
    counts = (
        existing_counts.unionByName(rides)
        .groupBy("ride_day", *PAIR)
        .agg(
            F.sum("ride_count").alias("ride_count"),
            F.sum("late_count").alias("late_count"),
        )
    )
    table.overwrite_partitions(
        with_total_distance(counts, points, UnknownStationPolicy.ZERO), batch.id
    )


def _merge_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial aggregates per route.

    Total distance is recomputed rather than summed, so that rounding does not depend on batch boundaries.
    """
    return (
        partial_totals.groupBy(*PAIR)
        .agg(
            F.sum("ride_count").alias("ride_count"),
            F.max("last_loaded_at").alias("last_loaded_at"),
            max_by("distance_km", "last_loaded_at").alias("distance_km"),
        )
        .withColumn("total_distance_km", expr("ride_count * distance_km"))
    )
