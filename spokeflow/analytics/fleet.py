"""Fleet usage metrics. Rentals are deduplicated to their latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    expr,
    struct,
    to_date,
    trunc,
)

from spokeflow.operators.endpoints import with_distance
from spokeflow.operators.stations import station_points
from spokeflow.operators.trips import END, PAIR, START, current_rentals
from spokeflow.plans.running import LastNonNull, RunningSum, with_running_columns

RIDE_ORDER = ("start_date", "rental_id")


def bike_mileage(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate rides and kilometres per bike and month, with the month-end running total in ``odometer_km``."""
    monthly_totals = (
        with_distance(_get_bike_rentals(trips), station_points(stations))
        .groupBy("bike_id", trunc(to_date("start_date"), "month").alias("month_start"))
        .agg(
            count("*").alias("ride_count"),
            expr("count_if(distance_km IS NULL) AS unmeasured_count"),
            expr("coalesce(sum(distance_km), 0D) AS distance_km"),
        )
    )
    cumulative_window = Window.partitionBy("bike_id").orderBy("month_start")
    return monthly_totals.withColumn(
        "odometer_km", F.sum("distance_km").over(cumulative_window)
    )


def bike_relocations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Count relocations per station pair, inferred when a bike's start station differs from its previous end station."""
    rentals = _get_bike_rentals(trips).select("bike_id", *RIDE_ORDER, *PAIR)
    relocations = (
        with_running_columns(
            rentals, ["bike_id"], RIDE_ORDER, before=LastNonNull(f"struct({END})")
        )
        .filter(f"before.{END} != {START}")
        .groupBy(col(f"before.{END}").alias(START), col(START).alias(END))
        .agg(
            count("*").alias("move_count"), countDistinct("bike_id").alias("bike_count")
        )
    )
    return with_distance(relocations, station_points(stations)).selectExpr(
        f"{START} AS from_station_id",
        f"{END} AS to_station_id",
        "move_count",
        "bike_count",
        "move_count * distance_km AS total_distance_km",
    )


def chained_journeys(trips: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Sessionize each bike's rentals into journeys of two or more legs.

    A rental continues a journey if it starts at the previous rental's end station within ``max_gap_seconds``.
    """
    rentals = _get_bike_rentals(trips).drop("loaded_at")
    previous_rental = LastNonNull(
        f"struct(start_date, rental_id, {START}, {END}, end_date)"
    )
    gap_sql = "start_date - before.end_date"
    continuations = with_running_columns(
        rentals,
        ["bike_id"],
        RIDE_ORDER,
        before=previous_rental,
        position=RunningSum("1"),
    ).filter(
        f"{START} = before.{END} AND {gap_sql} BETWEEN INTERVAL 0 SECONDS AND INTERVAL {max_gap_seconds} SECONDS"
    )
    # Gaps and islands: within a journey, the row numbers over all rentals and over continuations differ by a constant.
    return (
        with_running_columns(
            continuations, ["bike_id"], ["position"], continued=RunningSum("1")
        )
        .groupBy("bike_id", expr("position - continued"))
        .agg(
            F.min("before").alias("first_leg"),
            F.max(struct("position", END, "end_date")).alias("last_leg"),
            expr("count(*) + 1 AS leg_count"),
        )
        .selectExpr(
            "first_leg.rental_id AS first_rental_id",
            "bike_id",
            f"first_leg.{START}",
            f"last_leg.{END}",
            "first_leg.start_date",
            "last_leg.end_date",
            "leg_count",
        )
    )


def peak_rides_in_progress(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent rides and when it was first reached, for each day on which a ride starts."""
    # The zero-delta event at midnight captures peaks caused by rides carried over from the previous day.
    events_sql = """inline(array(
        struct(start_date AS at, 1 AS step),
        struct(end_date AS at, -1 AS step),
        struct(CAST(to_date(start_date) AS TIMESTAMP_NTZ) AS at, 0 AS step)))"""
    ride_deltas = (
        current_rentals(trips)
        .filter("end_date > start_date")
        .selectExpr(events_sql)
        .groupBy("at")
        .agg(F.sum("step").alias("step"), expr("count_if(step > 0) AS started"))
    )
    return (
        with_running_columns(
            ride_deltas, keys=[], order=["at"], under_way=RunningSum("step")
        )
        .groupBy(to_date("at").alias("ride_day"))
        .agg(
            F.sum("started").alias("started_count"),
            F.max("under_way").alias("peak_rides"),
            expr("min_by(at, struct(-under_way, at)) AS peak_at"),
        )
        .filter("started_count > 0")
    )


def _get_bike_rentals(trips: DataFrame) -> DataFrame:
    return current_rentals(trips).filter(
        "bike_id IS NOT NULL AND start_date IS NOT NULL"
    )
