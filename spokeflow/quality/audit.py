"""Row counts per defect type, and the overcounting that duplicates cause in the route reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, to_date

from spokeflow.operators.endpoints import UnknownStationPolicy, with_endpoints
from spokeflow.operators.routes import with_total_distance
from spokeflow.operators.stations import known_ids, station_points
from spokeflow.operators.trips import END, PAIR, START, complete_trips, current_rentals

# Row-level checks that need no join. The decimal cast prevents overflow on extreme durations.
ROW_DEFECTS = {
    "null_time_rows": "start_date IS NULL OR end_date IS NULL OR duration IS NULL",
    "reversed_rows": "end_date < start_date",
    "duration_mismatch_rows": "abs(duration - CAST(end_date - start_date AS DECIMAL(20, 6))) > 60",
    "late_rows": "loaded_at - start_date > INTERVAL 24 HOURS",
}
ID_DEFECTS = {
    "null_id_rows": f"{START} IS NULL OR {END} IS NULL",
    "unknown_station_rows": f"NOT ({START} <=> start_registered_id AND {END} <=> end_registered_id)",
}


def trip_quality_audit(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Count total rows, rows with each defect, and rows with a duplicate ``rental_id`` per ``load_day``."""
    flagged = trips.selectExpr(
        "to_date(loaded_at) AS load_day",
        *PAIR,
        *(f"{predicate} AS {name}" for name, predicate in ROW_DEFECTS.items()),
    )
    registered_ids = known_ids(stations).selectExpr(
        "station_id AS id", "station_id AS registered_id"
    )
    defect_counts = (
        with_endpoints(flagged, registered_ids)
        .groupBy("load_day")
        .agg(
            count("*").alias("row_count"),
            *(
                expr(f"count_if({predicate})").alias(name)
                for name, predicate in ID_DEFECTS.items()
            ),
            *(count_if(name).alias(name) for name in ROW_DEFECTS),
        )
    )
    new_rental_counts = (
        trips.groupBy("rental_id")
        .agg(F.min(to_date("loaded_at")).alias("load_day"))
        .groupBy("load_day")
        .agg(count("*").alias("new_rentals"))
    )
    return defect_counts.join(new_rental_counts, "load_day", "left").selectExpr(
        *defect_counts.columns, "row_count - coalesce(new_rentals, 0) AS repeat_rows"
    )


def route_overcounts(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return routes whose published count includes duplicate or superseded rows, with the excess kilometres."""
    raw_trips = trips.selectExpr(*PAIR, "false AS is_rental")
    rentals = current_rentals(trips).selectExpr(*PAIR, "true AS is_rental")
    counts = (
        complete_trips(raw_trips.unionByName(rentals))
        .groupBy(*PAIR)
        .agg(
            expr("count_if(NOT is_rental) AS ride_count"),
            expr("count_if(is_rental) AS rental_count"),
        )
        .filter("ride_count > rental_count")
    )
    return with_total_distance(
        counts, station_points(stations), UnknownStationPolicy.ZERO
    ).selectExpr(
        *counts.columns,
        "total_distance_km",
        "(ride_count - rental_count) * distance_km AS excess_km",
    )
