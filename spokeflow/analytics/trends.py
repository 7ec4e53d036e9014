"""Daily and weekly ridership trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, explode, expr, lead, sequence

from spokeflow.functions.times import week_start
from spokeflow.operators.endpoints import UnknownStationPolicy
from spokeflow.operators.routes import count_per_pair, with_total_distance
from spokeflow.operators.stations import station_points
from spokeflow.operators.trips import END, PAIR, START, complete_trips, dated_trips


def weekly_route_trend(trips: DataFrame) -> DataFrame:
    """Compare each route's ride count week over week, including weeks in which it drops to zero."""
    rides = dated_trips(complete_trips(trips)).withColumn(
        "week", week_start("ride_day")
    )
    max_week = rides.agg(F.max("week")).scalar()
    # Emit each weekly count twice: once for its own week, and once as the next week's previous count.
    exploded_counts = count_per_pair(rides, "week").selectExpr(
        "*", "explode(array(week, date_add(week, 7))) AS week_start"
    )
    return (
        exploded_counts.filter(col("week_start") <= max_week)
        .groupBy("week_start", *PAIR)
        .agg(
            expr("sum(if(week = week_start, ride_count, 0)) AS ride_count"),
            expr("sum(if(week < week_start, ride_count, 0)) AS previous_count"),
        )
        .withColumn(
            "growth", expr("try_divide(ride_count - previous_count, previous_count)")
        )
    )


def daily_network_totals(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate daily rides, routes and kilometres, zero-fill date gaps, and add rolling and cumulative totals."""
    counts = count_per_pair(dated_trips(trips), "ride_day")
    daily_totals = (
        with_total_distance(counts, station_points(stations), UnknownStationPolicy.ZERO)
        .groupBy("ride_day")
        .agg(
            F.sum("ride_count").alias("ride_count"),
            expr(f"count({START}, {END}) AS route_count"),
            F.sum("total_distance_km").alias("distance_km"),
        )
    )
    # An unpartitioned window is safe here: there is one row per day, regardless of ride volume.
    date_window = Window.orderBy("ride_day")
    date_range = sequence(
        "ride_day",
        coalesce(date_sub(lead("ride_day").over(date_window), 1), "ride_day"),
    )
    zero_fill_exprs = (
        f"if(day = ride_day, {name}, 0) AS {name}"
        for name in daily_totals.drop("ride_day").columns
    )
    filled_totals = (
        daily_totals.withColumn("until_next", date_range)
        .withColumn("day", explode("until_next"))
        .selectExpr("day AS ride_day", *zero_fill_exprs)
    )
    return filled_totals.withColumns(
        {
            "rides_7d": F.sum("ride_count").over(date_window.rowsBetween(-6, 0)),
            "cumulative_km": F.sum("distance_km").over(date_window),
        }
    )
