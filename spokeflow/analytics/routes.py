"""Route metrics: rankings, directional imbalance, distances and travel times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, greatest, least, lit

from spokeflow.operators.endpoints import UnknownStationPolicy, with_distance
from spokeflow.operators.routes import count_per_pair, route_totals, with_total_distance
from spokeflow.operators.stations import station_points
from spokeflow.operators.trips import END, PAIR, START, complete_trips, one_way_trips
from spokeflow.plans.percentiles import exact_percentiles, count_frequencies
from spokeflow.plans.ranking import top_per_group
from spokeflow.plans.running import GroupSum, RunningSum, with_running_columns


def top_routes(trips: DataFrame, stations: DataFrame, top_n: int = 100) -> DataFrame:
    """Compute two top-N rankings in one pass: 'rides' by ride count, and 'km' by kilometres rounded to two decimals."""
    scored_routes = route_totals(trips, stations).selectExpr(
        "*",
        "explode(map('rides', double(ride_count), 'km', round(total_distance_km, 2))) AS (ranking, merit)",
    )
    ranked = top_per_group(scored_routes, ["ranking"], [desc("merit"), *PAIR], top_n)
    return ranked.select("ranking", "place", *PAIR, "ride_count", "total_distance_km")


def top_destinations(trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each station's top destinations and their ``share`` of its departures, excluding round trips."""
    counts = count_per_pair(one_way_trips(trips))
    departures = counts.groupBy(START).agg(F.sum("ride_count").alias("departures"))
    ranked = top_per_group(counts, [START], [desc("ride_count"), END], top_n)
    return ranked.join(departures, START).selectExpr(
        START, "place", END, "ride_count", "ride_count / departures AS share"
    )


def route_concentration(trips: DataFrame) -> DataFrame:
    """Rank routes by ride count (``place``), with the cumulative ride count and share at each rank."""
    counts = count_per_pair(complete_trips(trips)).withColumn(
        "busiest_first", -col("ride_count")
    )
    ranked = with_running_columns(
        counts,
        keys=[],
        order=["busiest_first", *PAIR],
        place=RunningSum("1"),
        cumulative_rides=RunningSum("ride_count"),
        all_rides=GroupSum("ride_count"),
    )
    return ranked.selectExpr(
        *PAIR,
        "ride_count",
        "place",
        "cumulative_rides",
        "cumulative_rides / all_rides AS cumulative_share",
    )


def route_asymmetry(trips: DataFrame) -> DataFrame:
    """Count rides in each direction per station pair; ``imbalance`` ranges from 1 (all a to b) to -1 (all b to a)."""
    return (
        one_way_trips(trips)
        .groupBy(least(*PAIR).alias("station_a"), greatest(*PAIR).alias("station_b"))
        .agg(
            expr(f"count_if({START} < {END}) AS rides_ab"),
            expr(f"count_if({START} > {END}) AS rides_ba"),
        )
        .withColumn("imbalance", expr("(rides_ab - rides_ba) / (rides_ab + rides_ba)"))
    )


def route_travel_times(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each route's exact median and 90th-percentile duration, and its straight-line speed at the median."""
    duration_counts = count_frequencies(
        complete_trips(trips).filter("duration > 0"), PAIR, "duration"
    )
    percentiles = exact_percentiles(
        duration_counts, PAIR, "duration", {"median_seconds": 0.5, "p90_seconds": 0.9}
    )
    return with_distance(percentiles, station_points(stations)).selectExpr(
        *PAIR,
        "value_count AS ride_count",
        "median_seconds",
        "p90_seconds",
        "3600 * distance_km / median_seconds AS speed_kmh",
    )


def distance_histogram(
    trips: DataFrame, stations: DataFrame, bin_width_km: float = 0.5, max_bin: int = 40
) -> DataFrame:
    """Count one-way rides per bike model and distance bin; the last bin also includes all longer rides."""
    counts = count_per_pair(one_way_trips(trips), "bike_model")
    bin_index = least(floor(col("distance_km") / bin_width_km), lit(max_bin)).cast(
        "int"
    )
    histogram = (
        with_total_distance(counts, station_points(stations), UnknownStationPolicy.DROP)
        .groupBy("bike_model", bin_index.alias("band"))
        .agg(
            F.sum("ride_count").alias("ride_count"),
            F.sum("total_distance_km").alias("total_distance_km"),
        )
    )
    model_window = Window.partitionBy("bike_model")
    cumulative_share = F.sum("ride_count").over(model_window.orderBy("band")) / F.sum(
        "ride_count"
    ).over(model_window)
    return histogram.withColumn("cumulative_share", cumulative_share)
