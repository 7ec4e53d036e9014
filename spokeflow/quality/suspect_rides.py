"""Ride anomaly detection: implausible speeds, duration outliers and overlapping rentals of one bike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from spokeflow.operators.endpoints import UnknownStationPolicy, with_distance
from spokeflow.operators.stations import station_points
from spokeflow.operators.trips import PAIR, complete_trips, one_way_trips
from spokeflow.plans.concurrency import repartition_by_keys
from spokeflow.plans.joins import lookup_join
from spokeflow.plans.lineage import materialize
from spokeflow.plans.percentiles import exact_percentiles, count_frequencies
from spokeflow.plans.running import RunningSum, with_running_columns

_SPAN_COLUMNS = ("bike_id", "rental_id", "start_date", "end_date")
_RANKS_PER_BLOCK = 64


def implausible_speed_rides(
    trips: DataFrame, stations: DataFrame, limit_kmh: float = 40
) -> DataFrame:
    """Return rides whose straight-line speed exceeds ``limit_kmh``, which suggests a wrong id or coordinate."""
    ride_distances = with_distance(
        one_way_trips(trips).filter("duration > 0"),
        station_points(stations),
        UnknownStationPolicy.DROP,
    )
    # explode blocks predicate pushdown. Pushing the speed filter into the join would compute the geodesic twice.
    rides = ride_distances.selectExpr(
        "rental_id", *PAIR, "duration", "explode(array(distance_km)) AS distance_km"
    )
    return rides.withColumn("speed_kmh", expr("3600 * distance_km / duration")).filter(
        col("speed_kmh") > limit_kmh
    )


def route_duration_outliers(
    trips: DataFrame, min_rides: int = 10, mad_threshold: float = 5
) -> DataFrame:
    """Return rides more than ``mad_threshold`` median absolute deviations (MAD) from their route's median duration.

    Routes with fewer than ``min_rides`` rides or a MAD of 0 have no reliable baseline and are skipped.
    """
    rides = (
        complete_trips(trips)
        .filter("duration > 0")
        .select("rental_id", *PAIR, "duration")
    )
    duration_counts = count_frequencies(rides, PAIR, "duration")
    medians = exact_percentiles(
        duration_counts, PAIR, "duration", {"median_duration": 0.5}
    )
    deviation = expr("abs(duration - median_duration)")
    deviation_counts = lookup_join(
        duration_counts, medians.filter(col("value_count") >= min_rides), PAIR, "inner"
    ).select(*PAIR, "median_duration", deviation.alias("deviation"), "frequency")
    route_stats = exact_percentiles(
        deviation_counts,
        [*PAIR, "median_duration"],
        "deviation",
        {"median_deviation": 0.5},
    )
    return lookup_join(
        rides,
        route_stats.filter("median_deviation > 0").drop("value_count"),
        PAIR,
        "inner",
    ).filter(deviation > mad_threshold * col("median_deviation"))


def bike_overlaps(trips: DataFrame) -> DataFrame:
    """Return each pair of overlapping rentals of the same bike, with the overlap in seconds.

    When a bike's rides are ranked by start time, those that start during a given ride have consecutive
    ranks. Blocks of ranks are part of the join key, so the cost scales with the number of overlaps
    rather than quadratically with the number of rides per bike.
    """
    spans = materialize(_find_overlapping_spans(trips))
    blocks_sql = f"explode(sequence((rank + 1) div {_RANKS_PER_BLOCK}, last_rank div {_RANKS_PER_BLOCK})) AS block"
    earlier_rides = spans.filter("last_rank > rank").selectExpr(
        "bike_id", "struct(*) AS a", blocks_sql
    )
    later_rides = spans.filter("begins_in_another").selectExpr(
        "bike_id", "struct(*) AS b", f"rank div {_RANKS_PER_BLOCK} AS block"
    )
    return (
        repartition_by_keys(earlier_rides, "bike_id", "block")
        .join(later_rides, ["bike_id", "block"])
        .filter(
            "b.rank > a.rank AND b.rank <= a.last_rank AND a.rental_id != b.rental_id"
        )
        .selectExpr(
            "bike_id",
            "least(a.rental_id, b.rental_id) AS rental_id_a",
            "greatest(a.rental_id, b.rental_id) AS rental_id_b",
            "(least(a.end_date, b.end_date) - b.start_date) div INTERVAL 1 SECOND AS seconds",
        )
        .groupBy("bike_id", "rental_id_a", "rental_id_b")
        .agg(F.max("seconds").alias("overlap_seconds"))
    )


def _find_overlapping_spans(trips: DataFrame) -> DataFrame:
    """Find rides that overlap another ride on the same bike, using a sweep line.

    ``rank`` orders a bike's rides by start time; ``last_rank`` is the rank of the last to start before this one ends.
    """
    events = (
        trips.filter("bike_id IS NOT NULL AND end_date > start_date")
        # Deduplicate versions of a rental with the same start. The longest covers all overlaps of the others.
        .groupBy("bike_id", "rental_id", "start_date")
        .agg(F.max("end_date").alias("end_date"))
        .selectExpr(
            "*",
            "inline(array(struct(start_date AS at, 1 AS step), struct(end_date AS at, -1 AS step)))",
        )
    )
    running_counts = with_running_columns(
        events,
        ["bike_id"],
        ["at", "step", "rental_id", "start_date"],
        started=RunningSum("int(step > 0)"),
        under_way=RunningSum("step"),
    )
    return (
        running_counts.groupBy(*_SPAN_COLUMNS)
        .agg(
            F.min("started").alias("rank"),
            F.max("started").alias("last_rank"),
            expr("any(step > 0 AND under_way > 1)").alias("begins_in_another"),
        )
        .filter("last_rank > rank OR begins_in_another")
    )
