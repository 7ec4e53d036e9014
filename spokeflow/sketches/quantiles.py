"""Approximate ride distance and duration percentiles per start station, using mergeable quantile sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, percentile_approx

from spokeflow.operators.endpoints import UnknownStationPolicy, with_distance
from spokeflow.operators.stations import station_points
from spokeflow.operators.trips import START


def ride_quantiles(
    trips: DataFrame, stations: DataFrame, accuracy: int = 250
) -> DataFrame:
    """Estimate p50 and p95 distance and duration per start station, with a rank error of about 1 / ``accuracy``."""
    # Use a KLL sketch because percentile_approx converts to double, which loses precision on very large durations.
    duration_sketch_sql = f"kll_sketch_agg_bigint(duration, {4 * accuracy})"
    return (
        with_distance(
            trips.filter("duration > 0"),
            station_points(stations),
            UnknownStationPolicy.DROP,
        )
        .groupBy(START)
        .agg(
            count("*").alias("ride_count"),
            percentile_approx("distance_km", [0.5, 0.95], accuracy).alias("km"),
            expr(
                f"kll_sketch_get_quantile_bigint({duration_sketch_sql}, array(0.5D, 0.95D)) AS seconds"
            ),
        )
        .selectExpr(
            START,
            "ride_count",
            "km[0] AS p50_km",
            "km[1] AS p95_km",
            "seconds[0] AS p50_seconds",
            "seconds[1] AS p95_seconds",
        )
    )
