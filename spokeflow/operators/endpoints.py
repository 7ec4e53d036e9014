"""Enrich rides or routes with start and end coordinates and the distance between them."""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, coalesce, expr, format_string, lit

from spokeflow.functions.geodesic import geodesic_km
from spokeflow.operators.trips import END, PAIR, START
from spokeflow.plans.joins import lookup_join

ENDPOINTS = ("start_latitude", "start_longitude", "end_latitude", "end_longitude")


class UnknownStationPolicy(StrEnum):
    """How to handle a row whose start or end station is missing from the lookup."""

    DROP = "drop"
    ZERO = "zero"
    NULL = "null"
    ERROR = "error"


def with_endpoints(df: DataFrame, points: DataFrame, how: str = "left") -> DataFrame:
    """Join ``points`` (one row per ``id``) on both endpoints, adding ``start_<name>`` and ``end_<name>`` columns."""
    for prefix, join_key in (("start", START), ("end", END)):
        renamed = points.toDF(
            *(
                join_key if name == "id" else f"{prefix}_{name}"
                for name in points.columns
            )
        )
        df = lookup_join(df, renamed, [join_key], how)
    return df


def with_distance(
    df: DataFrame,
    points: DataFrame,
    on_unknown: UnknownStationPolicy | str = UnknownStationPolicy.NULL,
) -> DataFrame:
    """Apply ``with_endpoints`` and add ``distance_km``, the geodesic distance between the two points."""
    on_unknown = UnknownStationPolicy(on_unknown)
    joined = with_endpoints(
        df, points, "inner" if on_unknown is UnknownStationPolicy.DROP else "left"
    )
    distance = geodesic_km(*ENDPOINTS)
    if on_unknown is UnknownStationPolicy.ZERO:
        distance = coalesce(distance, lit(0.0))
    if on_unknown is UnknownStationPolicy.ERROR:
        is_resolved = expr("start_latitude IS NOT NULL AND end_latitude IS NOT NULL")
        error_message = format_string(
            "Cannot locate both stations of the pair (%s, %s)", *PAIR
        )
        joined = joined.filter(assert_true(is_resolved, error_message).isNull())
    return joined.withColumn("distance_km", distance)
