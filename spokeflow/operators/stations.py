"""Deduplicate the station registry, whose ids may be null or repeated, to one point per station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, format_string, isnan

from spokeflow.functions.coordinates import parse_decimal
from spokeflow.functions.geodesic import geodesic_km
from spokeflow.plans.joins import lookup_join
from spokeflow.plans.ranking import max_row_per_group

POINT = ("latitude", "longitude")


def validate_coordinates(stations: DataFrame) -> DataFrame:
    """Cast the registry's coordinates to double. A null or non-numeric value fails the job when it is read."""
    dtypes = dict(stations.dtypes)
    coordinates = {
        name: (
            parse_decimal(name)
            if dtypes[name] == "string"
            else col(name).cast("double")
        )
        for name in POINT
    }
    is_valid = _is_number(coordinates["latitude"]) & _is_number(
        coordinates["longitude"]
    )
    error_message = format_string(
        "Station %s has no numeric coordinates: (%s, %s)", "id", *POINT
    )
    return stations.filter(assert_true(is_valid, error_message).isNull()).withColumns(
        coordinates
    )


def require_numeric_coordinates(stations: DataFrame) -> None:
    """Eagerly validate every registry row, including rows a query would skip as irrelevant to its result."""
    validate_coordinates(stations).select("id").write.format("noop").mode(
        "append"
    ).save()


def station_points(
    stations: DataFrame, *attributes: str, keep_null_id: bool = False
) -> DataFrame:
    """Deduplicate by ``id``, keeping the maximum (latitude, longitude, attributes...) for deterministic results.

    With ``keep_null_id``, rows with a null id form one additional station, which matches rides with a null id.
    """
    registry = validate_coordinates(stations)
    if not keep_null_id:
        registry = registry.filter("id IS NOT NULL")
    return max_row_per_group(registry, ["id"], [*POINT, *attributes])


def known_ids(stations: DataFrame) -> DataFrame:
    """Return the registry's distinct non-null ids as ``station_id``."""
    return stations.filter("id IS NOT NULL").selectExpr("id AS station_id").distinct()


def dock_counts(stations: DataFrame) -> DataFrame:
    """Return the maximum ``docks_count`` per ``station_id``, or null if none is recorded."""
    grouped = stations.filter("id IS NOT NULL").groupBy(col("id").alias("station_id"))
    return grouped.agg(F.max("docks_count").alias("docks_count"))


def station_lookup(stations: DataFrame) -> DataFrame:
    """Return each id's canonical point, row count, distinct point count and maximum distance from that point."""
    point_counts = (
        validate_coordinates(stations)
        .groupBy("id", *POINT)
        .agg(count("*").alias("row_count"))
    )
    canonical_points = station_points(stations, keep_null_id=True)
    listed_points = point_counts.withColumnsRenamed(
        {name: f"listed_{name}" for name in POINT}
    )
    return (
        lookup_join(listed_points, canonical_points, ["id"], "inner")
        .withColumn(
            "offset_km", geodesic_km(*POINT, "listed_latitude", "listed_longitude")
        )
        .groupBy("id", *POINT)
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("point_count"),
            F.max("offset_km").alias("spread_km"),
        )
    )


def _is_number(value: Column) -> Column:
    return value.isNotNull() & ~isnan(value)
