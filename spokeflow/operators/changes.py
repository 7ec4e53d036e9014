"""Parse and validate the station registry's change log, whose coordinates are entered manually."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, expr, format_string, struct

from spokeflow.functions.coordinates import parse_decimal
from spokeflow.operators.stations import station_points


def classify_changes(changes: DataFrame) -> DataFrame:
    """Add three validation columns to the change log.

    ``status`` classifies the raw coordinates as 'missing', 'not_numeric', 'out_of_range' or 'ok'.
    ``point`` holds the parsed coordinates for a put with status 'ok', and is null otherwise.
    ``rejection`` is the reason the change cannot be applied, or null for a valid change.
    """
    status = """CASE
        WHEN coalesce(trim(latitude), '') = '' OR coalesce(trim(longitude), '') = '' THEN 'missing'
        WHEN typed.latitude IS NULL OR typed.longitude IS NULL THEN 'not_numeric'
        WHEN abs(typed.latitude) > 90 OR abs(typed.longitude) > 180 THEN 'out_of_range'
        ELSE 'ok'
    END"""
    rejection = """CASE
        WHEN station_id IS NULL THEN 'no_station_id'
        WHEN change_kind = 'delete' THEN NULL
        WHEN change_kind = 'put' THEN nullif(status, 'ok')
        ELSE 'unknown_kind'
    END"""
    parsed = struct(
        parse_decimal("latitude").alias("latitude"),
        parse_decimal("longitude").alias("longitude"),
    )
    return (
        changes.withColumn("typed", parsed)
        .withColumn("status", expr(status))
        .withColumn(
            "point", expr("if(change_kind = 'put' AND status = 'ok', typed, NULL)")
        )
        .withColumn("rejection", expr(rejection))
        .drop("typed")
    )


def parse_coordinates(changes: DataFrame, strict: bool = False) -> DataFrame:
    """Return each put's parsed coordinates and ``status``. If ``strict``, any status other than 'ok' fails the job."""
    puts = classify_changes(changes.filter("change_kind = 'put'"))
    if strict:
        error_message = format_string(
            "The coordinates of change %s are %s", "change_id", "status"
        )
        puts = puts.filter(assert_true(col("status") == "ok", error_message).isNull())
    return puts.select(
        "change_id", "station_id", "status", "point.latitude", "point.longitude"
    )


def build_position_log(stations: DataFrame, changes: DataFrame) -> DataFrame:
    """Union each station's registry entry and valid changes into a log of ``point`` updates.

    The registry entry has a null ``changed_at`` and ``change_id``, so it sorts first. A delete has a
    null point.
    """
    initial_positions = station_points(stations).selectExpr(
        "id AS station_id", "struct(latitude, longitude) AS point"
    )
    valid_changes = classify_changes(changes).filter("rejection IS NULL")
    return valid_changes.select(
        "station_id", "changed_at", "change_id", "point"
    ).unionByName(initial_positions, allowMissingColumns=True)
