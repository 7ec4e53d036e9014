"""The persisted station registry, updated incrementally from its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokeflow.operators.changes import classify_changes
from spokeflow.operators.stations import POINT, station_points
from spokeflow.plans.ranking import max_row_per_group
from spokeflow.sources.batches import Batch
from spokeflow.sources.locations import Location
from spokeflow.sources.tables import KeyedTable, StoredTable

_REGISTRY_SCHEMA = """
    id bigint, latitude double, longitude double, station_name string, last_change_id bigint,
    changed_at timestamp_ntz
"""
_QUARANTINE_SCHEMA = """
    change_id bigint, station_id bigint, change_kind string, changed_at timestamp_ntz, latitude string,
    longitude string, station_name string, rejection string
"""


def registry_table(location: Location, stations: DataFrame) -> KeyedTable:
    """Open the stored registry, creating it from ``stations`` if it does not exist yet.

    A deleted station is kept as a tombstone with null coordinates, so that a backdated put cannot restore it.
    """
    table = KeyedTable(location, _REGISTRY_SCHEMA, ["id"], _latest_station_records)
    if not table.exists():
        null_change_cols = (
            "bigint(NULL) AS last_change_id",
            "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        )
        table.overwrite(
            station_points(stations, "station_name").selectExpr("*", *null_change_cols)
        )
    return table


def current_stations(table: KeyedTable) -> DataFrame:
    """Return the non-deleted stations, each with the ID of its latest effective change, if any."""
    return table.read().filter("latitude IS NOT NULL").drop("changed_at")


def apply_changes(table: KeyedTable, batch: Batch) -> None:
    """Merge the batch's valid changes, keeping each station's latest by effective time regardless of arrival order."""
    valid_changes = classify_changes(batch.rows).filter("rejection IS NULL")
    updates = valid_changes.selectExpr(
        "station_id AS id",
        "point.*",
        "station_name",
        "change_id AS last_change_id",
        "changed_at",
    )
    table.merge(updates, batch.id)


def quarantine_table(location: Location) -> StoredTable:
    """Open the table of rejected changes, which holds their raw values and ``rejection`` reason."""
    return StoredTable(location, _QUARANTINE_SCHEMA)


def quarantine_changes(table: StoredTable, batch: Batch) -> None:
    """Append the batch's invalid changes to the quarantine table."""
    table.append(classify_changes(batch.rows).filter("rejection IS NOT NULL"), batch.id)


def _latest_station_records(rows: DataFrame) -> DataFrame:
    return max_row_per_group(
        rows, ["id"], ["changed_at", "last_change_id", *POINT, "station_name"]
    )
