"""A table of each rental's current version, merged from successive loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokeflow.operators.trips import VERSION_ORDER
from spokeflow.plans.ranking import max_row_per_group
from spokeflow.sources.batches import Batch
from spokeflow.sources.locations import Location
from spokeflow.sources.tables import KeyedTable

_SCHEMA = """
    rental_id bigint, start_station_id bigint, end_station_id bigint, start_date timestamp_ntz,
    end_date timestamp_ntz, duration bigint, bike_id bigint, loaded_at timestamp_ntz, first_loaded_at timestamp_ntz
"""


def rentals_table(location: Location) -> KeyedTable:
    """Open the rentals table, which has one row per rental.

    Versions are ordered by their column values, so a stale version never overwrites a newer one.
    """
    return KeyedTable(location, _SCHEMA, ["rental_id"], _latest_versions)


def upsert_trips(table: KeyedTable, batch: Batch) -> None:
    """Insert the batch's new rentals and update those already stored."""
    table.merge(batch.rows.withColumn("first_loaded_at", col("loaded_at")), batch.id)


def _latest_versions(versions: DataFrame) -> DataFrame:
    first_loaded_at = F.min("first_loaded_at").alias("first_loaded_at")
    return max_row_per_group(
        versions, ["rental_id"], [*VERSION_ORDER, "duration"], first_loaded_at
    )
