"""Lossless export and import of the raw tables: trips as CSV, stations as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import StringType, StructField, StructType

from spokeflow.sources import schemas
from spokeflow.sources.locations import Location, unique_name
from spokeflow.sources.readers import CSV_DIALECT

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Multiline CSV files are not splittable, so keep each one small enough for a single task.
_ROWS_PER_CSV_FILE = 1_000_000
# Serialize coordinates as strings so that downstream JSON readers cannot round them.
_COORDINATES = ("latitude", "longitude")
_STATIONS_JSON_SCHEMA = StructType(
    [
        StructField(field.name, StringType()) if field.name in _COORDINATES else field
        for field in schemas.STATIONS
    ]
)


def export_trips(trips: DataFrame, folder: Location) -> None:
    """Write all columns as CSV files with headers. ``folder`` must not already exist."""
    writer = trips.select(*schemas.TRIPS.names).write.option(
        "maxRecordsPerFile", _ROWS_PER_CSV_FILE
    )
    writer.options(**CSV_DIALECT, timestampNTZFormat=_TIMESTAMP_FORMAT).csv(folder.path)


def export_stations(stations: DataFrame, folder: Location) -> None:
    """Write all columns as JSON Lines. ``folder`` must not already exist."""
    stations.withColumns(
        {name: col(name).cast("string") for name in _COORDINATES}
    ).write.json(folder.path)


def read_exported_trips(folder: Location) -> DataFrame:
    """Read a trips export. A header mismatch or a malformed record fails the job."""
    reader = folder.spark.read.schema(schemas.TRIPS).options(
        **CSV_DIALECT, mode="FAILFAST", enforceSchema=False
    )
    # Unquoted empty fields are always read as null. A custom nullValue preserves quoted ones as empty strings.
    return _force_full_parse(
        reader.csv(folder.path, lineSep="\n", nullValue=unique_name("null"))
    )


def read_exported_stations(folder: Location) -> DataFrame:
    """Read a stations export, leaving the coordinates as strings. A malformed record fails the job."""
    return _force_full_parse(
        folder.spark.read.schema(_STATIONS_JSON_SCHEMA).json(
            folder.path, mode="FAILFAST"
        )
    )


def _force_full_parse(df: DataFrame) -> DataFrame:
    """Observe a count of every column, because Spark only validates the rows and fields that a query uses."""
    return df.observe(
        unique_name("parsed"), *(count(name).alias(name) for name in df.columns)
    )
