"""Readers that load files, catalog tables, SQL queries and literal rows with a declared schema."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from spokeflow.sources import schemas
from spokeflow.sources.batches import Feed
from spokeflow.sources.locations import Location

# RFC 4180: quotes are escaped by doubling, quoted fields may span lines, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.TRIPS).parquet(f"{data_dir}/trips.parquet")


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.STATIONS).parquet(f"{data_dir}/stations.parquet")


def read_station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.STATION_CHANGES).parquet(
        f"{data_dir}/station_changes.parquet"
    )


def read_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.TRIP_LINES).parquet(
        f"{data_dir}/trip_lines.parquet"
    )


def read_dock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.DOCK_EVENTS).parquet(
        f"{data_dir}/dock_events.parquet"
    )


def read_gps_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.GPS_RIDES).parquet(f"{data_dir}/gps_rides.parquet")


def trip_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(Location(spark, data_dir) / "trips.parquet", schemas.TRIPS, "loaded_at")


def station_change_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(
        Location(spark, data_dir) / "station_changes.parquet",
        schemas.STATION_CHANGES,
        "change_id",
    )


def dock_event_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(
        Location(spark, data_dir) / "dock_events.parquet",
        schemas.DOCK_EVENTS,
        "received_at",
    )


def read_source(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Read ``source`` and conform it to ``schema``, selecting columns by name and dropping any others.

    ``source`` is ``table:NAME``, ``sql:QUERY``, ``rows:JSON_LIST``, ``csv:PATH``, ``json:PATH``,
    ``orc:PATH``, a Parquet path, or ``connector:JSON_OBJECT`` with the ``format`` and options
    of any Spark data source. String coordinates are left uncast for ``validate_coordinates`` to check.
    """
    source_type, _, spec = source.partition(":")
    match source_type:
        case "rows":
            return from_rows(spark, json.loads(spec), schema)
        case "table":
            df = spark.table(spec)
        case "sql":
            df = spark.sql(spec)
        case "connector":
            options = json.loads(spec)
            df = spark.read.format(options.pop("format")).options(**options).load()
        case "csv":
            df = spark.read.options(**CSV_DIALECT, mode="FAILFAST").csv(spec)
        case "json":
            df = spark.read.schema(_as_text(schema)).json(spec, mode="FAILFAST")
        case "orc":
            df = spark.read.orc(spec)
        case _:
            df = spark.read.parquet(source)
    return _conform(df, schema)


def from_rows(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame for ad hoc runs from mappings keyed by column name or sequences in schema order."""
    names = schema.fieldNames()
    ordered_rows = (
        [row[name] for name in names] if isinstance(row, Mapping) else row
        for row in rows
    )
    string_rows = [
        [None if value is None else str(value) for value in row] for row in ordered_rows
    ]
    return _conform(spark.createDataFrame(string_rows, _as_text(schema)), schema)


def _as_text(schema: StructType) -> StructType:
    return StructType([StructField(field.name, StringType()) for field in schema])


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``.

    Strings are not cast to double, because the cast would accept values like ``51.5d`` or ``0x1p3``.
    """
    selected_df = df.select(*schema.names)
    types = (
        (
            StringType()
            if (actual.dataType, expected.dataType) == (StringType(), DoubleType())
            else expected.dataType
        )
        for actual, expected in zip(selected_df.schema, schema)
    )
    return selected_df.select(
        *(col(name).cast(dtype).alias(name) for name, dtype in zip(schema.names, types))
    )
