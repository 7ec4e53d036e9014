"""Helpers for building small input tables from dictionaries. Omitted columns default to null."""

from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from spokeflow.sources import schemas

SCHEMAS = {
    "trips": schemas.TRIPS,
    "stations": schemas.STATIONS,
    "station_changes": schemas.STATION_CHANGES,
    "trip_lines": schemas.TRIP_LINES,
    "dock_events": schemas.DOCK_EVENTS,
    "gps_rides": schemas.GPS_RIDES,
}

MONDAY = datetime(2024, 3, 4)


def at(**offset):
    """Return the timestamp at the given offset from ``MONDAY``."""
    return MONDAY + timedelta(**offset)


def make_trip(start, end, **columns):
    return {
        "rental_id": 1,
        "start_station_id": start,
        "end_station_id": end,
        "loaded_at": MONDAY,
        **columns,
    }


def make_rental(rental_id, start, end, start_minute, end_minute, **columns):
    """Build a trip row for bike 1, with times given in minutes after ``MONDAY``."""
    timestamps = {
        "start_date": at(minutes=start_minute),
        "end_date": at(minutes=end_minute),
    }
    return make_trip(
        start, end, rental_id=rental_id, bike_id=1, **timestamps, **columns
    )


def station(station_id, latitude, longitude, **columns):
    return {"id": station_id, "latitude": latitude, "longitude": longitude, **columns}


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir, **rows_by_table):
    """Write all tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def create_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))
