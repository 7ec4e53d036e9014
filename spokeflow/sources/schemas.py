"""Schemas of the operator's raw tables. All timestamps use the same time zone, without daylight saving time."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

# One row per delivery of a rental record. A rental may be redelivered as a duplicate or a correction.
TRIPS = (
    StructType()
    .add("rental_id", LongType())
    .add("start_station_id", LongType())
    .add("end_station_id", LongType())
    .add("start_date", TimestampNTZType())
    .add("end_date", TimestampNTZType())
    .add("duration", LongType())
    .add("bike_id", LongType())
    .add("bike_model", StringType())
    .add("start_station_name", StringType())
    .add("end_station_name", StringType())
    .add("loaded_at", TimestampNTZType())
)

# The station registry. IDs may be null or duplicated.
STATIONS = (
    StructType()
    .add("id", LongType())
    .add("latitude", DoubleType())
    .add("longitude", DoubleType())
    .add("station_name", StringType())
    .add("town", StringType())
    .add("district", StringType())
    .add("docks_count", LongType())
    .add("install_date", DateType())
    .add("remarks", StringType())
)

# The registry's change log of upserts and deletes, with coordinates as raw, manually entered strings.
STATION_CHANGES = (
    StructType()
    .add("change_id", LongType())
    .add("station_id", LongType())
    .add("change_kind", StringType())
    .add("changed_at", TimestampNTZType())
    .add("latitude", StringType())
    .add("longitude", StringType())
    .add("station_name", StringType())
)

# The unparsed lines of the daily CSV extracts.
TRIP_LINES = (
    StructType()
    .add("line_id", LongType())
    .add("file_name", StringType())
    .add("raw_line", StringType())
)

# Real-time undock, dock and fault events from the docks. An event may be delivered more than once.
DOCK_EVENTS = (
    StructType()
    .add("event_id", LongType())
    .add("rental_id", LongType())
    .add("bike_id", LongType())
    .add("station_id", LongType())
    .add("kind", StringType())
    .add("event_time", TimestampNTZType())
    .add("received_at", TimestampNTZType())
)

# Dockless bike rides, with start and end GPS positions and intermediate waypoints.
GPS_RIDES = (
    StructType()
    .add("ride_id", LongType())
    .add("started_at", TimestampNTZType())
    .add("start_latitude", DoubleType())
    .add("start_longitude", DoubleType())
    .add("end_latitude", DoubleType())
    .add("end_longitude", DoubleType())
    .add(
        "waypoints",
        ArrayType(
            StructType().add("latitude", DoubleType()).add("longitude", DoubleType())
        ),
    )
)

# The trip columns required by the ride ledger.
TRIP_VERSIONS = StructType([*TRIPS[:5], TRIPS["loaded_at"]])
# The trip and station columns required by the route reports.
TRIP_PAIRS = StructType([TRIPS["start_station_id"], TRIPS["end_station_id"]])
STATION_POINTS = StructType(
    [STATIONS["id"], STATIONS["latitude"], STATIONS["longitude"]]
)
