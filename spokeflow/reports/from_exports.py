"""Route summary built from file exports, for sites without access to the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokeflow.operators.routes import route_totals
from spokeflow.operators.stations import require_numeric_coordinates
from spokeflow.sources.exports import read_exported_stations, read_exported_trips
from spokeflow.sources.locations import Location


def summarize_exports(trips_csv: Location, stations_json: Location) -> DataFrame:
    """Return rides and kilometres per route. A malformed record or an invalid coordinate fails the job."""
    stations = read_exported_stations(stations_json)
    require_numeric_coordinates(stations)
    return route_totals(read_exported_trips(trips_csv), stations)
