"""Count and distance reports for each policy on null ids and unknown stations.

Each report function scans the trips once, writes its reports to a sink, and returns the typed rows
of its main report with the formatted ``line`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from spokeflow.functions.lines import COUNTS, DISTANCES, SUMMARY
from spokeflow.operators.endpoints import UnknownStationPolicy, with_distance
from spokeflow.operators.routes import (
    count_and_sum_per_pair,
    count_per_pair,
    route_totals,
    with_total_distance,
)
from spokeflow.operators.stations import require_numeric_coordinates, station_points
from spokeflow.operators.trips import PAIR, complete_trips
from spokeflow.plans.lineage import materialize, materialize_and_measure
from spokeflow.sources.locations import Location
from spokeflow.sources.text_files import ReportSink, require_complete

# Downstream consumers depend on these file names.
COUNT_FILE = "easy_test.txt"
DISTANCE_FILE = "hard_test.txt"


class UnresolvedRoutesError(Exception):
    """Raised when unresolved station pairs prevent the strict distance report from being published."""


def ride_counts_all(trips: DataFrame, sink: ReportSink) -> DataFrame:
    """Publish ride counts per station pair, treating a null id as its own grouping key."""
    counts = materialize(count_per_pair(trips))
    sink({COUNT_FILE: COUNTS.render(counts)})
    return counts.withColumn("line", COUNTS.line())


def ride_counts(trips: DataFrame, sink: ReportSink) -> DataFrame:
    """Publish ride counts per station pair, excluding rides with a null station id."""
    return ride_counts_all(complete_trips(trips), sink)


def route_summary(trips: DataFrame, stations: DataFrame, sink: ReportSink) -> DataFrame:
    """Publish both reports. Routes with an unknown station appear in the distance report with 0 km."""
    require_numeric_coordinates(stations)
    return publish_both(route_totals(trips, stations, UnknownStationPolicy.ZERO), sink)


def route_summary_known(
    trips: DataFrame, stations: DataFrame, sink: ReportSink
) -> DataFrame:
    """Publish both reports. Routes with an unknown station appear only in the count report."""
    require_numeric_coordinates(stations)
    return publish_both(route_totals(trips, stations, UnknownStationPolicy.NULL), sink)


def route_summary_per_ride(
    trips: DataFrame, stations: DataFrame, sink: ReportSink
) -> DataFrame:
    """Publish the same reports as ``route_summary`` by summing per-ride distances, to cross-check its totals."""
    require_numeric_coordinates(stations)
    ride_distances = with_distance(
        complete_trips(trips), station_points(stations), UnknownStationPolicy.ZERO
    )
    return publish_both(count_and_sum_per_pair(ride_distances), sink)


def distance_totals(
    trips: DataFrame, stations: DataFrame, sink: ReportSink
) -> DataFrame:
    """Publish kilometres per station pair, dropping unresolved pairs. The join on station id is null-safe."""
    require_numeric_coordinates(stations)
    totals = materialize(_distance_totals(trips, stations, UnknownStationPolicy.DROP))
    sink({DISTANCE_FILE: DISTANCES.render(totals)})
    return totals.withColumn("line", DISTANCES.line())


def distance_totals_strict(
    trips: DataFrame, stations: DataFrame, sink: ReportSink
) -> DataFrame:
    """Publish the same report as ``distance_totals``, but only if every station pair resolves.

    Returns the validation result: every pair, whether it is ``resolved``, and whether the report was ``published``.
    """
    require_numeric_coordinates(stations)
    is_resolved = col("total_distance_km").isNotNull()
    totals, unresolved_count = materialize_and_measure(
        _distance_totals(trips, stations, UnknownStationPolicy.NULL),
        count_if(~is_resolved),
    )
    should_publish = unresolved_count == 0
    if should_publish:
        sink({DISTANCE_FILE: DISTANCES.render(totals)})
    return totals.select(
        *PAIR,
        is_resolved.alias("resolved"),
        "total_distance_km",
        DISTANCES.line().alias("line"),
        lit(should_publish).alias("published"),
    )


def require_published(validation_result: DataFrame, max_examples: int = 10) -> None:
    """Raise if ``distance_totals_strict`` did not publish, listing up to ``max_examples`` unresolved pairs."""
    unresolved = (
        validation_result.filter("NOT resolved")
        .select(*PAIR)
        .orderBy(*PAIR)
        .take(max_examples)
    )
    if unresolved:
        pairs = ", ".join(str(tuple(pair)) for pair in unresolved)
        raise UnresolvedRoutesError(
            f"Report refused: these pairs, and maybe more, cannot be located: {pairs}"
        )


def read_published(output: Location) -> DataFrame:
    """Read the lines of both reports in ``output`` into columns ``report`` ('easy' or 'hard') and ``value``."""
    require_complete(output)
    count_lines, distance_lines = (
        output.spark.read.text((output / filename).path).select(
            lit(report).alias("report"), "value"
        )
        for report, filename in (("easy", COUNT_FILE), ("hard", DISTANCE_FILE))
    )
    return count_lines.unionByName(distance_lines)


def _distance_totals(
    trips: DataFrame, stations: DataFrame, on_unknown: UnknownStationPolicy
) -> DataFrame:
    points = station_points(stations, keep_null_id=True)
    return with_total_distance(count_per_pair(trips), points, on_unknown).select(
        *PAIR, "total_distance_km"
    )


def publish_both(totals: DataFrame, sink: ReportSink) -> DataFrame:
    """Publish both reports from route totals. Routes with a null distance appear only in the count report."""
    routes = materialize(totals)
    routes_with_distance = routes.filter("total_distance_km IS NOT NULL")
    sink(
        {
            COUNT_FILE: COUNTS.render(routes),
            DISTANCE_FILE: SUMMARY.render(routes_with_distance),
        }
    )
    return routes_with_distance.withColumn("line", SUMMARY.line())
