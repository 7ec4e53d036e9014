"""Reconciliation of the three text reports, explaining missing station pairs and 0.00 distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spokeflow.functions.lines import COUNTS, DISTANCES, SUMMARY, ReportLayout
from spokeflow.operators.endpoints import UnknownStationPolicy
from spokeflow.operators.routes import count_per_pair, with_total_distance
from spokeflow.operators.stations import station_points
from spokeflow.operators.trips import PAIR, complete_trips
from spokeflow.plans.lineage import materialize
from spokeflow.sources.locations import Location
from spokeflow.sources.text_files import publish_files

COUNTS_FILE = "counts.txt"
DISTANCES_FILE = "distances.txt"
SUMMARY_FILE = "summary.txt"


def publish_all_layouts(
    trips: DataFrame, stations: DataFrame, output: Location
) -> None:
    """Publish counts (all pairs), distances (resolved pairs) and a summary (non-null ids) from one scan of trips."""
    totals = with_total_distance(
        count_per_pair(trips), station_points(stations), UnknownStationPolicy.NULL
    )
    routes = materialize(totals.select(*PAIR, "ride_count", "total_distance_km"))
    reports = {
        COUNTS_FILE: COUNTS.render(routes),
        DISTANCES_FILE: DISTANCES.render(
            routes.filter("total_distance_km IS NOT NULL")
        ),
        SUMMARY_FILE: SUMMARY.render(
            complete_trips(routes).fillna({"total_distance_km": 0.0})
        ),
    }
    publish_files(reports, output)


def reconcile(report_dir: Location) -> DataFrame:
    """Return each pair in the counts report with its distances from the other two reports and a ``verdict``."""

    def read_report(filename: str, layout: ReportLayout) -> DataFrame:
        return layout.parse(report_dir.spark.read.text((report_dir / filename).path))

    distances = read_report(DISTANCES_FILE, DISTANCES).selectExpr(
        *PAIR, "total_distance_km AS distances_km"
    )
    summary = read_report(SUMMARY_FILE, SUMMARY).selectExpr(
        *PAIR, "total_distance_km AS summary_km"
    )
    verdict_sql = """CASE
        WHEN summary_km IS NULL THEN 'null_id'
        WHEN distances_km IS NULL THEN 'unknown_station'
        WHEN start_station_id = end_station_id THEN 'round_trip'
        ELSE 'measured'
    END"""
    return (
        read_report(COUNTS_FILE, COUNTS)
        .unionByName(distances, allowMissingColumns=True)
        .unionByName(summary, allowMissingColumns=True)
        .groupBy(*PAIR)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("ride_count", "distances_km", "summary_km")
            )
        )
        .filter("ride_count IS NOT NULL")
        .withColumn("verdict", expr(verdict_sql))
    )
