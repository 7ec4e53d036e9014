"""Route report jobs that read a folder of Parquet tables and publish to ``output_dir``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokeflow.reports import reconciliation, route_reports
from spokeflow.reports.from_exports import summarize_exports
from spokeflow.sources import exports
from spokeflow.sources.locations import output_folder
from spokeflow.sources.readers import read_stations, read_trips
from spokeflow.sources.tables import store
from spokeflow.sources.text_files import folder_sink, publish_folders


def route_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish rides and kilometres per route, keeping routes with an unknown station at 0 km."""
    sink = folder_sink(output_folder(spark, output_dir))
    return route_reports.route_summary(
        read_trips(spark, data_dir), read_stations(spark, data_dir), sink
    )


def route_summary_known(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish rides and kilometres for routes between two registered stations."""
    sink = folder_sink(output_folder(spark, output_dir))
    return route_reports.route_summary_known(
        read_trips(spark, data_dir), read_stations(spark, data_dir), sink
    )


def route_summary_per_ride(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish rides and kilometres per route by summing per-ride distances."""
    sink = folder_sink(output_folder(spark, output_dir))
    return route_reports.route_summary_per_ride(
        read_trips(spark, data_dir), read_stations(spark, data_dir), sink
    )


def ride_counts_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ride counts per station pair, including rides with a null station id."""
    sink = folder_sink(output_folder(spark, output_dir))
    return route_reports.ride_counts_all(read_trips(spark, data_dir), sink)


def ride_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ride counts per station pair, excluding rides with a null station id."""
    sink = folder_sink(output_folder(spark, output_dir))
    return route_reports.ride_counts(read_trips(spark, data_dir), sink)


def distance_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish kilometres per station pair, dropping rides whose stations cannot be resolved."""
    sink = folder_sink(output_folder(spark, output_dir))
    return route_reports.distance_totals(
        read_trips(spark, data_dir), read_stations(spark, data_dir), sink
    )


def distance_totals_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish kilometres per station pair only if every pair resolves, and return the validation result."""
    sink = folder_sink(output_folder(spark, output_dir))
    return route_reports.distance_totals_strict(
        read_trips(spark, data_dir), read_stations(spark, data_dir), sink
    )


def both_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the count and distance reports, and return the lines of both files."""
    output = output_folder(spark, output_dir)
    route_summary(spark, data_dir, output.path)
    return route_reports.read_published(output)


def route_summary_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export trips as CSV and stations as JSON, summarise the routes from those files, and store the result."""
    output = output_folder(spark, output_dir)
    export_dir = output / "export"
    writers = {
        "trips": partial(exports.export_trips, read_trips(spark, data_dir)),
        "stations": partial(exports.export_stations, read_stations(spark, data_dir)),
    }
    publish_folders(writers, export_dir)
    return store(
        summarize_exports(export_dir / "trips", export_dir / "stations"),
        output / "route_summary",
    )


def report_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and reconcile all three report layouts, explaining missing pairs and 0.00 distances."""
    output = output_folder(spark, output_dir)
    reconciliation.publish_all_layouts(
        read_trips(spark, data_dir), read_stations(spark, data_dir), output
    )
    return reconciliation.reconcile(output)
