"""CLI to publish a route report or the ride ledger from any supported source, or run a job on a directory of tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from spokeflow.catalog import AREAS, get_all_jobs, get_area_jobs
from spokeflow.maintenance.ledger import publish_ledger
from spokeflow.reports import route_reports
from spokeflow.session import build_session
from spokeflow.sources import schemas
from spokeflow.sources.batches import InputRewrittenError
from spokeflow.sources.locations import Location
from spokeflow.sources.readers import read_source
from spokeflow.sources.text_files import (
    ReportSink,
    console_sink,
    folder_sink,
    parts_sink,
)
from spokeflow.streaming.replay import LateInputError

REPORTS = {
    "route_summary": route_reports.route_summary,
    "route_summary_known": route_reports.route_summary_known,
    "route_summary_per_ride": route_reports.route_summary_per_ride,
    "ride_counts": route_reports.ride_counts,
    "ride_counts_all": route_reports.ride_counts_all,
    "distance_totals": route_reports.distance_totals,
    "distance_totals_strict": route_reports.distance_totals_strict,
}

LEDGER_INPUTS = {
    "trips": schemas.TRIP_VERSIONS,
    "dock_events": schemas.DOCK_EVENTS,
    "trip_lines": schemas.TRIP_LINES,
    "stations": schemas.STATION_POINTS,
}

_SOURCE_HELP = (
    "a Parquet path, or table:NAME, sql:QUERY, csv:PATH, json:PATH, orc:PATH, rows:JSON_LIST "
    "or connector:JSON_OBJECT with a format and its options"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return 0
    if (
        args.command == "report"
        and _has_parameter(REPORTS[args.name], "stations")
        and not args.stations
    ):
        parser.error(f"{args.name} needs --stations")
    if args.command == "run":
        for option, parameter in (("output", "output_dir"), ("strict", "strict")):
            if getattr(args, option) and not _has_parameter(
                get_all_jobs()[args.name], parameter
            ):
                parser.error(f"{args.name} does not take --{option}")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spokeflow").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        {"report": _run_report, "ledger": _run_ledger, "run": _run}[args.command](
            spark, args
        )
    except (
        route_reports.UnresolvedRoutesError,
        InputRewrittenError,
        LateInputError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    report = REPORTS[args.name]
    tables = [read_source(spark, args.trips, schemas.TRIP_PAIRS)]
    if _has_parameter(report, "stations"):
        tables.append(read_source(spark, args.stations, schemas.STATION_POINTS))
    result = report(*tables, _create_sink(spark, args))
    if args.name == "distance_totals_strict":
        route_reports.require_published(result)


def _run_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = (
        read_source(spark, getattr(args, name), schema)
        for name, schema in LEDGER_INPUTS.items()
    )
    publish_ledger(*tables, Location(spark, args.output))


def _create_sink(spark: SparkSession, args: argparse.Namespace) -> ReportSink:
    if args.output:
        return folder_sink(Location(spark, args.output))
    return parts_sink(Location(spark, args.parts)) if args.parts else console_sink


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        name: value
        for name, value in (("output_dir", args.output), ("strict", args.strict))
        if value
    }
    result = get_all_jobs()[args.name](spark, args.data, **options)
    if args.name == "distance_totals_strict":
        route_reports.require_published(result)
    if args.save:
        result.write.parquet(args.save)
        return
    if args.strict:
        # Force full evaluation with a noop write; show() alone would validate only the first rows.
        result.write.format("noop").mode("append").save()
    result.show(truncate=False)


def _list_jobs() -> None:
    for area in AREAS:
        print(area)
        for name, job in get_area_jobs(area).items():
            print(f"  {name:<33}{inspect.getdoc(job)}")


def _has_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokeflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs and what they do")

    report = subparsers.add_parser("report", help="publish or print a route report")
    report.add_argument("name", choices=REPORTS)
    report.add_argument("--trips", required=True, metavar="SOURCE", help=_SOURCE_HELP)
    report.add_argument("--stations", metavar="SOURCE", help=_SOURCE_HELP)
    output_group = report.add_mutually_exclusive_group(required=True)
    output_group.add_argument(
        "--output", metavar="FOLDER", help="where to publish the report files"
    )
    output_group.add_argument(
        "--parts",
        metavar="FOLDER",
        help="write each report as a folder of part files instead",
    )
    output_group.add_argument(
        "--print", action="store_true", help="print the lines instead"
    )

    ledger = subparsers.add_parser(
        "ledger",
        help="consolidate all feeds into one record per rental, with its reports",
    )
    for name in LEDGER_INPUTS:
        ledger.add_argument(
            f"--{name.replace('_', '-')}",
            required=True,
            metavar="SOURCE",
            help=_SOURCE_HELP,
        )
    ledger.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where to keep the tables and reports",
    )

    run = subparsers.add_parser("run", help="run any job on a folder of Parquet tables")
    run.add_argument(
        "name", choices=get_all_jobs(), metavar="JOB", help="a name from 'list'"
    )
    run.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds trips.parquet, stations.parquet, ...",
    )
    run.add_argument(
        "--output",
        metavar="FOLDER",
        help="where a job that stores files or tables keeps them",
    )
    run.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing its top",
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="fail on unusable coordinates instead of flagging them",
    )
    return parser
