import math
import os
import signal
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from spokeflow.cli import main
from spokeflow.operators.endpoints import with_distance
from spokeflow.operators.routes import route_totals
from spokeflow.operators.stations import station_points
from spokeflow.reports import route_reports
from spokeflow.reports.route_reports import COUNT_FILE, DISTANCE_FILE
from spokeflow.sources import schemas
from spokeflow.sources.locations import Location
from spokeflow.sources.readers import from_rows, read_stations, read_trips
from spokeflow.sources.text_files import (
    COMPLETE_MARKER,
    folder_sink,
    parts_sink,
    publish_files,
)
from tests.support.sessions import get_executed_plan

STATIONS = [(1, 51.5, -0.1), (2, 51.52, -0.12), (3, 51.49, -0.11)]
CLEAN_TRIPS = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 1)]
DIRTY_TRIPS = [
    (3, None),
    (None, 2),
    (None, None),
    (1, 99),
    (1, 99),
    (99, 1),
    (99, 99),
    (2, 2),
]

EXPECTED_COUNTS = [
    "1,2,2",
    "1,3,1",
    "2,3,1",
    "3,1,2",
    "1,99,2",
    "99,1,1",
    "99,99,1",
    "2,2,1",
]
EXPECTED_DISTANCES = ["1,2,5.25", "1,3,1.31", "2,3,3.41", "3,1,2.62"]
KNOWN_STATIONS_SUMMARY = [
    "1,2,2,5.25",
    "1,3,1,1.31",
    "2,3,1,3.41",
    "3,1,2,2.62",
    "2,2,1,0.00",
]
FULL_SUMMARY = [*KNOWN_STATIONS_SUMMARY, "1,99,2,0.00", "99,1,1,0.00", "99,99,1,0.00"]


@pytest.fixture
def run(spark, output):
    def run_report(report, trips, stations=STATIONS):
        input_dfs = [from_rows(spark, trips, schemas.TRIP_PAIRS)]
        if "counts" not in report.__name__:
            input_dfs.append(from_rows(spark, stations, schemas.STATION_POINTS))
        return report(*input_dfs, folder_sink(output))

    return run_report


def published(output):
    """Check the completion marker and return the sorted lines of every other file, including hidden ones."""
    output_dir = Path(output.path)
    files = {
        name: sorted((output_dir / name).read_text().splitlines())
        for name in os.listdir(output_dir)
    }
    assert files.pop(COMPLETE_MARKER) == []
    return files


@pytest.mark.parametrize(
    ("report", "files"),
    [
        (
            route_reports.ride_counts_all,
            {COUNT_FILE: [*EXPECTED_COUNTS, "3,None,1", "None,2,1", "None,None,1"]},
        ),
        (route_reports.ride_counts, {COUNT_FILE: EXPECTED_COUNTS}),
        (
            route_reports.distance_totals,
            {DISTANCE_FILE: [*EXPECTED_DISTANCES, "2,2,0.00"]},
        ),
        (
            route_reports.route_summary_per_ride,
            {COUNT_FILE: EXPECTED_COUNTS, DISTANCE_FILE: FULL_SUMMARY},
        ),
        (
            route_reports.route_summary_known,
            {COUNT_FILE: EXPECTED_COUNTS, DISTANCE_FILE: KNOWN_STATIONS_SUMMARY},
        ),
        (
            route_reports.route_summary,
            {COUNT_FILE: EXPECTED_COUNTS, DISTANCE_FILE: FULL_SUMMARY},
        ),
    ],
)
def test_each_report_publishes_expected_lines(run, output, report, files):
    result_df = run(report, CLEAN_TRIPS + DIRTY_TRIPS)
    assert published(output) == {name: sorted(lines) for name, lines in files.items()}
    assert sorted(row.line for row in result_df.collect()) == sorted(
        files.get(DISTANCE_FILE) or files[COUNT_FILE]
    )


def test_summary_handles_duplicate_stations_and_string_or_zero_coordinates(run, output):
    stations = [
        (1, "51.5", "-0.1"),
        (1, 51.4, 5),
        (1, 51.5, -0.2),
        (1, 51.5, -0.1),
        (4, 0, 0),
    ]
    run(route_reports.route_summary, [(4, 1)], stations)
    assert published(output)[DISTANCE_FILE] == ["4,1,1,5707.72"]


def test_strict_report_uses_null_safe_station_join(run, output):
    run(
        route_reports.distance_totals_strict,
        [(3, None)],
        [*STATIONS, (None, 51.5, -0.1)],
    )
    assert published(output) == {DISTANCE_FILE: ["3,None,1.31"]}


def test_rejected_report_identifies_unresolved_pair_and_preserves_previous_output(
    run, output
):
    accepted_df = run(route_reports.distance_totals_strict, CLEAN_TRIPS)
    route_reports.require_published(accepted_df)
    rejected_df = run(route_reports.distance_totals_strict, [(1, 2), (3, None)])
    assert {row.published for row in accepted_df.collect()} == {True}
    assert {
        (row.resolved, row.line, row.published) for row in rejected_df.collect()
    } == {
        (True, "1,2,2.62", False),
        (False, None, False),
    }
    assert published(output) == {DISTANCE_FILE: EXPECTED_DISTANCES}
    with pytest.raises(route_reports.UnresolvedRoutesError, match=r"\(3, None\)"):
        route_reports.require_published(rejected_df)


def test_error_policy_raises_with_unresolved_pair(spark):
    points = station_points(from_rows(spark, STATIONS, schemas.STATION_POINTS))
    assert with_distance(
        from_rows(spark, CLEAN_TRIPS, schemas.TRIP_PAIRS), points, "error"
    ).count() == len(CLEAN_TRIPS)
    with pytest.raises(Exception, match=r"pair \(1, 99\)"):
        with_distance(
            from_rows(spark, [*CLEAN_TRIPS, (1, 99)], schemas.TRIP_PAIRS),
            points,
            "error",
        ).count()


def test_empty_stations_table_yields_counts_but_no_distances(run, output):
    assert run(route_reports.route_summary_known, [(1, 2)], []).collect() == []
    assert published(output) == {COUNT_FILE: ["1,2,1"], DISTANCE_FILE: []}


def test_rerun_with_empty_input_overwrites_reports(run, output):
    run(route_reports.route_summary, CLEAN_TRIPS)
    run(route_reports.route_summary, [])
    assert published(output) == {COUNT_FILE: [], DISTANCE_FILE: []}


@pytest.mark.parametrize(
    "unused", [(9, None, 0), (None, 0, None), (9, math.nan, 0), (9, "north", 0)]
)
def test_invalid_coordinate_in_unused_station_fails_job(run, output, unused):
    with pytest.raises(Exception, match="no numeric coordinates"):
        run(route_reports.route_summary, [], [*STATIONS, unused])
    assert not output.exists()


def test_trips_are_scanned_once_for_both_reports(spark, output):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    trips = from_rows(spark, CLEAN_TRIPS, schemas.TRIP_PAIRS).mapInArrow(
        count_rows, schemas.TRIP_PAIRS
    )
    route_reports.route_summary(
        trips, from_rows(spark, STATIONS, schemas.STATION_POINTS), folder_sink(output)
    )
    assert rows_read.value == len(CLEAN_TRIPS)


def test_route_totals_prunes_columns_and_aggregates_before_joins(spark, sample_dir):
    plan = get_executed_plan(
        route_totals(read_trips(spark, sample_dir), read_stations(spark, sample_dir))
    )
    assert "ReadSchema: struct<start_station_id:bigint,end_station_id:bigint>" in plan
    assert (
        "PushedFilters: [IsNotNull(start_station_id), IsNotNull(end_station_id)]"
        in plan
    )
    assert plan.count("BroadcastHashJoin") == 2 and plan.rindex(
        "BroadcastHashJoin"
    ) < plan.index("partial_count")
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("can_concatenate", [True, False])
def test_publish_merges_part_files_into_one_file(
    spark, output, monkeypatch, can_concatenate
):
    if not can_concatenate:
        monkeypatch.setattr(Location, "can_concatenate", lambda self: False)
    assert output.can_concatenate() == can_concatenate
    publish_files(
        {
            "a.txt": spark.range(0, 1000, numPartitions=7)
            .filter("id >= 200")
            .selectExpr("string(id)")
        },
        output,
    )
    assert published(output) == {"a.txt": [str(number) for number in range(200, 1000)]}


def test_failed_publish_leaves_output_unchanged(spark, output):
    old_df, new_df = (spark.range(1).select(lit(text)) for text in ("old", "new"))
    publish_files({"a.txt": old_df, "b.txt": old_df}, output)
    failing_df = spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), '')")
    with pytest.raises(Exception, match="stopped"):
        publish_files({"a.txt": new_df, "b.txt": failing_df}, output)
    assert published(output) == {"a.txt": ["old"], "b.txt": ["old"]}


def test_killed_publish_is_detected_as_incomplete_and_cleaned_up_on_rerun(
    spark, tmp_path, output
):
    def build_cli_args(ride_count):
        inputs = ["--trips", f"rows:{[[1, 1]] * ride_count}", "--stations", "rows:[]"]
        return ["report", "route_summary", *inputs, "--output", output.path]

    main(build_cli_args(3))
    command = [
        sys.executable,
        "-m",
        "tests.support.killed_publisher",
        str(tmp_path / "shared"),
        *build_cli_args(4),
    ]
    process = subprocess.run(
        command, cwd=Path(__file__).parents[1], start_new_session=True, timeout=600
    )
    assert (
        process.returncode == -signal.SIGKILL
        and (output / COUNT_FILE).read_text() == "1,1,4\n"
    )
    with pytest.raises(FileNotFoundError, match="not published completely"):
        route_reports.read_published(output)
    main(build_cli_args(5))
    assert published(output) == {COUNT_FILE: ["1,1,5"], DISTANCE_FILE: ["1,1,5,0.00"]}


def test_publish_to_another_file_system_stages_outside_output(
    spark, output, monkeypatch
):
    monkeypatch.setattr(Location, "on_same_file_system", lambda self, other: False)
    with pytest.raises(Exception, match="stopped"):
        publish_files(
            {
                "a.txt": spark.range(9).selectExpr(
                    "if(id = 8, raise_error('stopped'), '')"
                )
            },
            output,
        )
    assert not output.exists()
    publish_files({"a.txt": spark.range(1).selectExpr("string(id)")}, output)
    assert published(output) == {"a.txt": ["0"]}


def test_rerun_with_fewer_partitions_replaces_all_part_files(spark, output):
    for count in (5, 2):
        parts_sink(output)(
            {"a.txt": spark.range(count, numPartitions=count).selectExpr(f"'{count}'")}
        )
    assert [row.value for row in spark.read.text(f"{output}/a").collect()] == ["2", "2"]
    assert sorted(os.listdir(output.path)) == [COMPLETE_MARKER, "a"]


def test_replace_succeeds_when_rename_cannot_overwrite(output):
    old_file = output / "a.txt"
    new_file = output / "_new"
    old_file.write_text("old")
    new_file.write_text("new")
    fs = new_file._fs
    new_file._fs = SimpleNamespace(
        rename=lambda source, target: False,
        isDirectory=fs.isDirectory,
        getUri=fs.getUri,
        getConf=fs.getConf,
    )
    new_file.replace(old_file)
    assert os.listdir(output.path) == ["a.txt"] and old_file.read_text() == "new"
