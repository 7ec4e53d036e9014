from datetime import date, datetime
from pathlib import Path

import pytest

from spokeflow.maintenance import jobs, positions, registry, rentals, route_tables
from spokeflow.maintenance.extracts import ingest_lines
from spokeflow.operators.stations import station_points
from spokeflow.sources.batches import Batch
from spokeflow.sources.tables import open_table
from spokeflow.sql_specs import load_sql_spec
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.failures import stopped_at_commit
from tests.support.geodesy import KM_PER_DEGREE
from tests.support.tables import at, create_df, station, make_trip, write_tables


def change(change_id, station_id, day, longitude=None):
    """Build a station change record: a put (upsert) at latitude 0, or a delete if no longitude is given."""
    fields = (
        {"change_kind": "put", "latitude": "0", "longitude": longitude}
        if longitude
        else {"change_kind": "delete"}
    )
    return {
        "change_id": change_id,
        "station_id": station_id,
        "changed_at": at(days=day),
        **fields,
    }


@pytest.mark.parametrize(
    "name",
    [
        "trips_upsert",
        "route_summary_incremental",
        "daily_routes_backfill",
        "stations_merge",
    ],
)
def test_resumes_after_failures_within_and_between_batches(
    spark, awkward_dir, output, name
):
    job = getattr(jobs, name)
    with stopped_at_commit(2):
        job(spark, awkward_dir, output.path)
    with stopped_at_commit(2, after=True):
        job(spark, awkward_dir, output.path)
    assert_matches_sql(
        job(spark, awkward_dir, output.path),
        load_sql_spec("maintenance", name),
        awkward_dir,
    )


def test_incremental_run_requires_only_new_batches(spark, tmp_path, output):
    stations = [station(1, 0, 0), station(2, 0, 1)]
    for day, ride_count in enumerate([2, 3]):
        data_dir = write_tables(
            tmp_path / str(day),
            trips=[make_trip(1, 2, loaded_at=at(days=day))] * ride_count,
            stations=stations,
        )
        jobs.route_summary_incremental(spark, data_dir, output.path)
    summary_df = jobs.route_summary_incremental(spark, data_dir, output.path)
    assert_same_rows(summary_df.collect(), [(1, 2, 5, 5 * KM_PER_DEGREE, at(days=1))])


def test_upsert_does_not_overwrite_newer_version_with_older(spark, output):
    table = rentals.rentals_table(output)
    rentals.upsert_trips(
        table,
        Batch(2, create_df(spark, "trips", [make_trip(1, None, loaded_at=at(days=2))])),
    )
    rentals.upsert_trips(
        table,
        Batch(1, create_df(spark, "trips", [make_trip(1, 5, loaded_at=at(days=1))])),
    )
    [row] = table.read().collect()
    assert (row.end_station_id, row.loaded_at, row.first_loaded_at) == (
        None,
        at(days=2),
        at(days=1),
    )


def test_late_row_backfill_is_idempotent_and_rewrites_only_its_partition(spark, output):
    table = route_tables.daily_table(output)
    points = station_points(create_df(spark, "stations", []))
    on_time_batch = Batch(
        1,
        create_df(
            spark,
            "trips",
            [
                make_trip(1, 2, start_date=at(days=d), loaded_at=at(days=1))
                for d in (0, 1)
            ],
        ),
    )
    late_batch = Batch(
        2,
        create_df(
            spark,
            "trips",
            [make_trip(1, 2, start_date=at(hours=23), loaded_at=at(days=2))],
        ),
    )
    for batch in (on_time_batch, late_batch, late_batch, on_time_batch):
        route_tables.add_to_daily_table(table, batch, points)
    assert_same_rows(
        table.read().collect(),
        [(date(2024, 3, 4), 1, 2, 2, 1, 0.0), (date(2024, 3, 5), 1, 2, 1, 0, 0.0)],
    )
    assert len(list(Path(output.path).glob("data/*/ride_day=2024-03-05"))) == 1


def test_backdated_put_does_not_restore_deleted_station_and_invalid_changes_are_quarantined(
    spark, tmp_path, output
):
    changes = [
        change(1, 7, day=5),
        change(2, None, 1, "1"),
        change(3, 8, 1, "1,5"),
        change(9, 7, 2, "3"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        stations=[station(7, 0, 0), station(8, 1, 1)],
        station_changes=changes,
    )
    for _ in range(2):
        assert jobs.stations_merge(spark, data_dir, output.path).collect() == [
            (8, 1.0, 1.0, None, None)
        ]
    rejected_df = registry.quarantine_table(output / "rejected_changes").read()
    assert sorted(rejected_df.select("change_id", "rejection").collect()) == [
        (2, "no_station_id"),
        (3, "not_numeric"),
    ]


def test_history_and_as_of_distances_track_moved_deleted_and_recreated_station(spark):
    stations_df = create_df(spark, "stations", [station(1, 0, 0), station(2, 0, 1)])
    changes = [
        change(1, 2, 1, "+1.0"),
        change(2, 2, 2, "9"),
        change(3, 2, 2, "2"),
        change(4, 2, 3),
        change(5, 2, 4, "2"),
    ]
    changes_df = create_df(spark, "station_changes", changes)
    assert sorted(positions.station_history(stations_df, changes_df).collect()) == [
        (1, 1, 0, 0, None, None),
        (2, 1, 0, 1, None, at(days=2)),
        (2, 2, 0, 2, at(days=2), at(days=3)),
        (2, 3, 0, 2, at(days=4), None),
    ]
    start_times = [
        None,
        at(days=2, microseconds=-1),
        at(days=2),
        at(days=3),
        at(days=9),
    ]
    trips_df = create_df(
        spark,
        "trips",
        [make_trip(1, 2, start_date=start_time) for start_time in start_times],
    )
    assert_same_rows(
        positions.route_summary_as_of(trips_df, stations_df, changes_df).collect(),
        [(1, 2, 5, 4, 6 * KM_PER_DEGREE)],
    )


def test_ingest_writes_each_line_once_to_date_partition_or_quarantine(spark, output):
    # The malformed lines are synthetic test data.
    status_by_line = {
        '1,,-3,10/03/2024 02:30,"4","a ""b"", c",01/02/2024 10:00,"", d ': "ok",
        "": "blank",
        "rental_id,duration": "header",
        '1,,,,,a"b,,,': "bad_shape",
        "+1,,,30/02/2024 10:00,,,,,": "bad_number",
        ",,,30/02/2024 10:00,,,,,": "bad_date",
        ",,,,,,,,": "no_rental_id",
    }
    line_rows = [
        {"line_id": i, "file_name": "day.csv", "raw_line": line}
        for i, line in enumerate(status_by_line)
    ]
    ingest_lines(create_df(spark, "trip_lines", line_rows), output)
    quarantine_df = open_table(output / "quarantine").select("raw_line", "status")
    assert dict(quarantine_df.collect()) == {
        line: status for line, status in status_by_line.items() if status != "ok"
    }
    assert list(Path(output.path).glob("rentals/data/*/start_day=2024-02-01"))

    rows = sorted(
        ingest_lines(create_df(spark, "trip_lines", line_rows), output).collect()
    )
    assert [row.status for row in rows] == list(status_by_line.values())
    end_time = datetime(2024, 3, 10, 2, 30)
    start_time = datetime(2024, 2, 1, 10)
    assert rows[0][2:] == (
        1,
        None,
        -3,
        end_time,
        4,
        'a "b", c',
        start_time,
        None,
        " d ",
    )
