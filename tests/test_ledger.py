import json
from datetime import datetime
from pathlib import Path

from spokeflow.cli import main
from spokeflow.sources.tables import open_table
from tests.support.compare import assert_same_rows
from tests.support.geodesy import KM_PER_DEGREE
from tests.support.tables import at, station, make_trip, write_tables


def make_event(event_id, rental_id, kind, station_id, event_time):
    fields = {
        "rental_id": rental_id,
        "kind": kind,
        "station_id": station_id,
        "event_time": event_time,
    }
    return {"event_id": event_id, "received_at": at(), **fields}


def test_each_rental_takes_all_fields_from_highest_priority_source(
    spark, tmp_path, output
):
    trips = [make_trip(1, 2, loaded_at=at()), make_trip(1, None, loaded_at=at(days=1))]
    events = [
        make_event(1, 1, "dock", 2, at()),
        *[
            make_event(2, 2, "undock", 1, at(hours=1)),
            make_event(3, 2, "undock", 2, at(hours=2)),
        ]
        * 2,
        make_event(4, 2, "dock", 2, at(hours=3)),
        make_event(5, 3, "dock", 9, at()),
        make_event(6, None, "dock", 1, at()),
        make_event(7, 4, "undock", 2, None),
        make_event(8, None, "fault", 1, None),
    ]
    # These extract lines, including the malformed one, are synthetic test data.
    raw_lines = [
        "3,,,,2,,,1,",
        "4,,,,1,,,1,",
        '4,,,,2,"a, b",01/02/2024 10:00,1,',
        "5,,,,9,,,1,",
        "6,,,,x,,,1,",
    ]
    line_rows = [
        {"line_id": i, "file_name": "day.csv", "raw_line": line}
        for i, line in enumerate(raw_lines)
    ]
    stations = [station(1, 0, 0), station(2, 0, 1)]
    data_dir = write_tables(
        tmp_path / "in",
        trips=trips,
        dock_events=events,
        trip_lines=line_rows,
        stations=stations,
    )

    spark.read.parquet(f"{data_dir}/trips.parquet").createOrReplaceTempView(
        "warehouse_trips"
    )
    cli_options = {
        "--trips": "table:warehouse_trips",
        "--dock-events": f"sql:SELECT * FROM parquet.`{data_dir}/dock_events.parquet`",
        "--trip-lines": "connector:"
        + json.dumps({"format": "parquet", "path": f"{data_dir}/trip_lines.parquet"}),
        "--stations": f"{data_dir}/stations.parquet",
        "--output": output.path,
    }
    for _ in range(2):
        assert (
            main(["ledger", *(arg for option in cli_options.items() for arg in option)])
            == 0
        )

    assert_same_rows(
        open_table(output / "ledger").collect(),
        [
            (1, "trips", 1, None, None, None, None),
            (2, "dock_events", 1, 2, at(hours=1), at(hours=3), KM_PER_DEGREE),
            (3, "dock_events", None, 9, None, at(), None),
            (4, "trip_lines", 1, 2, datetime(2024, 2, 1, 10), None, KM_PER_DEGREE),
            (5, "trip_lines", 1, 9, None, None, None),
        ],
    )
    rejected_df = open_table(output / "rejected_events")["event_id", "reason"]
    assert dict(rejected_df.collect()) == {6: "no_rental_id", 7: "no_event_time"}
    assert open_table(output / "rejected_lines").collect() == [
        (4, "day.csv", raw_lines[4], "bad_number")
    ]
    assert sorted(Path(output.path, "easy_test.txt").read_text().split()) == [
        "1,2,2",
        "1,9,1",
    ]
    assert sorted(Path(output.path, "hard_test.txt").read_text().split()) == [
        "1,2,2,222.64",
        "1,9,1,0.00",
    ]
