from datetime import datetime, timedelta
from pathlib import Path

import pytest

from spokeflow.sources import schemas
from spokeflow.sql_specs import load_sql_spec
from spokeflow.streaming import jobs, rentals, stations, trips
from spokeflow.streaming.replay import process_available_input, start
from spokeflow.streaming.sinks import StreamingJob, latest_rows_table, merging_writer
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.geodesy import KM_PER_DEGREE
from tests.support.sessions import settings
from tests.support.tables import at, create_df, station, make_trip, write_tables


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_event(event_id, kind, minute, delay=0):
    event_time = at(minutes=minute)
    ids = {"event_id": event_id, "rental_id": 1, "bike_id": 1, "station_id": 1}
    return {
        **ids,
        "kind": kind,
        "event_time": event_time,
        "received_at": event_time + timedelta(minutes=delay),
    }


def results_per_batch(spark, output, build_job, batches):
    for events in batches:
        create_df(spark, "dock_events", events).write.parquet(
            f"{output}/inbox", mode="append"
        )
        job = build_job(
            spark.readStream.schema(schemas.DOCK_EVENTS).parquet(f"{output}/inbox"),
            output,
        )
        process_available_input(spark, job)
        yield sorted(job.result().collect())


def state_metrics_per_batch(spark, output, build_job, table_name, batches):
    """Yield the job's state operator metrics after each batch, keyed by operator name."""
    for rows in batches:
        batch_df = create_df(spark, table_name, rows)
        batch_df.write.parquet(f"{output}/inbox", mode="append")
        job = build_job(
            spark.readStream.schema(batch_df.schema).parquet(f"{output}/inbox"), output
        )
        [query] = start(spark, job, availableNow=True)
        query.awaitTermination()
        yield {
            operator.operatorName: operator
            for operator in query.lastProgress.stateOperators
        }


def test_merging_writer_keeps_aqe_enabled_for_stateful_streams(spark, output):
    plans = []

    def capture_plan(updates_df):
        plans.append(
            updates_df.distinct()._jdf.queryExecution().executedPlan().toString()
        )
        return updates_df

    def build_job(events_df, output_dir):
        table = latest_rows_table(
            output_dir / "kinds", "kind string, count bigint", ["kind"]
        )
        return StreamingJob(
            [merging_writer(events_df.groupBy("kind").count(), table, capture_plan)],
            table.read,
        )

    assert list(
        results_per_batch(spark, output, build_job, [[make_event(1, "dock", 0)]])
    ) == [[("dock", 1, 0)]]
    assert plans[0].startswith("AdaptiveSparkPlan")


def test_route_summary_does_not_use_state_store(spark, output):
    def build_job(trips_df, output_dir):
        return trips.route_summary(
            trips_df, output_dir, create_df(spark, "stations", [])
        )

    assert list(
        state_metrics_per_batch(spark, output, build_job, "trips", [[make_trip(1, 2)]])
    ) == [{}]


def test_route_summary_accumulates_dirty_batches_and_uses_latest_distance(
    spark, output
):
    batches = [
        (
            1,
            [
                make_trip(1, 2),
                make_trip(1, 2),
                make_trip(2, 1),
                make_trip(1, 9),
                make_trip(None, 2),
            ],
        ),
        (2, [make_trip(1, None), make_trip(None, None)]),
        (3, [make_trip(1, 2), make_trip(1, 9), make_trip(1, 1)]),
    ]
    for longitude, trip_rows in batches:
        create_df(spark, "trips", trip_rows).write.parquet(
            f"{output}/inbox", mode="append"
        )
        stations_df = create_df(
            spark,
            "stations",
            [station(1, 0, 0), station(2, 0, longitude), station(None, 5, 5)] * 2,
        )
        job = trips.route_summary(
            spark.readStream.schema(schemas.TRIPS).parquet(f"{output}/inbox"),
            output,
            stations_df,
        )
        process_available_input(spark, job)
    assert_same_rows(
        job.result().collect(),
        [
            (1, 2, 3, 9 * KM_PER_DEGREE),
            (2, 1, 1, KM_PER_DEGREE),
            (1, 9, 2, 0.0),
            (1, 1, 1, 0.0),
        ],
    )


def test_route_summary_rejects_existing_table_of_cumulative_counts(spark, output):
    schema = "start_station_id bigint, end_station_id bigint, ride_count bigint, total_distance_km double"
    cumulative_table = latest_rows_table(
        output / "routes", schema, ["start_station_id", "end_station_id"]
    )
    cumulative_table.merge(
        spark.createDataFrame([(1, 2, 5, 0.0, 0)], f"{schema}, batch_id bigint"),
        batch_id=0,
    )
    trips_df = spark.readStream.schema(schemas.TRIPS).parquet(f"{output}/inbox*")
    with pytest.raises(TypeError, match="new folder"):
        trips.route_summary(trips_df, output, create_df(spark, "stations", []))


def test_trip_dedup_drops_duplicates_years_later_but_keeps_corrections(
    spark, tmp_path, output
):
    trip_rows = [
        make_trip(1, None),
        make_trip(1, None, loaded_at=at(days=900), bike_id=5),
        make_trip(1, 2, loaded_at=at(days=999)),
    ]
    for row_count in (1, 3, 3):
        versions_df = jobs.stream_trip_dedup(
            spark,
            write_tables(tmp_path / "in", trips=trip_rows[:row_count]),
            output.path,
        )
    assert {row.end_station_id for row in versions_df.collect()} == {
        None,
        2,
    } and versions_df.count() == 2
    assert (
        len(list(Path(output.path).glob("*/versions/_checkpoint/commits/[0-9]*"))) >= 3
    )


def test_hourly_routes_quarantines_late_or_invalid_trips_and_counts_trip_at_lateness_limit(
    spark, tmp_path, output
):
    rows = [
        make_trip(1, 2, rental_id=1, start_date=at(hours=24), loaded_at=at(hours=24)),
        make_trip(
            1,
            2,
            rental_id=2,
            start_date=at(microseconds=3),
            loaded_at=at(hours=24, microseconds=3),
        ),
        make_trip(
            1, 2, rental_id=3, start_date=at(), loaded_at=at(hours=24, microseconds=1)
        ),
        make_trip(1, 2, rental_id=4, start_date=at(days=900), loaded_at=at(hours=24)),
        make_trip(None, 2, rental_id=5, loaded_at=at(hours=24)),
    ]
    counts_df = jobs.stream_hourly_routes(
        spark, write_tables(tmp_path / "in", trips=rows), output.path
    )
    assert sorted(counts_df.collect()) == [(at(), 1, 2, 1), (at(hours=24), 1, 2, 1)]
    quarantined_df = spark.read.parquet(f"{output}/stream_hourly_routes/diverted")
    assert sorted(row.rental_id for row in quarantined_df.collect()) == [3, 4, 5]


def test_late_event_merges_two_sessions(spark, output):
    first_event = make_event(1, "undock", 0)
    last_event = make_event(2, "dock", 20)
    late_event = make_event(3, "dock", 10, delay=360)
    assert list(
        results_per_batch(
            spark,
            output,
            stations.busy_spells,
            [[first_event, last_event], [late_event, last_event]],
        )
    ) == [
        [(1, at(), at(), 1, 0), (1, at(minutes=20), at(minutes=20), 0, 1)],
        [(1, at(), at(minutes=20), 1, 2)],
    ]


def test_multi_day_session_merges_with_partial_sessions_from_later_days(spark):
    minutes_per_day = 24 * 60
    intervals = [
        (0, 3 * minutes_per_day),
        (minutes_per_day, minutes_per_day),
        (3 * minutes_per_day + 10, 3 * minutes_per_day + 15),
        (3 * minutes_per_day + 26, 3 * minutes_per_day + 26),
    ]
    rows = [(1, at(minutes=start), at(minutes=end), 1, 0) for start, end in intervals]
    schema = "station_id long, spell_start timestamp_ntz, spell_end timestamp_ntz, undocks long, docks long"
    merged_df = stations.fuse_spells(
        spark.createDataFrame(rows, schema), max_gap_seconds=600
    )
    assert sorted(merged_df.collect()) == [
        (1, at(), at(minutes=3 * minutes_per_day + 15), 3, 0),
        rows[-1],
    ]


def test_sessions_count_events_timestamped_at_unix_epoch(spark, output):
    epoch = datetime(1970, 1, 1)
    batches = [
        [{**make_event(event_id, "dock", 0), "event_time": epoch, "received_at": epoch}]
        for event_id in (1, 2)
    ]
    assert list(results_per_batch(spark, output, stations.busy_spells, batches))[
        -1
    ] == [(1, epoch, epoch, 0, 2)]


def test_late_dock_event_retracts_alerts_for_its_windows(spark, output):
    batches = [
        [make_event(1, "undock", 60), make_event(2, "undock", 61)],
        [make_event(3, "dock", 75, delay=200)],
    ]
    initial_alerts, remaining_alerts = results_per_batch(
        spark, output, stations.station_drain, batches
    )
    assert initial_alerts == [
        (1, at(minutes=minute), 2, 0, 2) for minute in (15, 30, 45, 60)
    ]
    assert remaining_alerts == initial_alerts[:1]


def test_adjacent_windows_share_state_row_until_evicted_by_watermark(spark, output):
    initial_events = [make_event(minute, "undock", minute) for minute in range(120)]
    batches = [
        initial_events,
        [make_event(200, "dock", 3000)],
        [make_event(201, "dock", 3001)],
    ]
    first_metrics, _, last_metrics = state_metrics_per_batch(
        spark, output, stations.station_drain, "dock_events", batches
    )
    assert (
        first_metrics["stateStoreSave"].numRowsUpdated
        == last_metrics["stateStoreSave"].numRowsRemoved
        == 2
    )


def test_total_state_rows_are_tracked_only_when_enabled_in_session_config(
    spark, output
):
    def get_state_row_count(output_dir):
        [metrics] = state_metrics_per_batch(
            spark,
            output_dir,
            stations.station_drain,
            "dock_events",
            [[make_event(1, "dock", 0)]],
        )
        return metrics["dedupe"].numRowsTotal

    assert get_state_row_count(output / "by_default") == 0
    with settings(
        spark, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"}
    ):
        assert get_state_row_count(output / "on_request") == 1


def test_alerts_match_sql_at_window_boundaries_and_ignore_duplicate_and_incomplete_events(
    spark, tmp_path, output
):
    start_times = (datetime(1969, 12, 31, 22), at(days=6))
    boundaries = [
        start_time + timedelta(minutes=15 * step)
        for start_time in start_times
        for step in range(18)
    ]
    payloads = [
        {
            "station_id": i % 3,
            "kind": kind,
            "event_time": event_time,
            "received_at": event_time + timedelta(hours=i % 7),
        }
        for i, boundary in enumerate(boundaries)
        for event_time in (boundary, boundary - timedelta(microseconds=1))
        for kind in ["undock"] * (1 + i % 4) + ["dock"]
    ]
    payloads += [
        {**payloads[0], column: None} for column in ("station_id", "kind", "event_time")
    ] * 2
    events = [
        {"event_id": event_id, **payload} for event_id, payload in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path / "in", dock_events=events + events[::3])
    alerts_df = jobs.stream_station_drain(spark, data_dir, output.path)
    assert not alerts_df.isEmpty()
    assert_matches_sql(alerts_df, load_sql_spec("streaming", "station_drain"), data_dir)


def test_ride_matching_updates_rental_status_as_events_arrive(spark, output):
    def build_job(events_df, output_dir):
        return rentals.ride_matching(
            events_df, output_dir, create_df(spark, "stations", [station(1, 0, 0)])
        )

    batches = [
        [make_event(1, "dock", 200)],
        [make_event(2, "undock", 20)],
        [make_event(3, "undock", 19, delay=9000)],
    ]
    statuses = [
        row.status for (row,) in results_per_batch(spark, output, build_job, batches)
    ]
    assert statuses == ["orphan", "complete", "overdue"]


def test_bike_status_retains_fault_and_ignores_stale_movement_event(spark, output):
    batches = [
        [make_event(1, "fault", 10)],
        [make_event(2, "dock", 10)],
        [make_event(3, "undock", 5, delay=9000)],
    ]
    docked_rows = [(1, "docked", 1, at(minutes=10), True)]
    assert list(results_per_batch(spark, output, rentals.bike_status, batches)) == [
        [],
        docked_rows,
        docked_rows,
    ]
