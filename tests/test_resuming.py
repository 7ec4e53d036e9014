"""Test that resuming a job after new input arrives matches a single run over the full input."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spokeflow.catalog import get_all_jobs
from spokeflow.sources.batches import (
    BATCH_BYTES_SETTING,
    IngestionLog,
    InputRewrittenError,
)
from spokeflow.sources.readers import trip_feed
from spokeflow.streaming import jobs as streaming
from spokeflow.streaming import replay
from tests.support.compare import assert_matches_sql
from tests.support.sessions import run_checks_concurrently, settings
from tests.support.tables import (
    create_arrow_table,
    at,
    station,
    make_trip,
    write_tables,
)
from tests.test_sql_specs import JOBS_WITH_SQL_SPECS

WATERMARKED_JOBS = [
    "stream_hourly_routes",
    "stream_station_drain",
    "stream_station_busy_spells",
]
RESUMABLE_JOBS = [
    *("route_summary_incremental", "trips_upsert", "daily_routes_backfill"),
    *(
        "stream_route_summary",
        "stream_trip_dedup",
        "stream_ride_matching",
        "stream_bike_status",
    ),
    *WATERMARKED_JOBS,
]


def arrivals(data_dir, minute_offsets):
    """Write input tables with one trip and one undock event per arrival time."""
    times = list(enumerate(at(minutes=offset) for offset in minute_offsets))
    id_cols = ("event_id", "rental_id", "bike_id")
    return write_tables(
        data_dir,
        stations=[station(1, 0, 0), station(2, 0, 1)],
        trips=[
            make_trip(1, 2, rental_id=n, start_date=time, loaded_at=time)
            for n, time in times
        ],
        dock_events=[
            {
                **dict.fromkeys(id_cols, n),
                "station_id": 1,
                "kind": "undock",
                "event_time": time,
                "received_at": time,
            }
            for n, time in times
        ],
    )


@pytest.fixture(scope="module")
def reruns(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("reruns")

    def check_rerun(name):
        job_dir = root / name
        job = get_all_jobs()[name]
        output = str(job_dir / "out")
        job(spark, arrivals(job_dir / "in", [0, 1, 2]), output)
        updated_dir = arrivals(
            job_dir / "in", [0, 1, 2, 2] + [-100_000] * (name not in WATERMARKED_JOBS)
        )
        assert_matches_sql(
            job(spark, updated_dir, output), JOBS_WITH_SQL_SPECS[name][1], updated_dir
        )

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        return run_checks_concurrently(request, check_rerun)


def test_rows_older_than_watermark_fail_every_subsequent_run(spark, tmp_path, output):
    streaming.stream_station_drain(
        spark, arrivals(tmp_path / "in", [0, 1, 2]), output.path
    )
    updated_dir = arrivals(tmp_path / "in", [0, 1, 2, -100_000])
    for _ in range(2):
        with pytest.raises(replay.LateInputError):
            streaming.stream_station_drain(spark, updated_dir, output.path)


@pytest.fixture
def table(tmp_path):
    table_dir = tmp_path / "a folder" / "trips.parquet"
    table_dir.mkdir(parents=True)
    return table_dir


def load(path, rental_ids, loaded_at=lambda rental_id: at()):
    pq.write_table(
        create_arrow_table(
            "trips",
            [make_trip(1, 2, rental_id=n, loaded_at=loaded_at(n)) for n in rental_ids],
        ),
        path,
    )


class TestInbox:
    @pytest.fixture
    def take(self, spark, table, output):
        applied_batch_ids = []

        def consume_new_batches():
            ingestion_log = IngestionLog(output, trip_feed(spark, table.parent))
            rental_ids_per_batch = []
            for batch in ingestion_log.batches(applied_batch_ids):
                rental_ids_per_batch.append(
                    sorted(row.rental_id for row in batch.rows.collect())
                )
                applied_batch_ids.append(batch.id)
            return rental_ids_per_batch

        return consume_new_batches

    def test_batches_are_balanced_ordered_and_cleaned_up_with_outlier_timestamp(
        self, table, take, output
    ):
        load(
            table / "a.parquet",
            range(9),
            lambda n: at(minutes=n) if n else at(days=-9000),
        )
        assert take() == [[0, 1, 2], [3, 4, 5], [6, 7, 8]] and take() == []
        assert os.listdir(Path(output.path, "batches")) == []

    def test_batch_size_respects_byte_limit_with_identical_timestamps(
        self, spark, table, take
    ):
        load(table / "a.parquet", range(1000))
        with settings(
            spark,
            {BATCH_BYTES_SETTING: str((table / "a.parquet").stat().st_size // 10 + 1)},
        ):
            assert [len(batch) for batch in take()] == [100] * 10

    def test_new_files_are_fully_ingested_and_compaction_adds_no_duplicates(
        self, table, take
    ):
        load(table / "a.parquet", [1, 2, 2])
        take()
        load(table / "b.parquet", [2])
        assert take() == [[2]]
        (table / "b.parquet").unlink()
        load(table / "a.parquet", [1, 3, *[2] * 2503])
        assert sorted(sum(take(), [])) == [2] * 2500 + [3]
        (table / "a.parquet").rename(table / "c.parquet")
        assert take() == []

    def test_allows_archived_files_but_rejects_modified_rows(self, table, take):
        load(table / "a.parquet", [1])
        take()
        (table / "a.parquet").unlink()
        load(table / "b.parquet", [2, 3])
        assert sorted(take()) == [[2], [3]]
        load(table / "b.parquet", [2, 4, 5])
        with pytest.raises(InputRewrittenError, match="b.parquet"):
            take()


@pytest.mark.parametrize("file_count", [1, 4])
def test_single_query_runs_multiple_batches_and_leaves_no_staged_files(
    spark, table, output, monkeypatch, file_count
):
    triggers, start = [], replay.start
    monkeypatch.setattr(
        replay,
        "start",
        lambda *args, **trigger: triggers.append(trigger) or start(*args, **trigger),
    )
    for file_index in range(file_count):
        load(table / f"{file_index}.parquet", range(file_index, 12, file_count))
    assert (
        streaming.stream_trip_dedup(spark, table.parent, output.path).count() == 12
        and len(triggers) == 1
    )
    job_dir = Path(output.path, "stream_trip_dedup")
    assert len(list(job_dir.glob("versions/_checkpoint/commits/[0-9]*"))) >= 3
    assert not list(job_dir.glob("inbox/batches/*")) and (
        job_dir / "inbox/receipts"
    ).exists() == (file_count == 1)

    load(table / "late.parquet", [50], lambda n: at(days=-400))
    os.utime(table / "late.parquet", (10**9, 10**9))
    assert streaming.stream_trip_dedup(spark, table.parent, output.path).count() == 13
    load(table / "late.parquet", [51, 52])
    with pytest.raises(InputRewrittenError, match="late.parquet"):
        streaming.stream_trip_dedup(spark, table.parent, output.path)
