import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spokeflow.operators.stations import validate_coordinates
from spokeflow.operators.trips import complete_trips, trip_pairs
from spokeflow.reports.jobs import route_summary_from_files
from spokeflow.sources import exports, schemas
from spokeflow.sources.locations import shared_folder
from spokeflow.sources.readers import read_source, read_stations, read_trips
from spokeflow.sources.tables import KeyedTable, StoredTable, open_table
from spokeflow.streaming.sinks import latest_rows_table
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df, make_trip


def test_all_source_types_return_declared_schema(spark, output):
    trips = create_df(
        spark,
        "trips",
        [make_trip(2**63 - 1, None, start_station_name='a,"b"\nc'), make_trip(1, 2)],
    )
    trips.createOrReplaceTempView("hires")
    trips.write.parquet(f"{output}/parquet")
    trips.write.orc(f"{output}/orc")
    trips.write.json(f"{output}/json")
    exports.export_trips(trips, output / "csv")
    file_sources = [
        f"{output}/parquet",
        *(f"{fmt}:{output}/{fmt}" for fmt in ("orc", "json", "csv")),
    ]
    for source in [
        *file_sources,
        "table:hires",
        "sql:SELECT * FROM hires",
        f"rows:[[{2**63 - 1}, null], [1, 2]]",
    ]:
        pairs = read_source(spark, source, schemas.TRIP_PAIRS)
        assert pairs.schema == schemas.TRIP_PAIRS
        assert_same_rows(pairs.collect(), [(2**63 - 1, None), (1, 2)])


def test_export_round_trip_is_lossless(spark, awkward_dir, output):
    trips = read_trips(spark, awkward_dir)
    stations = read_stations(spark, awkward_dir)
    exports.export_trips(trips, output / "trips")
    exports.export_stations(stations, output / "stations")
    assert_same_rows(
        exports.read_exported_trips(output / "trips").collect(), trips.collect()
    )
    reloaded_stations = validate_coordinates(
        exports.read_exported_stations(output / "stations")
    )
    assert sorted(map(repr, reloaded_stations.collect())) == sorted(
        map(repr, stations.collect())
    )


def test_rerun_overwrites_exports(spark, awkward_dir, empty_dir, output):
    assert route_summary_from_files(spark, awkward_dir, output.path).count() > 0
    assert route_summary_from_files(spark, empty_dir, output.path).count() == 0
    assert sum(file.stat().st_size for file in Path(output.path).rglob("*.csv")) < 200


# The malformed records in these tests are synthetic.
@pytest.mark.parametrize(
    "record", ["1,1,2,,,soon,,,,,", "1,,2,,,soon,,,,,", "1,1,2", "1,1,2,,,,,,,,,extra"]
)
def test_malformed_trip_raises_despite_filtering_and_column_pruning(
    spark, tmp_path, output, record
):
    output.make_folder()
    (output / "trips.csv").write_text(",".join(schemas.TRIPS.names) + f"\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        trip_pairs(complete_trips(exports.read_exported_trips(output))).collect()


def test_malformed_station_raises(spark, output):
    output.make_folder()
    (output / "stations.json").write_text(
        '{"id": 1, "latitude": "1", "longitude": "1", "docks_count": "many"}\n'
    )
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        exports.read_exported_stations(output).select("id").collect()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(checkpoint_dir):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
        )

    assert shared_folder(make_fake_session("hdfs:///shared")).path == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session(None))


class TestTables:
    def test_overwrite_is_atomic_and_reads_are_snapshot_isolated(self, spark, output):
        table = StoredTable(output, "id bigint")
        assert not table.exists() and table.read().collect() == []
        table.overwrite(spark.range(2), batch_id=1)
        snapshot_df = table.read()
        with pytest.raises(Exception, match="stopped"):
            table.overwrite(
                spark.range(50).filter("assert_true(id < 49, 'stopped') IS NULL"),
                batch_id=2,
            )
        assert table.read().count() == 2 and table.applied_batches() == [1]
        table.overwrite(spark.range(5), batch_id=2)
        assert (snapshot_df.count(), table.read().count()) == (2, 5)
        assert os.path.dirname(snapshot_df.inputFiles()[0]).endswith(
            tuple(table.unused_folders())
        )
        assert not os.path.dirname(table.read().inputFiles()[0]).endswith(
            tuple(table.unused_folders())
        )

    def test_append_rejects_schema_mismatch(self, spark, output):
        with pytest.raises(TypeError):
            StoredTable(output, "id string").append(spark.range(1))

    def test_partition_overwrite_preserves_other_partitions(self, spark, output):
        schema = "day date, rides bigint"
        monday = date(2024, 3, 4)
        tuesday = date(2024, 3, 5)
        table = StoredTable(output, schema, partition_by="day")
        table.overwrite_partitions(
            spark.createDataFrame([(monday, 1), (tuesday, 2), (None, 3)], schema)
        )
        table.overwrite_partitions(spark.createDataFrame([(tuesday, 4)], schema))
        assert_same_rows(table.read().collect(), [(monday, 1), (tuesday, 4), (None, 3)])
        assert len(list(Path(output.path).glob("data/*/day=2024-03-04"))) == 1
        [superseded_dir] = StoredTable(output, schema).unused_folders()
        assert spark.read.parquet(superseded_dir).collect() == [(2,)]
        assert_same_rows(open_table(output).collect(), table.read().collect())

    def test_repeated_small_merges_do_not_rewrite_base_files(
        self, spark, output, monkeypatch
    ):
        monkeypatch.setattr(KeyedTable, "MAX_PENDING_BATCHES", 2)
        sum_expr = F.sum("n").alias("n")
        table = KeyedTable(
            output,
            "id bigint, n bigint",
            ["id"],
            lambda df: df.groupBy("id").agg(sum_expr),
        )
        table.merge(spark.range(50_000).selectExpr("id", "1L AS n"), batch_id=0)
        base_files = set(table.read().inputFiles())
        for batch_id, expected_total in [
            (5, 2),
            (5, 2),
            (3, 3),
            (4, 4),
            (4, 4),
            (6, 5),
            (7, 6),
        ]:
            table.merge(spark.range(1).selectExpr("id", "1L AS n"), batch_id)
            assert table.read().filter("id = 0").collect() == [(0, expected_total)]
            files = set(table.read().inputFiles())
            assert (
                base_files <= files
                and len({Path(file).parent for file in files - base_files}) <= 2
            )
        for batch_id in (8, 9):
            table.merge(spark.range(50_000).selectExpr("id", "1L AS n"), batch_id)
        assert table.read().filter("id < 2").orderBy("id").collect() == [(0, 8), (1, 3)]
        assert base_files.isdisjoint(table.read().inputFiles())

    def test_small_batch_compaction_preserves_tombstones(
        self, spark, output, monkeypatch
    ):
        monkeypatch.setattr(KeyedTable, "MAX_PENDING_BATCHES", 1)
        table = latest_rows_table(
            output, "id bigint, alive boolean", ["id"], keep="alive"
        )
        for batch_id, (start, end, alive) in enumerate(
            [(0, 50_000, True), (0, 1, False), (1, 2, False)]
        ):
            batch_df = spark.range(start, end).selectExpr(
                "id", f"{alive} AS alive", f"{batch_id}L AS batch_id"
            )
            table.merge(batch_df, batch_id)
        assert table.read().selectExpr("min(id)", "count(*)").first() == (2, 49_998)
