import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from spokeflow.plans import timelines
from spokeflow.plans.chunks import map_chunks
from spokeflow.plans.joins import lookup_join
from spokeflow.plans.lineage import materialize
from spokeflow.plans.percentiles import exact_percentiles, count_frequencies
from spokeflow.plans.ranking import top_per_group
from spokeflow.plans.running import (
    GroupSum,
    LastNonNull,
    RunningSum,
    with_running_columns,
)
from spokeflow.sources.locations import shared_folder
from tests.support.compare import assert_same_rows
from tests.support.sessions import get_executed_plan, settings
from tests.support.tables import at


@pytest.fixture
def many_slices(spark, as_if_large):
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        yield


def test_running_values_carry_across_partitions(spark, many_slices):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, None, 5, rng.randrange(40)]),
            time,
            rng.randint(-5, 5),
            rng.choice([time] + [None] * 99),
        )
        for time in range(2000)
    ]
    result = with_running_columns(
        spark.createDataFrame(
            rng.sample(rows, len(rows)), "key int, time int, amount int, note int"
        ),
        ["key"],
        ["time"],
        so_far=RunningSum("amount"),
        total=GroupSum("amount"),
        last_note=LastNonNull("note"),
    )
    expected = []
    running_sum = defaultdict(int)
    last_note = {}
    for key, time, amount, note in rows:
        running_sum[key] += amount
        total = sum(row[2] for row in rows if row[0] == key)
        expected.append(
            (key, time, amount, note, running_sum[key], total, last_note.get(key))
        )
        if note is not None:
            last_note[key] = note
    assert_same_rows(result.collect(), expected)


def test_skewed_group_is_spread_across_partitions(spark, many_slices):
    ranked = with_running_columns(
        spark.range(50_000).withColumn("key", lit(1)),
        ["key"],
        ["id"],
        rank=RunningSum("1"),
    )
    partition_ids = [
        partition_id
        for partition_id, _ in ranked.select(spark_partition_id(), "rank").collect()
    ]
    assert np.bincount(partition_ids).max() < 2 * len(partition_ids) / 24


def test_timeline_as_of_join_across_multiple_levels(spark, monkeypatch):
    monkeypatch.setattr(timelines, "VERSIONS_PER_BLOCK", 3)
    versions = [(1, at(hours=hour), hour) for hour in range(2, 80, 2)] + [
        (2, None, -1),
        (2, at(hours=5), None),
    ]
    timeline = timelines.Timeline(
        spark.createDataFrame(versions, "k int, t timestamp_ntz, v int"), "k", "t", "v"
    )
    expected = [
        (1, at(hours=hour), min(hour - hour % 2, 78) or None) for hour in range(90)
    ]
    expected += [
        (1, None, None),
        (2, None, -1),
        (2, at(hours=4), -1),
        (2, at(hours=5), None),
        (3, at(), None),
    ]
    facts = spark.createDataFrame(
        [row[:2] for row in expected], "key int, time timestamp_ntz"
    )
    assert_same_rows(timeline.join(facts, "key", "time", "found").collect(), expected)


def test_percentiles_are_exact(spark, many_slices):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(300) for _ in range(size)]
        for size in (1, 2, 3, 10, 11, 1000)
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key int, value bigint",
    )
    result = exact_percentiles(
        count_frequencies(df, ["key"], "value"),
        ["key"],
        "value",
        {"p50": 0.5, "p90": 0.9},
    )
    assert_same_rows(
        result.collect(),
        [(key, key, *np.quantile(groups[key], [0.5, 0.9])) for key in groups],
    )


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, many_slices):
    facts = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id % 1000) AS key", "id"
    )
    lookup = spark.range(5000).groupBy(expr("id % 1000 AS key")).count()
    low_skew_thresholds = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, low_skew_thresholds):
        assert "skew=true" in get_executed_plan(
            lookup_join(facts, lookup, ["key"]).groupBy("key").sum("id", "count")
        )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_per_group(
            spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 3
        )
    )
    assert plan.index("Exchange") < plan.index("row_number(), 3, Partial")


def test_materialize_checkpoints_to_shared_folder(spark):
    folder = shared_folder(spark).path.removeprefix("file:")
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(folder in file for file in files)


def test_map_chunks_limits_chunk_size_and_preserves_row_count(spark):
    df = spark.range(0, 45_000, numPartitions=1)
    sizes = map_chunks(
        df,
        lambda chunk: pa.table({"n": [chunk.num_rows]}),
        "n bigint",
        chunk_rows=20_000,
    )
    assert [size for (size,) in sizes.collect()] == [20_000, 20_000, 5000]
