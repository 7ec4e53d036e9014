"""Skew-tolerant running sums and last-non-null window functions.

A window function sends each group to a single task, which becomes a straggler when one bike, station
or route holds a third of the rows. Skewed groups are range-partitioned into evenly sized slices.
The window runs on each slice independently, and a small carry-over table propagates state between slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from spokeflow.plans.concurrency import get_shuffle_partitions
from spokeflow.plans.lineage import materialize, materialize_and_measure

# A group is skewed if its size exceeds this fraction of an average shuffle partition.
HOT_PARTITION_SHARE = 1.0
_SAMPLES_PER_PARTITION = 200


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum of a non-null SQL expression within a group, including the current row."""

    value: str

    def within(self, window: WindowSpec) -> Column:
        return F.sum(expr(self.value)).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def of_slice(self, order: Sequence[str]) -> Column:
        return F.sum(expr(self.value))

    def carried(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return F.sum(summary_col).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def joined(self, slice_value: Column, carryover: Column) -> Column:
        return slice_value + coalesce(carryover, lit(0))


class GroupSum(RunningSum):
    """Sum of a non-null SQL expression over the whole group."""

    def within(self, window: WindowSpec) -> Column:
        return F.sum(expr(self.value)).over(_unbounded_frame(window))

    def carried(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return F.sum(summary_col).over(_unbounded_frame(slice_window))

    def joined(self, slice_value: Column, carryover: Column) -> Column:
        return carryover


@dataclass(frozen=True)
class LastNonNull:
    """Last non-null value of a SQL expression among the group's preceding rows."""

    value: str

    def within(self, window: WindowSpec) -> Column:
        return last(expr(self.value), ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def of_slice(self, order: Sequence[str]) -> Column:
        value = expr(self.value)
        return max_by(value, when(value.isNotNull(), struct(*order)))

    def carried(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return LastNonNull(summary_col).within(slice_window)

    def joined(self, slice_value: Column, carryover: Column) -> Column:
        return coalesce(slice_value, carryover)


_Columns = Mapping[str, RunningSum | LastNonNull]


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningSum | LastNonNull,
) -> DataFrame:
    """Add window ``columns``, partitioned by ``keys`` and sorted by ``order`` ascending, nulls first.

    Without keys, the whole table is one group. Rows that tie on ``order`` stay in one slice, so it
    should be unique within a group. The input is eagerly materialized once to detect skewed groups.
    """
    if not keys:
        return _apply_sliced_windows(
            df.withColumn("_all", lit(True)), ["_all"], order, columns
        ).drop("_all")

    materialized, row_count = materialize_and_measure(df, count("*"))
    skewed_hashes = _find_skewed_groups(materialized, keys, row_count)
    if not skewed_hashes:
        return _apply_single_window(materialized, keys, order, columns)
    is_skewed = xxhash64(*keys).isin(skewed_hashes)
    skewed = materialized.filter(is_skewed)
    non_skewed = materialized.filter(~is_skewed)
    return _apply_single_window(non_skewed, keys, order, columns).unionByName(
        _apply_sliced_windows(skewed, keys, order, columns)
    )


def _find_skewed_groups(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> list[int]:
    """Return the key hashes of skewed groups. Their number is bounded by the shuffle partition count.

    Sampling only affects the execution strategy for a group, never the result.
    """
    num_partitions = get_shuffle_partitions(df)
    sample = df.select(*keys).sample(
        min(1.0, _SAMPLES_PER_PARTITION * num_partitions / max(row_count, 1)), seed=0
    )
    skewed = (
        sample.groupBy(xxhash64(*keys))
        .count()
        .filter(col("count") > HOT_PARTITION_SHARE * _SAMPLES_PER_PARTITION)
    )
    return [key_hash for key_hash, _ in skewed.collect()]


def _apply_single_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: _Columns
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {name: column.within(window) for name, column in columns.items()}
    )


def _apply_sliced_windows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: _Columns
) -> DataFrame:
    """Compute window columns for a few large groups by range-partitioning them into slices.

    The carry-over table has one row per group and slice, so at most twice as many rows as there are slices.
    """
    # Every query resamples the range bounds, so the slices must be materialized before they are reused.
    sliced = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *(column.of_slice(order).alias(name) for name, column in columns.items())
    )
    slice_key = struct(*keys, "_slice")
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    carryovers = summaries.select(
        slice_key.alias("_piece"),
        *(
            column.carried(name, slice_window).alias(f"_{name}")
            for name, column in columns.items()
        ),
    )
    return (
        # Hash partitioning would put several slices in one task and leave other tasks empty.
        _apply_single_window(
            sliced.repartitionById(get_shuffle_partitions(df), "_slice"),
            ["_slice", *keys],
            order,
            columns,
        )
        .join(broadcast(carryovers), slice_key == col("_piece"))
        .select(
            *df.columns,
            *(
                c.joined(col(name), col(f"_{name}")).alias(name)
                for name, c in columns.items()
            ),
        )
    )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
