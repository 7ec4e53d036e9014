"""Helpers for running vectorised code on blocks of a few megabytes within Spark tasks and aggregating the results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from spokeflow.sketches.merging import task_group

BLOCK_BYTES = 2**21
_SUM_SLICES = 256


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    _enable_memory_reuse()
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slice the array into blocks of whole texts. A fixed per-text overhead caps the number of tiny texts per block."""
    return slices_by_size(pc.binary_length(texts).to_numpy() + 128, block_bytes)


def map_text_column(
    text: Column,
    transform: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``transform`` block by block to a non-null text column, producing one result per text."""

    def transform_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [transform(texts[rows]) for rows in text_slices(texts, block_bytes)]
        )

    # Spark inlines a deterministic expression into any filter on its result, which would evaluate the UDF twice.
    return arrow_udf(transform_blocks, result_type).asNondeterministic()(text)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches into blocks sized by their non-null ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], block_bytes)
    )


def map_blocks(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: map(transform, iter_text_blocks(batches, block_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``transform(table, bounds)`` to many small groups at once; group g is ``table[bounds[g]:bounds[g + 1]]``.

    Keys must be non-null integers, and the caller must ensure that every group is small.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch])
            starts = run_starts(*(table[key].to_numpy() for key in keys))
            if len(starts) > 1:
                yield from transform(table[: starts[-1]], starts).to_batches()
            pending = table[starts[-1] :].to_batches()
        if pending:
            table = pa.Table.from_batches(pending)
            yield from transform(table, np.array([0, len(table)])).to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def sum_over_tasks(
    df: DataFrame,
    compute_partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-size arrays that ``compute_partial`` returns for each partition.

    Arrays are tree-aggregated slice by slice, first within task groups, so the driver collects only the total.
    """

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (values := compute_partial(batches).ravel()).any():
            yield _slices_to_record_batch(
                dict(enumerate(np.array_split(values, _SUM_SLICES)))
            )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for slice_id, dtype, values in zip(*batch.to_pydict().values()):
                totals[slice_id] = totals.get(slice_id, 0) + np.frombuffer(
                    values, dtype
                ).astype(np.float64)
        if totals:
            yield _slices_to_record_batch(totals)

    schema = "slice bigint, dtype string, values binary"
    partials = df.mapInArrow(emit_slices, schema).withColumn("group", task_group())
    subtotals = (
        partials.repartition("slice", "group")
        .drop("group")
        .mapInArrow(sum_slices, schema)
    )
    slices = sorted(
        subtotals.repartition("slice").mapInArrow(sum_slices, schema).collect()
    )
    if not slices:
        return np.zeros(shape)
    return np.concatenate([np.frombuffer(row["values"]) for row in slices]).reshape(
        shape
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _enable_memory_reuse() -> None:
    """Allocate and free a large buffer so that glibc reuses smaller ones instead of returning them to the OS.

    Vectorised code allocates many temporary arrays and would otherwise spend a third of its time on page faults.
    """
    np.empty(30 * 2**20, np.uint8)


def _slices_to_record_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [
            {"slice": slice_id, "dtype": part.dtype.str, "values": part.tobytes()}
            for slice_id, part in slices.items()
        ]
    )
