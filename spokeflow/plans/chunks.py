"""Process partitions in bounded chunks, for vectorized steps that run inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def map_chunks(
    rows: DataFrame,
    transform: Callable[[pa.Table], pa.Table],
    schema: str,
    chunk_rows: int = 1_000_000,
) -> DataFrame:
    """Apply ``transform`` to about ``chunk_rows`` rows at a time to bound each task's memory use.

    The caller's result must not depend on how rows are split into chunks.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= chunk_rows:
                yield from transform(pa.Table.from_batches(buffer)).to_batches()
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield from transform(pa.Table.from_batches(buffer)).to_batches()

    return rows.mapInArrow(process_partition, schema)
