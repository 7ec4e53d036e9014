"""Deduplication of redelivered rows in a stream."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from spokeflow.plans.chunks import map_chunks


def deduplicate_stream(
    stream: DataFrame, watermark: tuple[str, str] | None = None
) -> DataFrame:
    """Drop duplicate rows. With a watermark (column, delay), rows are evicted from state once it passes them.

    ``dropDuplicates`` shuffles every row of a stream, so a heavily duplicated row would skew one task.
    To avoid this, each task deduplicates locally before the shuffle.
    """
    locally_deduped = map_chunks(stream, _distinct_rows, stream.schema.simpleString())
    return (
        locally_deduped.withWatermark(*watermark) if watermark else locally_deduped
    ).dropDuplicates()


def _distinct_rows(rows: pa.Table) -> pa.Table:
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])
