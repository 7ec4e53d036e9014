"""Streaming sinks that write to output tables without losing or duplicating rows on restart."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from spokeflow.plans.ranking import max_row_per_group
from spokeflow.sources.locations import Location
from spokeflow.sources.tables import KeyedTable


@dataclass(frozen=True)
class StreamingJob:
    """Stream writers ready to start with any trigger, and a callable that reads their current result."""

    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]


def latest_rows_table(
    location: Location,
    schema: str,
    keys: Sequence[str],
    keep: str = "true",
    **aggregates: Column,
) -> KeyedTable:
    """Return a table that keeps the latest row per key by ``batch_id``, if it satisfies the ``keep`` predicate.

    Columns named in ``aggregates`` are instead aggregated over all rows for the key, so batches can write deltas.
    """

    def get_latest_rows(df: DataFrame) -> DataFrame:
        value_cols = df.drop(*keys, "batch_id", *aggregates).columns
        agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
        return max_row_per_group(
            df, keys, ["batch_id", *value_cols], *agg_exprs
        ).filter(keep)

    return KeyedTable(location, f"{schema}, batch_id bigint", keys, get_latest_rows)


def merging_writer(
    updates_df: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Return a writer that applies ``transform`` to each micro-batch of updates and merges the result into ``table``.

    The checkpoint is stored in the table directory because their batch IDs must stay in sync.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.applied_batches():
            # Spark commits state only when a batch is evaluated, so an already applied batch must still run.
            batch_df.write.format("noop").mode("append").save()
        else:
            transformed_df = transform(_in_session(table.location.spark, batch_df))
            table.merge(
                transformed_df.withColumn("batch_id", lit(batch_id).cast("bigint")),
                batch_id,
            )

    checkpoint = table.location / "_checkpoint"
    return (
        updates_df.writeStream.outputMode("update")
        .foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint.path)
    )


def appending_writer(df: DataFrame, location: Location) -> DataStreamWriter:
    """Return a writer that appends to a Parquet directory. The sink's metadata log hides uncommitted files."""
    checkpoint = location / "_checkpoint"
    return df.writeStream.format("parquet").options(
        path=location.path, checkpointLocation=checkpoint.path
    )


def _in_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to the ``spark`` session through a union with an empty DataFrame.

    A stateful stream disables adaptive query execution in its own session, so joins there cannot split skewed keys.
    """
    return (
        spark.range(0).limit(0).select().unionByName(batch_df, allowMissingColumns=True)
    )
