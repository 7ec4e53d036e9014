"""Select the top rows of each group without shuffling the whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the lexicographic maximum of ``columns`` per key, with nulls lowest, plus any extra ``aggregates``."""
    aggregated = df.groupBy(*keys).agg(
        F.max(struct(*columns)).alias("_best"), *aggregates
    )
    return aggregated.select(*keys, "_best.*", *aggregated.columns[len(keys) + 1 :])


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order_by``, with a 1-based row number in ``place``.

    Spark also applies the limit in each map task, so a hot key sends few rows into the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
