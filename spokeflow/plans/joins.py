"""Join a large fact table to a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

# A few tens of megabytes in memory for the narrow lookup tables used by iterative jobs.
MAX_BROADCAST_ROWS = 500_000
MAX_ROWS_PER_KEY = 1_000_000


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``lookup`` to ``facts`` using a null-safe join on ``keys``.

    There is no broadcast hint because every lookup here grows with the data. Spark broadcasts lookups
    below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles larger ones.

    The null-safe condition also protects that shuffle from hot keys. Adaptive query execution
    splits a skewed partition only if neither input nor the output shares its partitioning with an
    aggregation, and a null-safe join always partitions by its own derived expressions.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return facts.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(lookup: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow lookup whose size Spark cannot estimate, if the caller's row count is small enough."""
    return broadcast(lookup) if max_rows <= MAX_BROADCAST_ROWS else lookup


class RepeatedJoin:
    """Inner-join one materialized table to a series of lookups, each produced by grouping on ``key``.

    These lookups are already partitioned by the join key, and the joins in one query reuse a single shuffle
    of the table, so no join adds a shuffle of its own. Spark cannot split a hot key in that plan, so rows
    are counted per key first, falling back to ``lookup_join`` if any key has too many rows for one task.
    """

    def __init__(self, facts: DataFrame, key: str):
        self._facts, self._key = facts, key
        self._has_hot_key = (
            not facts.groupBy(key)
            .count()
            .filter(col("count") > MAX_ROWS_PER_KEY)
            .isEmpty()
        )

    def to(self, lookup: DataFrame) -> DataFrame:
        if self._has_hot_key:
            return lookup_join(self._facts, lookup, [self._key], "inner")
        return self._facts.join(lookup.hint("shuffle_hash"), self._key)
