"""As-of joins that match each fact to the version of its key valid at the fact's timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from spokeflow.functions.times import epoch_micros
from spokeflow.plans.lineage import materialize_and_measure
from spokeflow.plans.running import (
    GroupSum,
    LastNonNull,
    RunningSum,
    with_running_columns,
)

VERSIONS_PER_BLOCK = 64

_MAX_MICROS = 2**63 - 1


class Timeline:
    """Version history for as-of joins. Expects one row per key and timestamp; a null timestamp sorts first.

    A plain range join compares a fact with every version of its key. This class indexes versions in a
    tree of blocks, traversed with one join per level, so each join compares a fact with at most
    ``VERSIONS_PER_BLOCK`` rows. If no key has more versions than that, there is only one level.
    """

    def __init__(self, versions: DataFrame, key: str, time_col: str, value_col: str):
        normalised = versions.select(
            col(key).alias("_key"),
            _to_micros(time_col).alias("_since"),
            col(value_col).alias("_value"),
        )
        ranked = with_running_columns(
            normalised.withColumn("_age", -col("_since")),
            ["_key"],
            ["_age"],
            _until=LastNonNull("_since"),
            _rank=RunningSum("1"),
            _versions=GroupSum("1"),
        )
        intervals, max_versions = materialize_and_measure(
            ranked.fillna({"_until": _MAX_MICROS}), F.max("_versions")
        )
        self._leaves = intervals.selectExpr(
            "_key", _parent_block_sql(VERSIONS_PER_BLOCK), "_since", "_until", "_value"
        )
        self._levels = []
        block_size = VERSIONS_PER_BLOCK
        while block_size < (max_versions or 0):
            self._levels.insert(0, _build_version_blocks(intervals, block_size))
            block_size *= VERSIONS_PER_BLOCK

    def join(self, facts: DataFrame, key: str, time_col: str, name: str) -> DataFrame:
        """Add the value as of ``time_col`` to ``facts`` as column ``name``; null before the key's first version."""
        # See lookup_join for why the condition is null-safe.
        join_condition = expr(
            f"{key} <=> _key AND _block = _parent AND _since <= _at AND _at < _until"
        )
        joined = facts.withColumns({"_at": _to_micros(time_col), "_block": lit(0)})
        for blocks in self._levels:
            joined = joined.join(blocks, join_condition, "left").selectExpr(
                *facts.columns, "_at", "nvl(_child, 0) AS _block"
            )
        return joined.join(self._leaves, join_condition, "left").select(
            *facts.columns, col("_value").alias(name)
        )


def _build_version_blocks(intervals: DataFrame, size: int) -> DataFrame:
    """Return the time range of each block of ``size`` versions, for keys with more than one such block."""
    return (
        intervals.filter(col("_versions") > size)
        .groupBy(
            "_key",
            expr(_parent_block_sql(size * VERSIONS_PER_BLOCK)),
            expr(f"(_rank - 1) div {size} AS _child"),
        )
        .agg(F.min("_since").alias("_since"), F.max("_until").alias("_until"))
    )


def _parent_block_sql(size: int) -> str:
    return f"(_rank - 1) div {size} AS _parent"


def _to_micros(time_col: str) -> Column:
    return coalesce(epoch_micros(time_col), lit(-_MAX_MICROS))
