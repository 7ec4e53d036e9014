"""Compute exact percentiles without holding a group's values in memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from spokeflow.plans.running import GroupSum, RunningSum, with_running_columns


def count_frequencies(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each value per group as ``frequency``."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))


def exact_percentiles(
    frequencies: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Return ``value_count`` and one column per entry of ``fractions`` for each group in a ``count_frequencies`` result.

    Percentile p is the value at zero-based position p(n - 1) of the n sorted values. Fractional
    positions are interpolated linearly, or take the lower value if ``interpolate`` is false.
    """

    def percentile(fraction: float) -> Column:
        position = f"{fraction}D * (value_count - 1)"
        lower, upper = (
            f"min(if(_up_to > {round_fn}({position}), {value_col}, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return expr(
            f"{lower} + (double({upper}) - {lower}) * ({position} % 1)"
            if interpolate
            else lower
        )

    cumulative = with_running_columns(
        frequencies,
        keys,
        [value_col],
        _up_to=RunningSum("frequency"),
        value_count=GroupSum("frequency"),
    )
    return cumulative.groupBy(*keys, "value_count").agg(
        *(percentile(fraction).alias(name) for name, fraction in fractions.items())
    )
