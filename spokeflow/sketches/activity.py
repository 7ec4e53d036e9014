"""Approximate distinct counts of active routes and bikes over any period, from compact daily summaries.

The summaries are theta sketches. They retain the smallest hashes seen, so estimates are unaffected
by duplicate rows or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from spokeflow.functions.times import week_start
from spokeflow.operators.trips import END, START, dated_trips
from spokeflow.sketches.merging import task_group

# 2^14 hashes per sketch: exact up to that cardinality, with a standard error of 0.8% above it.
LOG_SKETCH_SIZE = 14


def daily_summaries(trips: DataFrame) -> DataFrame:
    """Return one row per ``ride_day`` with its ``ride_count`` and sketches of its ``routes`` and ``bikes``."""
    route_hash = expr(
        f"if({START} IS NULL OR {END} IS NULL, NULL, xxhash64({START}, {END}))"
    )
    partial_sketches = (
        dated_trips(trips)
        .withColumns({"task_group": task_group(), "route": route_hash})
        .groupBy("ride_day", "task_group")
        .agg(
            count("*").alias("ride_count"),
            theta_sketch_agg("route", LOG_SKETCH_SIZE).alias("routes"),
            theta_sketch_agg("bike_id", LOG_SKETCH_SIZE).alias("bikes"),
        )
    )
    return partial_sketches.groupBy("ride_day").agg(*_sketch_merge_aggregates())


def period_estimates(summaries: DataFrame) -> DataFrame:
    """Roll up ``daily_summaries`` to ride counts and distinct route and bike estimates at 'day', 'week' and 'all' grain."""
    return (
        summaries.withColumn("week", week_start("ride_day"))
        .selectExpr(
            "*",
            "explode(map('day', ride_day, 'week', week, 'all', NULL)) AS (grain, period_start)",
        )
        .groupBy("grain", "period_start")
        .agg(*_sketch_merge_aggregates())
        .select(
            "grain",
            "period_start",
            "ride_count",
            theta_sketch_estimate("routes").alias("route_estimate"),
            theta_sketch_estimate("bikes").alias("bike_estimate"),
        )
    )


def _sketch_merge_aggregates() -> list[Column]:
    sketches = (
        theta_union_agg(name, LOG_SKETCH_SIZE).alias(name)
        for name in ("routes", "bikes")
    )
    return [F.sum("ride_count").alias("ride_count"), *sketches]
