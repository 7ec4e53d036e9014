"""Streaming jobs that track station activity from dock events in arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, to_date, window

from spokeflow.functions.times import (
    MICROS_PER_SECOND,
    arrived_within,
    as_instant,
    from_instant,
)
from spokeflow.sources.locations import Location
from spokeflow.sources.tables import KeyedTable
from spokeflow.streaming.deduplication import deduplicate_stream
from spokeflow.streaming.sinks import StreamingJob, latest_rows_table, merging_writer

# Events received more than this many hours after their event time are dropped.
MAX_LATENESS_HOURS = 6

_WINDOW_MINUTES = 60
_SLIDE_MINUTES = 15
# Short enough that even isolated movements use less state, on average, than with one row per window.
_BLOCK_MINUTES = 120

_ALERTS_SCHEMA = "station_id bigint, window_start timestamp_ntz, undocks bigint, docks bigint, net_loss bigint"
_SESSIONS_SCHEMA = "station_id bigint, spell_start timestamp_ntz, spell_end timestamp_ntz, undocks bigint, docks bigint"


def station_drain(
    events: DataFrame, output: Location, min_loss: int = 2
) -> StreamingJob:
    """Maintain ``alerts``: one-hour windows (15-minute slide) in which a station lost at least ``min_loss`` bikes.

    An alert is emitted as soon as the threshold is reached, and retracted if late dock events offset the loss.
    """
    windows_df = (
        _sliding_window_counts(_deduplicate_on_time_movements(events))
        # A window with fewer undocks has never triggered an alert, so there is nothing to write or retract.
        .filter(col("undocks") >= min_loss).withColumn(
            "net_loss", expr("undocks - docks")
        )
    )
    table = latest_rows_table(
        output / "alerts",
        _ALERTS_SCHEMA,
        ["station_id", "window_start"],
        f"net_loss >= {min_loss}",
    )
    return StreamingJob(
        [merging_writer(windows_df, table)], lambda: table.read().drop("batch_id")
    )


def busy_spells(
    events: DataFrame, output: Location, max_gap_seconds: int = 600
) -> StreamingJob:
    """Maintain ``spells``: each station's open and closed activity sessions, split at gaps over ``max_gap_seconds``.

    ``session_window`` would not emit a session until the watermark passes it. Instead, each batch writes
    session fragments, which the table merges with its existing sessions.
    """

    def build_session_fragments(movements_df: DataFrame) -> DataFrame:
        # Movements in the same gap-length tumbling window always share a session, which bounds rows per busy station.
        return (
            movements_df.withColumn("event_time", from_instant("instant"))
            .groupBy("station_id", window("instant", f"{max_gap_seconds} seconds"))
            .agg(
                F.min("event_time").alias("spell_start"),
                F.max("event_time").alias("spell_end"),
                expr("count_if(is_undock) AS undocks"),
                expr("count_if(NOT is_undock) AS docks"),
            )
        )

    merge_sessions = partial(fuse_spells, max_gap_seconds=max_gap_seconds)
    table = KeyedTable(
        output / "spells", _SESSIONS_SCHEMA, ["station_id"], merge_sessions
    )
    return StreamingJob(
        [
            merging_writer(
                _deduplicate_on_time_movements(events), table, build_session_fragments
            )
        ],
        table.read,
    )


def fuse_spells(fragments: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge each station's session fragments that overlap or are at most ``max_gap_seconds`` apart.

    Fragments are merged per day first to reduce skew. This spreads a busy station across many tasks and leaves at
    most one session per gap-length interval, regardless of the number of input fragments.
    """
    daily_df = _merge_session_fragments(
        fragments.withColumn("day", to_date("spell_start")),
        ["station_id", "day"],
        max_gap_seconds,
    )
    return _merge_session_fragments(daily_df, ["station_id"], max_gap_seconds)


def _merge_session_fragments(
    fragments: DataFrame, keys: list[str], max_gap_seconds: int
) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy("spell_start", "spell_end")
    gap = col("spell_start") - F.max("spell_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn(
            "opens_spell", gap > expr(f"INTERVAL {max_gap_seconds} SECONDS")
        )
        .withColumn("spell", count_if("opens_spell").over(window_spec))
        .groupBy(*keys, "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("undocks").alias("undocks"),
            F.sum("docks").alias("docks"),
        )
        .drop("spell")
    )


def _sliding_window_counts(movements_df: DataFrame) -> DataFrame:
    """Count ``undocks`` and ``docks`` per station in the one-hour sliding window beginning at each ``window_start``.

    Every state row has a read, write and eviction cost. Windows that start in the same time block therefore share
    one state row, with two counters per window, and are unpivoted into separate rows only on output.
    """
    offsets = range(0, _BLOCK_MINUTES, _SLIDE_MINUTES)
    block_window = window(
        "instant",
        f"{offsets[-1] + _WINDOW_MINUTES} minutes",
        f"{_BLOCK_MINUTES} minutes",
    )
    minute_in_block = expr(
        f"(unix_micros(instant) - unix_micros(block.start)) div {60 * MICROS_PER_SECOND}"
    )
    count_exprs = (
        expr(
            f"count_if({condition} AND minute >= {offset} AND minute < {offset + _WINDOW_MINUTES}) AS {name}_{offset}"
        )
        for offset in offsets
        for name, condition in (("undocks", "is_undock"), ("docks", "NOT is_undock"))
    )
    stack_args = ", ".join(
        f"start + INTERVAL {offset} MINUTES, undocks_{offset}, docks_{offset}"
        for offset in offsets
    )
    return (
        movements_df.select("*", block_window.alias("block"))
        .withColumn("minute", minute_in_block)
        .groupBy("station_id", "block")
        .agg(*count_exprs)
        .withColumn("start", from_instant("block.start"))
        .selectExpr(
            "station_id",
            f"stack({len(offsets)}, {stack_args}) AS (window_start, undocks, docks)",
        )
    )


def _deduplicate_on_time_movements(events: DataFrame) -> DataFrame:
    """Deduplicate on-time undock and dock events. The watermark's extra second retains events at the lateness limit."""
    movements_df = (
        events.filter("kind IN ('undock', 'dock') AND station_id IS NOT NULL")
        .filter(arrived_within("event_time", "received_at", MAX_LATENESS_HOURS))
        .withColumn("instant", as_instant("event_time"))
        .selectExpr("event_id", "station_id", "kind = 'undock' AS is_undock", "instant")
    )
    return deduplicate_stream(
        movements_df, watermark=("instant", f"{MAX_LATENESS_HOURS} hours 1 second")
    )
