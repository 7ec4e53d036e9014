"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's ``date_trunc``, ``timestampdiff`` and casts convert these values through the session time zone,
which shifts times that fall in a daylight saving gap. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
    weekday,
)

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_INSTANT_SHIFT_MICROS = 720_000 * 86_400 * MICROS_PER_SECOND


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds between two timestamp columns, negative if ``end`` precedes ``start``."""
    return expr(f"({end} - {start}) div {_MICROSECOND}")


def epoch_micros(column: str) -> Column:
    """Return the microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    return micros_between(_EPOCH, column)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to ``TIMESTAMP_NTZ``. Inverse of ``epoch_micros``."""
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def as_instant(column: str) -> Column:
    """Convert ``TIMESTAMP_NTZ`` to an instant (``TIMESTAMP``), as required for watermarks.

    The value is shifted forward by whole days because a stream's initial watermark drops everything up to 1970.
    """
    return timestamp_micros(epoch_micros(column) + _INSTANT_SHIFT_MICROS)


def from_instant(column: str) -> Column:
    """Convert a shifted instant back to ``TIMESTAMP_NTZ``. Inverse of ``as_instant``."""
    return from_epoch_micros(unix_micros(column) - _INSTANT_SHIFT_MICROS)


def week_start(column: str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(column), "week")


def is_weekend(column: str) -> Column:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return weekday(to_date(column)) >= 5


def arrived_within(event_time: str, arrival_time: str, hours: int) -> Column:
    """Check whether ``arrival_time`` is 0 to ``hours`` hours (inclusive) after ``event_time``. Never returns null."""
    delay = micros_between(event_time, arrival_time)
    return coalesce(delay.between(0, hours * 3600 * MICROS_PER_SECOND), lit(False))
