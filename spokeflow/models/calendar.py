"""The date-based train/test split and time-of-week buckets for distinct riding patterns."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date, when

from spokeflow.functions.times import is_weekend

PERIODS = ("weekend", "morning", "midday", "evening", "night")


def first_test_day(trips: DataFrame, days: int = 7) -> date:
    """Return the first day of a test window of ``days`` calendar days ending on the latest start date.

    If there are no start dates, the result is an arbitrary date.
    """
    (last_day,) = trips.agg(to_date(F.max("start_date"))).first()
    return (last_day or date(1970, 1, 1)) - timedelta(days - 1)


def period_of_week(column: str) -> Column:
    """Bucket a timestamp column into one of ``PERIODS``."""
    hour = F.hour(column)
    return (
        when(is_weekend(column), "weekend")
        .when(hour.between(5, 10), "morning")
        .when(hour.between(11, 14), "midday")
        .when(hour.between(15, 19), "evening")
        .otherwise("night")
    )
