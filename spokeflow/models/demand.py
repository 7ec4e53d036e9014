"""Week-ahead forecasts of daily departures per station.

The network total for each day of the week is extrapolated from all earlier weeks. It is allocated to
stations by their historical share, learnt separately for weekdays and weekends. Both steps give more
weight to recent days.
"""

from __future__ import annotations

import math
import statistics
from collections.abc import Mapping
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    create_map,
    datediff,
    explode,
    expr,
    lit,
    try_divide,
)

from spokeflow.functions.times import is_weekend
from spokeflow.models.calendar import first_test_day
from spokeflow.operators.trips import START, dated_trips
from spokeflow.plans.lineage import materialize

HALF_LIFE_DAYS = 21
# The current growth rate is damped by this factor for each week back, which keeps compound growth bounded.
TREND_DAMPING = 0.9

_WEEK = timedelta(7)


def backtest(trips: DataFrame) -> DataFrame:
    """Forecast the last week from the days before it, for every station with a departure before the cutoff.

    ``baseline_departures`` is the seasonal naive baseline: the count from seven days earlier.
    """
    cutoff = first_test_day(trips)
    daily = materialize(
        dated_trips(trips)
        .filter(f"{START} IS NOT NULL")
        .groupBy(START, "ride_day")
        .agg(count("*").alias("rides"))
    )
    # Integer weights keep the sums exact regardless of row order.
    weighted_rides_sql = f"if(lead_days < 0, rides * ceil(4096 * pow(2, lead_days / {HALF_LIFE_DAYS})), 0)"
    daily = daily.withColumn(
        "lead_days", datediff("ride_day", lit(cutoff))
    ).withColumns(
        {"weighted": expr(weighted_rides_sql), "weekend": is_weekend("ride_day")}
    )
    station_stats = daily.groupBy(START).agg(
        F.min("lead_days").alias("first_lead"),
        expr("sum(if(weekend, 0, weighted)) AS on_weekdays"),
        expr("sum(if(weekend, weighted, 0)) AS at_weekends"),
        expr(
            "map_from_entries(collect_list(if(lead_days >= -7, struct(ride_day, rides), NULL))) AS fortnight"
        ),
    )
    return (
        station_stats.filter("first_lead < 0")
        .select(
            "*",
            explode(_rides_per_weight(daily.filter("lead_days < 0"), cutoff)).alias(
                "forecast_day", "scale"
            ),
        )
        .select(
            START,
            "forecast_day",
            expr("coalesce(fortnight[forecast_day], 0) AS actual_departures"),
            expr(
                "scale * if(weekday(forecast_day) >= 5, at_weekends, on_weekdays) AS predicted_departures"
            ),
            expr(
                "coalesce(fortnight[date_sub(forecast_day, 7)], 0) AS baseline_departures"
            ),
        )
    )


def backtest_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the forecast and the baseline, and their ratio."""
    errors = forecast.selectExpr(
        "sum(abs(predicted_departures - actual_departures)) AS forecast_error",
        "sum(abs(baseline_departures - actual_departures)) AS baseline_error",
    )
    return errors.withColumn(
        "error_ratio", try_divide("forecast_error", "baseline_error")
    )


def _rides_per_weight(history: DataFrame, cutoff: date) -> Column:
    """Build a map from each forecast day to the factor that scales a station's weighted rides to its forecast."""
    daily_rows = (
        history.groupBy("ride_day", "weekend")
        .agg(F.sum("rides"), F.sum("weighted"))
        .collect()
    )
    totals = {day: rides for day, _, rides, _ in daily_rows}
    entries = []
    for day in (cutoff + timedelta(lead) for lead in range(7)):
        total_weight = sum(
            weighted
            for _, weekend, _, weighted in daily_rows
            if weekend == (day.weekday() >= 5)
        )
        entries += [
            lit(day),
            lit(
                _forecast_network_total(totals, day) / total_weight
                if total_weight
                else 0.0
            ),
        ]
    return create_map(*entries)


def _forecast_network_total(totals: Mapping[date, int], day: date) -> float:
    """Return the trend-adjusted, recency-weighted mean of the same weekday in all earlier weeks."""
    weeks_back = range(1, (day - min(totals)) // _WEEK + 1)
    if not weeks_back:
        return statistics.fmean(totals.values())
    weekly_growth = _weekly_log_growth(totals)
    cumulative_growth = accumulate(
        weekly_growth * TREND_DAMPING ** (weeks - 1) for weeks in weeks_back
    )
    return statistics.fmean(
        [
            totals.get(day - weeks * _WEEK, 0) * math.exp(growth)
            for weeks, growth in zip(weeks_back, cumulative_growth)
        ],
        [_recency_weight(weeks * _WEEK) for weeks in weeks_back],
    )


def _weekly_log_growth(totals: Mapping[date, int]) -> float:
    """Return the recency-weighted median of week-over-week log growth.

    A zero-growth prior with weight 1 stabilises the estimate when there are few days of data.
    """
    last_day = max(totals)
    weighted_rates = [(0.0, 1.0)] + [
        (math.log(rides / totals[day - _WEEK]), _recency_weight(last_day - day))
        for day, rides in totals.items()
        if day - _WEEK in totals
    ]
    weighted_rates.sort()
    cum_weights = list(accumulate(weight for _, weight in weighted_rates))
    return next(
        rate
        for (rate, _), cum_weight in zip(weighted_rates, cum_weights)
        if 2 * cum_weight >= cum_weights[-1]
    )


def _recency_weight(age: timedelta) -> float:
    return 0.5 ** (age.days / HALF_LIFE_DAYS)
