"""Detect station outages: periods with no departures despite expected demand, e.g. when a station is empty or broken.

Hours are bucketed into 48 slots by hour of day and weekday or weekend. A station's expected demand in an hour is its
usual share for that slot times the network-wide departures, so bad weather does not cause false positives. Gaps are
never exploded into hourly rows. Instead, network departures are summed cumulatively per slot, and the lost rides for
a gap of any length are estimated from the difference between the running totals at its boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
)

from spokeflow.functions.times import MICROS_PER_SECOND, from_epoch_micros
from spokeflow.operators.trips import START, current_rentals
from spokeflow.plans.joins import lookup_join
from spokeflow.plans.lineage import materialize, materialize_and_measure
from spokeflow.plans.running import LastNonNull, RunningSum, with_running_columns

MIN_LOST_RIDES = 5
# Network totals take under a kilobyte per clock hour, regardless of the number of rides and stations.
MAX_BROADCAST_HOURS = 5 * 366 * 24

_SLOTS = range(48)
# Hours are counted from the Unix epoch (1970-01-01), which was a Thursday.
_SLOT = "int(pmod(hour, 24)) + if(pmod(hour + 3 * 24, 7 * 24) >= 5 * 24, 24, 0)"


def station_outages(
    trips: DataFrame, min_lost_rides: float = MIN_LOST_RIDES
) -> DataFrame:
    """Return the gaps in each station's hourly departures with at least ``min_lost_rides`` estimated lost rides.

    Rentals are deduplicated to their latest version. A gap that extends to the end of the data is flagged ``ongoing``.
    """
    epoch_hour = expr("24L * unix_date(to_date(start_date)) + hour(start_date) AS hour")
    hourly_departures, max_hour = materialize_and_measure(
        current_rentals(trips)
        .filter(f"{START} IS NOT NULL AND start_date IS NOT NULL")
        .groupBy(col(START).alias("station_id"), epoch_hour)
        .agg(count("*").alias("rides")),
        coalesce(F.max("hour"), lit(0)),
    )
    # Add a zero-ride sentinel row per station after the last hour to close any ongoing gaps.
    sentinels = (
        hourly_departures.select("station_id")
        .distinct()
        .selectExpr("*", f"{max_hour + 1}L AS hour", "0L AS rides")
    )
    hours = hourly_departures.union(sentinels).withColumn("slot", expr(_SLOT))
    intervals = with_running_columns(
        hours.select("station_id", "hour"),
        ["station_id"],
        ["hour"],
        last=LastNonNull("hour"),
    )

    network = _cumulative_departures(hours)
    slot_totals, hour_count = network.agg(max_by("through", "hour"), count("*")).first()
    shares = _station_departure_shares(hours, slot_totals or [0 for _ in _SLOTS])
    lost_rides_expr = "aggregate(shares, 0D, (rides, s) -> rides + s.share * (before[s.slot] - through[s.slot]))"
    return (
        _add_demand_columns(
            intervals.filter("hour > last + 1"), shares, network, hour_count
        )
        .withColumn("lost_rides", expr(lost_rides_expr))
        .filter(F.round("lost_rides", 6) >= min_lost_rides)
        .select(
            "station_id",
            from_epoch_micros((col("last") + 1) * (3600 * MICROS_PER_SECOND)).alias(
                "silent_from"
            ),
            from_epoch_micros(col("hour") * (3600 * MICROS_PER_SECOND)).alias(
                "silent_until"
            ),
            "lost_rides",
            (col("hour") > max_hour).alias("ongoing"),
        )
    )


def _add_demand_columns(
    gaps: DataFrame, shares: DataFrame, network: DataFrame, hour_count: int
) -> DataFrame:
    """Join each gap to its station's ``shares`` and to the network's running totals at both boundaries.

    The totals are much wider than a gap row, so when they can be broadcast they are joined after the shuffle by
    station. Otherwise they are joined first, because carrying the shares through two more shuffles would cost even more.
    """

    def join_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
        df = lookup_join(df, totals.select("hour", "before"), ["hour"])
        return lookup_join(df, totals.selectExpr("hour AS last", "through"), ["last"])

    if hour_count <= MAX_BROADCAST_HOURS:
        return join_totals(
            lookup_join(gaps, shares, ["station_id"]), broadcast(network)
        )
    return lookup_join(join_totals(gaps, network), shares, ["station_id"])


def _cumulative_departures(hours: DataFrame) -> DataFrame:
    """Return cumulative network departures per slot, excluding (``before``) and including (``through``) each input hour."""
    network = hours.groupBy("hour", "slot").agg(F.sum("rides").alias("rides"))
    slot_exprs = [f"if(slot = {slot}, rides, 0)" for slot in _SLOTS]
    running_totals = with_running_columns(
        network,
        [],
        ["hour"],
        **{f"sum_{slot}": RunningSum(slot_exprs[slot]) for slot in _SLOTS},
    )
    through = array(*(f"sum_{slot}" for slot in _SLOTS))
    before = expr(
        "transform(through, (total, s) -> total - if(s = slot, rides, 0)) AS before"
    )
    return materialize(
        running_totals.withColumn("through", through).select("hour", "through", before)
    )


def _station_departure_shares(hours: DataFrame, slot_totals: list[int]) -> DataFrame:
    """Return each station's share of network departures per slot, omitting slots where it has no departures."""
    slot_departures = (
        hours.filter("rides > 0")
        .groupBy("station_id", "slot")
        .agg(F.sum("rides").alias("rides"))
    )
    share = struct(
        "slot", (col("rides") / lit(slot_totals)[col("slot")]).alias("share")
    )
    return slot_departures.groupBy("station_id").agg(
        sort_array(collect_list(share)).alias("shares")
    )
