"""Unsupervised anomaly scoring of rentals for theft, misuse and dock faults.

Each rental is checked against a set of rules. A rule is weighted by how rarely it matches in the
input: one that matches a thousandth of all rentals contributes about ten bits. Small terms for an
unusual pace and an unusual hour break ties between rentals that match the same rules or none.
Rentals are deduplicated to their latest version, so redelivered records do not affect the scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, expr, struct

from spokeflow.operators.endpoints import with_distance
from spokeflow.operators.stations import station_points
from spokeflow.operators.trips import END, PAIR, START, current_rentals
from spokeflow.plans.joins import lookup_join
from spokeflow.plans.lineage import materialize, materialize_and_measure
from spokeflow.plans.percentiles import exact_percentiles, count_frequencies
from spokeflow.plans.running import (
    GroupSum,
    LastNonNull,
    RunningSum,
    with_running_columns,
)
from spokeflow.quality.audit import ROW_DEFECTS


@dataclass(frozen=True)
class AnomalyRule:
    """A named rule with a suspected cause and a SQL predicate over the output of ``_add_context_features``."""

    name: str
    suspicion: str
    test: str


_UNFINISHED = f"{END} IS NULL AND end_date IS NULL"
_PAUSE = "start_date - before.end_date"

ANOMALY_RULES = (
    AnomalyRule("never_docked", "theft", _UNFINISHED),
    AnomalyRule("bike_never_seen_again", "theft", f"{_UNFINISHED} AND is_last_of_bike"),
    AnomalyRule("kept_for_half_a_day", "theft", "duration > 12 * 3600"),
    AnomalyRule("slow_for_route", "misuse", "slowness > 3"),
    AnomalyRule("very_slow_for_route", "misuse", "slowness > 6"),
    AnomalyRule(
        "long_ride_at_night",
        "misuse",
        "hour(start_date) BETWEEN 1 AND 4 AND duration > 3600",
    ),
    AnomalyRule(
        "faster_than_a_bicycle",
        "misuse",
        "duration > 0 AND 3600 * distance_km > 40D * duration",
    ),
    AnomalyRule(
        "docked_again_at_once",
        "dock_fault",
        f"{START} = {END} AND duration BETWEEN 0 AND 60",
    ),
    AnomalyRule(
        "ends_before_it_starts",
        "dock_fault",
        f"{ROW_DEFECTS['reversed_rows']} OR duration < 0",
    ),
    AnomalyRule(
        "billed_time_disagrees", "dock_fault", ROW_DEFECTS["duration_mismatch_rows"]
    ),
    AnomalyRule("bike_still_in_use", "dock_fault", f"{_PAUSE} < INTERVAL -1 MINUTE"),
    AnomalyRule(
        "bike_jumped",
        "dock_fault",
        f"{START} != before.{END} AND abs({_PAUSE}) < INTERVAL 10 MINUTES",
    ),
)

# Prior standard deviation of log duration. Estimates for routes with few rides are shrunk towards it.
TYPICAL_SPREAD = 0.35
_PRIOR_RIDES = 10
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_PACE_WEIGHT, _HOUR_WEIGHT = 0.5, 0.25


def ride_anomaly_scores(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute an anomaly ``score`` for each rental.

    ``signs`` lists the matched rules, rarest first, and ``suspicion`` is the rarest one's suspected cause.
    """
    rule_exprs = (
        f"coalesce({rule.test}, false) AS {rule.name}" for rule in ANOMALY_RULES
    )
    rule_counts = (count_if(rule.name).alias(rule.name) for rule in ANOMALY_RULES)
    hour_counts = array(
        *(expr(f"count_if(hour(start_date) = {hour})") for hour in range(24))
    ).alias("hours")
    flagged, counts = materialize_and_measure(
        _add_context_features(trips, stations).selectExpr(
            "rental_id", "bike_id", *PAIR, "start_date", "slowness", *rule_exprs
        ),
        struct(F.count("*").alias("rentals"), hour_counts, *rule_counts),
    )
    rules_by_rarity = sorted(ANOMALY_RULES, key=lambda rule: counts[rule.name])
    rule_bits = {
        rule: math.log2((counts["rentals"] + 2) / (counts[rule.name] + 1))
        for rule in ANOMALY_RULES
    }
    hour_bits = ", ".join(
        f"{math.log2((counts['rentals'] + 2) / (count + 1))}D"
        for count in counts["hours"]
    )
    score_sql = " + ".join(
        [
            *(f"if({rule.name}, {rule_bits[rule]}D, 0D)" for rule in ANOMALY_RULES),
            f"{_PACE_WEIGHT}D * coalesce(log2(1 + slowness * slowness), 0D)",
            f"{_HOUR_WEIGHT}D * coalesce(get(array({hour_bits}), hour(start_date)), 0D)",
        ]
    )
    suspicions_sql = ", ".join(
        f"if({rule.name}, '{rule.suspicion}', NULL)" for rule in rules_by_rarity
    )
    rule_names_sql = ", ".join(
        f"if({rule.name}, '{rule.name}', NULL)" for rule in rules_by_rarity
    )
    return flagged.selectExpr(
        "rental_id",
        "bike_id",
        *PAIR,
        "start_date",
        f"{score_sql} AS score",
        f"coalesce({suspicions_sql}, 'none') AS suspicion",
        f"array_compact(array({rule_names_sql})) AS signs",
    )


def _add_context_features(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Add route distance, ``slowness`` (a robust z-score of log duration) and bike history to each rental."""
    rentals = materialize(current_rentals(trips, "duration"))
    # A rental with a null bike ID or start date has no history, so it gets its own group key.
    with_history = with_running_columns(
        rentals.withColumn(
            "loner", expr("if(bike_id IS NULL OR start_date IS NULL, rental_id, NULL)")
        ),
        ["bike_id", "loner"],
        ["start_date", "rental_id"],
        before=LastNonNull(f"struct({END}, end_date)"),
        position=RunningSum("1"),
        bike_rentals=GroupSum("1"),
    )
    enriched = with_distance(with_history, station_points(stations))
    return lookup_join(enriched, _route_baselines(rentals), PAIR).selectExpr(
        "*",
        "(ln(duration) - usual_log) / log_spread AS slowness",
        "loner IS NULL AND position = bike_rentals AS is_last_of_bike",
    )


def _route_baselines(rentals: DataFrame) -> DataFrame:
    """Estimate the median and spread of log duration per route, using quartiles for robustness to outliers."""
    duration_counts = count_frequencies(
        rentals.filter("duration >= 60"), PAIR, "duration"
    )
    quartiles = {"low": 0.25, "median": 0.5, "high": 0.75}
    sum_squares_sql = f"value_count * pow(ln(high / low) / {_NORMAL_IQR}D, 2) + {_PRIOR_RIDES * TYPICAL_SPREAD**2}D"
    return exact_percentiles(
        duration_counts, PAIR, "duration", quartiles, interpolate=False
    ).selectExpr(
        *PAIR,
        "ln(median) AS usual_log",
        f"sqrt(({sum_squares_sql}) / (value_count + {_PRIOR_RIDES})) AS log_spread",
    )
