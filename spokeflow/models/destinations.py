"""Destination prediction from a ride's start station and start time.

A route's score is proportional to its share of the start station's rides, adjusted by two lift
factors (observed over expected rides) for the period of the week: one for the destination across all
start stations, and one for the route itself. Both factors are shrunk towards 1 for small samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from spokeflow.models.calendar import PERIODS, first_test_day, period_of_week
from spokeflow.operators.trips import END, PAIR, START, complete_trips, dated_trips
from spokeflow.plans.joins import lookup_join
from spokeflow.plans.lineage import materialize
from spokeflow.plans.ranking import top_per_group

# Smoothing priors: the expected ride counts at which the destination and route lifts are shrunk halfway to 1.
DESTINATION_PRIOR = 5
ROUTE_PRIOR = 20


def destination_prediction(trips: DataFrame, top_k: int = 3) -> DataFrame:
    """Predict destinations (``guesses``) for the last week's rides, training on the earlier weeks.

    Rides from start stations not seen in training are dropped.
    """
    rides = dated_trips(complete_trips(trips)).withColumn(
        "period", period_of_week("start_date")
    )
    is_test = col("ride_day") >= first_test_day(trips)
    predictions = predict_top_destinations(rides.filter(~is_test), top_k)
    return lookup_join(
        rides.filter(is_test), predictions, [START, "period"], "inner"
    ).select("rental_id", *PAIR, "guesses")


def predict_top_destinations(rides: DataFrame, top_k: int) -> DataFrame:
    """Return up to ``top_k`` destinations per start station and ``period`` as ``guesses``, most likely first."""
    period_counts_sql = ", ".join(
        f"'{period}', count_if(period = '{period}')" for period in PERIODS
    )
    routes = rides.groupBy(*PAIR).agg(
        count("*").alias("ride_count"), expr(f"map({period_counts_sql}) AS by_period")
    )
    counts = materialize(routes).selectExpr(
        *PAIR, "ride_count", "explode(by_period) AS (period, observed)"
    )
    shares = counts.groupBy(START, "period").agg(
        expr("sum(observed) / sum(ride_count) AS period_share")
    )
    counts = lookup_join(counts, shares, [START, "period"]).withColumn(
        "expected", expr("ride_count * period_share")
    )
    destination_lift = counts.groupBy(END, "period").agg(
        expr(
            f"round((sum(observed) + {DESTINATION_PRIOR}) / (sum(expected) + {DESTINATION_PRIOR}), 6) AS draw"
        )
    )
    score = expr(
        f"ride_count * draw * (observed + {ROUTE_PRIOR}) / (expected * draw + {ROUTE_PRIOR})"
    )
    return (
        top_per_group(
            lookup_join(counts, destination_lift, [END, "period"]),
            [START, "period"],
            [score.desc(), END],
            top_k,
        )
        .groupBy(START, "period")
        .agg(expr(f"sort_array(collect_list(struct(place, {END}))).{END} AS guesses"))
    )
