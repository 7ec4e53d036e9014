"""Adjust route counts to account for trips that are missing one of their two station ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from spokeflow.operators.routes import count_per_pair
from spokeflow.operators.trips import END, PAIR, START, complete_trips
from spokeflow.plans.joins import RepeatedJoin, lookup_join
from spokeflow.plans.lineage import materialize, release

# Iterations within a query reuse the matrix shuffles; only the factors are exchanged between iterations.
_ITERATIONS_PER_QUERY = 4


def route_matrix_balancing(trips: DataFrame, iterations: int = 20) -> DataFrame:
    """Scale route counts to each station's total departures and arrivals by iterative proportional fitting.

    Each iteration scales origins and then destinations, so arrivals match exactly. The matrix is never
    rewritten: each cell is its original count times an origin factor and a destination factor.
    """
    if iterations < 1:
        raise ValueError("Balancing takes at least one iteration")
    counts = materialize(count_per_pair(trips))
    departures = _marginal_totals(counts, START, END)
    arrivals = _marginal_totals(counts, END, START)
    arrival_scale = (
        departures.agg(F.sum("target")).scalar()
        / arrivals.agg(F.sum("target")).scalar()
    )
    cells = lookup_join(
        complete_trips(counts), departures.toDF(START, "start_target"), [START]
    )
    cells = lookup_join(
        cells,
        arrivals.select(END, (col("target") * arrival_scale).alias("end_target")),
        [END],
    )
    cells = materialize(cells)
    start_join = RepeatedJoin(cells, START)
    end_join = RepeatedJoin(cells, END)

    checkpoint = end_factors = (
        cells.select(END).distinct().withColumn("end_factor", lit(1.0))
    )
    for remaining in range(iterations, 0, -1):
        if remaining % _ITERATIONS_PER_QUERY == 1 and remaining < iterations:
            end_factors = materialize(end_factors)
            release(checkpoint)
            checkpoint = end_factors
        start_factors = (
            end_join.to(end_factors)
            .groupBy(START)
            .agg(
                expr("max(start_target) / sum(ride_count * end_factor) AS start_factor")
            )
        )
        end_factors = (
            start_join.to(start_factors)
            .groupBy(END)
            .agg(expr("max(end_target) / sum(ride_count * start_factor) AS end_factor"))
        )
    with_factors = lookup_join(
        lookup_join(cells, start_factors, [START]), end_factors, [END]
    )
    return with_factors.selectExpr(
        *PAIR, "ride_count", "ride_count * start_factor * end_factor AS balanced_rides"
    )


def _marginal_totals(
    counts: DataFrame, endpoint: str, other_endpoint: str
) -> DataFrame:
    """Sum trips per ``endpoint`` station, keeping stations with at least one complete route at that endpoint."""
    return (
        counts.filter(f"{endpoint} IS NOT NULL")
        .groupBy(endpoint)
        .agg(
            F.sum("ride_count").alias("target"),
            count(other_endpoint).alias("route_count"),
        )
        .filter("route_count > 0")
        .drop("route_count")
    )
