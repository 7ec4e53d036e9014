"""Weighted PageRank centrality of stations in the route network."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from spokeflow.operators.routes import count_per_pair
from spokeflow.operators.trips import END, START, explode_endpoints, one_way_trips
from spokeflow.plans.joins import RepeatedJoin, lookup_join
from spokeflow.plans.lineage import materialize, materialize_and_measure, release

logger = logging.getLogger(__name__)

# Iterations within a query reuse one shuffle of the routes; only the scores are exchanged between iterations.
_STEPS_PER_QUERY = 8
# Momentum saves a third of the iterations when routes are bidirectional. It is disabled if it does not help.
_MOMENTUM = 0.25
# Floating-point error in a very large hub's weight never decays, so exclude it from the residual.
_RESIDUAL_SQL = "abs(weight - last_guess) - 1e-10 * weight"


def station_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank over one-way routes, weighted by trip count. Each ``score`` is accurate to ``tolerance``.

    Solves ``weight = 1 + damping * inflow``. Normalized to sum to 1, this equals PageRank with dangling nodes
    distributing their score to all stations, and avoids a global sum in each iteration. Each weight's
    relative error is bounded by the equation's maximum residual, and normalization at most doubles it.
    """
    routes = count_per_pair(one_way_trips(trips))
    departures = routes.groupBy(START).agg(F.sum("ride_count").alias("departures"))
    transitions = lookup_join(routes, departures, [START]).select(
        START, END, (damping * expr("ride_count / departures")).alias("share")
    )
    # Zero-weight self-loops retain stations with no arrivals and carry each station's previous estimates forward.
    self_loops = (
        explode_endpoints(routes)
        .distinct()
        .selectExpr(f"station_id AS {START}", f"station_id AS {END}", "0D AS share")
    )
    edges = materialize(transitions.unionByName(self_loops))
    edge_join = RepeatedJoin(edges, START)

    initial_guess = lit(1 / (1 - damping))
    state = edges.filter("share = 0").select(
        START, initial_guess.alias("guess"), initial_guess.alias("last_guess")
    )
    momentum, residual = _MOMENTUM, float("inf")
    while residual > tolerance / (2 + tolerance):
        previous_state = state
        for _ in range(_STEPS_PER_QUERY):
            state = _run_iteration(edge_join, state, momentum)
        expected_residual = residual * damping**_STEPS_PER_QUERY
        state, residual = materialize_and_measure(
            state, expr(f"coalesce(max({_RESIDUAL_SQL}), 0D)")
        )
        release(previous_state)
        logger.info("PageRank misfit is down to %.2g", residual)
        if residual > expected_residual:
            momentum = 0
    total_weight = state.agg(F.sum("weight")).scalar()
    return state.select(
        col(START).alias("station_id"), (col("weight") / total_weight).alias("score")
    )


def _run_iteration(
    edge_join: RepeatedJoin, state: DataFrame, momentum: float
) -> DataFrame:
    """Compute each ``weight`` from the current estimates, then apply momentum to get the next ``guess``."""
    weight = "(1 + sum(share * guess))"
    self_loop_template = "sum(if(share = 0, {}, 0D))"
    return (
        edge_join.to(state)
        .groupBy(col(END).alias(START))
        .agg(
            expr(f"{weight} AS weight"),
            expr(
                f"{weight} + {momentum}D * ({weight} - {self_loop_template.format('last_guess')}) AS guess"
            ),
            expr(f"{self_loop_template.format('guess')} AS last_guess"),
        )
    )
