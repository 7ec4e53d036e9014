"""Exact solver for a small transportation problem, run inside a single task."""

from __future__ import annotations

import numpy as np


def solve_min_cost_transport(
    supply: np.ndarray, demand: np.ndarray, cost: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost integer flow from each source to each sink, and the sources' dual prices.

    Total supply must equal total demand. Uses the successive shortest paths algorithm. At the final prices, each
    sink is served only by the sources with the minimum price plus cost.
    """
    remaining_demand = demand.copy()
    flow = np.zeros(cost.shape, np.int64)
    source_price = np.zeros(len(supply))
    sink_price = np.zeros(len(demand))
    for start in np.argsort(-supply, kind="stable"):
        remaining_supply = supply[start]
        while remaining_supply:
            forward, backward = _find_augmenting_path(
                start, remaining_demand, flow, cost, source_price, sink_price
            )
            target_sink = forward[0][1]
            amount = min(
                remaining_supply,
                remaining_demand[target_sink],
                *(flow[arc] for arc in backward),
            )
            for arc in forward:
                flow[arc] += amount
            for arc in backward:
                flow[arc] -= amount
            remaining_supply -= amount
            remaining_demand[target_sink] -= amount
    return flow, source_price


def _find_augmenting_path(
    start: int,
    remaining_demand: np.ndarray,
    flow: np.ndarray,
    cost: np.ndarray,
    source_price: np.ndarray,
    sink_price: np.ndarray,
) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Trace forward and backward arcs from the nearest sink with unmet demand to ``start``. Updates prices in place."""
    distance = np.full(len(remaining_demand), np.inf)
    unvisited = np.ones(len(remaining_demand), bool)
    predecessor = np.zeros(len(remaining_demand), int)
    visited_sources: dict[int, tuple[int | None, float]] = {}
    sink, path_cost, next_sources = None, 0.0, [start]
    while sink is None or not remaining_demand[sink]:
        for source in next_sources:
            if source not in visited_sources:
                visited_sources[source] = sink, path_cost
                candidate_distance = (
                    path_cost + source_price[source] + cost[source] - sink_price
                )
                improved = unvisited & (candidate_distance < distance)
                distance[improved], predecessor[improved] = (
                    candidate_distance[improved],
                    source,
                )
        sink = int(np.where(unvisited, distance, np.inf).argmin())
        unvisited[sink] = False
        path_cost = distance[sink]
        next_sources = flow[:, sink].nonzero()[0].tolist()

    sink_price += np.minimum(distance - path_cost, 0)
    for source, (_, source_path_cost) in visited_sources.items():
        source_price[source] += source_path_cost - path_cost

    forward, backward = [], []
    while sink is not None:
        source = predecessor[sink]
        forward.append((source, sink))
        sink = visited_sources[source][0]
        if sink is not None:
            backward.append((source, sink))
    return forward, backward
