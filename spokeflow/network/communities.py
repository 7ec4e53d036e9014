"""Detect service zones within which most trips stay, using a parallel variant of the Louvain method.

In each sweep, every node finds the neighbouring community with the highest modularity gain. When sweeps
stop improving modularity, communities are contracted into the nodes of a smaller graph, and this repeats
until no move gains enough. A final refinement pass reassigns individual stations. Results are
deterministic because moves depend only on trip counts and id hashes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from spokeflow.network.components import connected_components
from spokeflow.operators.routes import count_per_pair
from spokeflow.operators.trips import END, START, explode_endpoints, one_way_trips
from spokeflow.plans.joins import broadcast_if_small, lookup_join
from spokeflow.plans.lineage import materialize, materialize_and_measure, scratch_scope

logger = logging.getLogger(__name__)

# Stop sweeping when the potential modularity gain, or the actual gain of two consecutive sweeps, is below this.
MIN_GAIN = 0.001


@dataclass(frozen=True)
class _Graph:
    """Symmetric edge list (``node``, ``neighbour``, ``weight``). Self-loops hold a node's internal weight."""

    edges: DataFrame
    edge_count: int
    total_degree: int

    @classmethod
    def stored(cls, edges: DataFrame) -> _Graph:
        merged = edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
        merged, totals = materialize_and_measure(
            merged, expr("struct(count(*), coalesce(sum(weight), 1))")
        )
        return cls(merged, *totals)

    def singletons(self) -> DataFrame:
        """Return each ``node`` with its ``degree``, assigned to its own ``community``."""
        return self.edges.groupBy("node").agg(
            F.sum("weight").alias("degree"), col("node").alias("community")
        )

    def look_up(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Join on the first column of ``lookup``. It has at most one row per node, so the edge count bounds its size."""
        return lookup_join(
            df, broadcast_if_small(lookup, self.edge_count), lookup.columns[:1]
        )

    def between(self, members: DataFrame) -> DataFrame:
        """Return the edges with their endpoints' communities as ``a`` and ``b``."""
        communities = members.select("node", "community")
        return self.look_up(
            self.look_up(self.edges, communities.toDF("node", "a")),
            communities.toDF("neighbour", "b"),
        )


def station_communities(trips: DataFrame) -> DataFrame:
    """Return each station's ``degree`` in one-way trips and its community, identified by its smallest station id."""
    edges = explode_endpoints(
        count_per_pair(one_way_trips(trips)),
        neighbour=(END, START),
        weight=("ride_count",) * 2,
    )
    station_graph = graph = _Graph.stored(edges.withColumnRenamed("station_id", "node"))
    members = station_graph.singletons()
    with scratch_scope() as keep_only:
        while (updated := _move_nodes(graph, graph.singletons())) is not None:
            merged = station_graph.look_up(
                members, updated.selectExpr("node AS community", "community AS merged")
            )
            members = materialize(
                merged.selectExpr("node", "degree", "merged AS community")
            )
            graph = _Graph.stored(
                graph.between(updated).selectExpr(
                    "a AS node", "b AS neighbour", "weight"
                )
            )
            keep_only(members, graph.edges)
        if (refined := _move_nodes(station_graph, members)) is not None:
            members = refined
        keep_only(members)

    # Moves can disconnect a community. Splitting it into connected components can only increase modularity.
    internal_edges = station_graph.between(members).selectExpr(
        "node AS src", "if(a = b, neighbour, node) AS dst"
    )
    components = connected_components(materialize(internal_edges.filter("src <= dst")))
    return components.join(members, "node").selectExpr(
        "node AS station_id", "degree", "component_id AS community_id"
    )


def _move_nodes(graph: _Graph, members: DataFrame) -> DataFrame | None:
    """Return the best community assignment found by sweeping from ``members``, or None if none improves on it.

    Simultaneous moves can cancel out, so each sweep also measures the actual gain of the previous one.
    """
    tolerance = MIN_GAIN * graph.total_degree
    totals = expr(
        "struct(double(coalesce(sum(fit), 0)), double(coalesce(2 * sum(gain), 0)))"
    )
    best_members = None
    best_fit = 0.0
    stalled_sweeps = 0
    with scratch_scope() as keep_only:
        for sweep in count():
            updated, (fit, potential_gain) = materialize_and_measure(
                _sweep(graph, members, sweep), totals
            )
            logger.info(
                "Moves on %d edges offer %.4f of modularity",
                graph.edge_count,
                potential_gain / graph.total_degree,
            )
            if not sweep or fit >= best_fit + tolerance:
                best_members, best_fit, stalled_sweeps = (
                    members if sweep else None,
                    fit,
                    0,
                )
            else:
                stalled_sweeps += 1
            if potential_gain < tolerance or stalled_sweeps == 2:
                keep_only(best_members)
                return best_members
            members = updated
            keep_only(best_members, members)


def _sweep(graph: _Graph, members: DataFrame, seed: int) -> DataFrame:
    """Compute each node's next ``community``, plus its current ``fit`` and best-move ``gain``, both in trips.

    Up to a constant, the ``fit`` values sum to the current modularity times the total degree.

    All nodes move simultaneously, so neighbours could oscillate indefinitely. To prevent this, moves to a larger
    community are always accepted, while other moves are accepted with probability 0.5 and never for singletons.
    """
    members = members.select("node", "degree", "community")
    volumes = members.groupBy("community").agg(F.sum("degree").alias("volume"))
    members_with_volume = graph.look_up(members, volumes)
    neighbours = members_with_volume.selectExpr(
        "node AS neighbour", "community", "volume"
    )
    candidates = (
        graph.look_up(graph.edges, neighbours)
        .filter("node != neighbour")
        .select("node", "community", "volume", "weight")
        .unionByName(
            members_with_volume.selectExpr(
                "node", "community", "volume", "0L AS weight"
            )
        )
        .groupBy("node", "community", "volume")
        .agg(F.sum("weight").alias("weight"))
    )
    current_communities = members.selectExpr("node", "degree", "community AS home")
    score = f"weight - degree * ((volume - if(community = home, degree, 0)) / {graph.total_degree})"
    best_moves = (
        graph.look_up(candidates, current_communities)
        .withColumn(
            "option",
            expr(
                f"struct({score} AS pull, community = home AS stays, volume, community)"
            ),
        )
        .groupBy("node", "degree")
        .agg(
            F.max("option").alias("best"),
            expr("max(if(option.stays, option, NULL)) AS home"),
        )
    )
    is_larger = "struct(best.volume, xxhash64(best.community)) > struct(home.volume, xxhash64(home.community))"
    is_sampled = f"xxhash64(node, {seed}) > 0"
    return best_moves.selectExpr(
        "node",
        "degree",
        f"if({is_larger} OR ({is_sampled} AND home.volume > degree), best.community, home.community) AS community",
        "CAST(home.pull AS DECIMAL(28, 6)) AS fit",
        "CAST(best.pull - home.pull AS DECIMAL(28, 6)) AS gain",
    )
