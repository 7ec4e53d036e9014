"""Minimum-label propagation over a directed graph, iterated until convergence.

Each iteration processes only the regions where a label just changed. A connected component that fits in one task is a
single region and converges in one iteration regardless of path length. In a larger component, each node's outgoing arcs
form their own region, so an iteration relaxes only the frontier and no task receives an entire component or hub.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from spokeflow.network.components import connected_components
from spokeflow.plans.chunks import map_chunks
from spokeflow.plans.joins import broadcast_if_small, lookup_join
from spokeflow.plans.lineage import materialize, materialize_and_measure, scratch_scope

logger = logging.getLogger(__name__)

MAX_REGION_ARCS = 500_000


def with_network_ids(arcs: DataFrame) -> DataFrame:
    """Materialize the ``src``, ``dst`` arcs with their component id as ``network`` (null if too large for one task)."""
    with scratch_scope() as keep_only:
        networks = connected_components(arcs.select("src", "dst")).selectExpr(
            "node AS src", "component_id AS network"
        )
        arcs_with_network = lookup_join(arcs, networks, ["src"])
        arcs_with_size = lookup_join(
            arcs_with_network, arcs_with_network.groupBy("network").count(), ["network"]
        )
        network = when(col("count") <= MAX_REGION_ARCS, col("network"))
        materialized = materialize(
            arcs_with_size.select(*arcs.columns, network.alias("network"))
        )
        keep_only(materialized)
    return materialized


def least_labels(
    arcs: DataFrame, seeds: DataFrame, costs: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum (costs..., ``origin``) over all paths to each ``node`` reachable from a seed.

    ``arcs`` comes from ``with_network_ids`` and has non-negative ``costs`` columns, summed along a path. ``seeds`` has
    ``node`` and ``origin``. All columns are bigint. The result is materialized and has an extra ``changed`` column.
    """
    label = [*costs, "origin"]
    schema = ", ".join(f"{name} bigint" for name in ("node", *label))
    weighted_arcs = arcs.selectExpr(
        "src",
        "dst",
        "network",
        *(f"{c} AS step_{c}" for c in costs),
        "0L AS step_origin",
    )
    with scratch_scope() as keep_only:
        labels = seeds.selectExpr(
            "node", *(f"0L AS {cost}" for cost in costs), "origin", "true AS changed"
        )
        while True:
            labels, changed_count = materialize_and_measure(labels, count_if("changed"))
            keep_only(labels)
            if not changed_count:
                return labels
            frontier = broadcast_if_small(
                labels.filter("changed").selectExpr("node AS src", *label),
                changed_count,
            )
            active_arcs, arc_count = materialize_and_measure(
                _select_active_arcs(weighted_arcs, frontier), count("*")
            )
            logger.info(
                "%d changed labels send %d arcs to be relaxed", changed_count, arc_count
            )
            partition_key = coalesce("network", xxhash64("src", "dst"))
            partitioned = active_arcs.repartition(partition_key).sortWithinPartitions(
                "network"
            )
            candidates = map_chunks(
                partitioned, partial(_relax_arcs, label), schema
            ).withColumn("changed", lit(True))
            combined = labels.withColumn("changed", lit(False)).unionByName(candidates)
            labels = (
                combined.groupBy("node")
                .agg(F.min(struct(*label, "changed")).alias("best"))
                .select("node", "best.*")
            )


def _select_active_arcs(arcs: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the frontier's outgoing arcs with their labels, plus all other arcs in the small components it touches."""
    labelled = lookup_join(arcs, frontier, ["src"])
    frontier_arcs = labelled.filter("origin IS NOT NULL")
    return frontier_arcs.unionByName(
        labelled.filter("origin IS NULL").join(
            frontier_arcs.select("network").distinct(), "network"
        )
    )


def _relax_arcs(label: Sequence[str], arcs: pa.Table) -> pa.Table:
    """Run vectorized Bellman-Ford on ``arcs``. Each iteration relaxes all outgoing arcs of the improved nodes."""
    arcs = arcs.sort_by("src")
    nodes, node_indices = np.unique(
        np.append(arcs["src"], arcs["dst"]), return_inverse=True
    )
    src, dst = np.split(node_indices, 2)
    arc_offsets = np.searchsorted(src, np.arange(len(nodes) + 1))
    weights = np.column_stack([arcs[f"step_{name}"] for name in label])

    best = np.zeros((len(nodes), len(label)), np.int64)
    reached = np.zeros(len(nodes), bool)
    best[src] = np.column_stack([arcs[name].fill_null(0) for name in label])
    reached[src] = arcs["origin"].is_valid()
    frontier = np.flatnonzero(reached)
    improved = np.zeros(len(nodes), bool)
    while len(frontier):
        degrees = arc_offsets[frontier + 1] - arc_offsets[frontier]
        out_arcs = np.repeat(
            arc_offsets[frontier + 1] - np.cumsum(degrees), degrees
        ) + np.arange(degrees.sum())
        candidates = best[src[out_arcs]] + weights[out_arcs]
        if (candidates[:, :-1] < 0).any():
            raise OverflowError("The cost of a path does not fit 64 bits")
        # Put the current labels before the candidates so the stable sort breaks ties in their favour.
        reached_targets = np.unique(dst[out_arcs][reached[dst[out_arcs]]])
        targets = np.append(reached_targets, dst[out_arcs])
        values = np.vstack([best[reached_targets], candidates])
        order = np.lexsort([*values.T[::-1], targets])
        min_indices = order[np.diff(targets[order], prepend=-1) != 0]
        min_indices = min_indices[min_indices >= len(reached_targets)]
        frontier = targets[min_indices]
        best[frontier], reached[frontier], improved[frontier] = (
            values[min_indices],
            True,
            True,
        )
    return pa.table([nodes[improved], *best[improved].T], names=["node", *label])
