"""Connected components by iterative graph contraction.

Each task merges the nodes connected by its local edges. Edges are then remapped to the merged
nodes and self-loops are dropped. Node ids are rehashed on every pass, so even a long chain shrinks
by a constant factor each time and the number of passes is logarithmic in its length.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from spokeflow.operators.trips import PAIR, complete_trips
from spokeflow.plans.chunks import map_chunks
from spokeflow.plans.joins import lookup_join
from spokeflow.plans.lineage import materialize, materialize_and_measure, release

logger = logging.getLogger(__name__)

REGULAR_RIDES = 3


def route_network_components(
    trips: DataFrame, min_rides: int = REGULAR_RIDES
) -> DataFrame:
    """Find connected components of the regular routes. Trips in both directions count towards ``min_rides``."""
    edges = (
        complete_trips(trips)
        .groupBy(least(*PAIR).alias("a"), greatest(*PAIR).alias("b"))
        .agg((count("*") >= min_rides).alias("linked"))
        # Emit self-loops for pairs below the threshold so their stations still appear in the result.
        .selectExpr(
            "inline(if(linked, array(struct(a, b)), array(struct(a, a AS b), struct(b AS a, b))))"
        )
        .toDF("src", "dst")
    )
    return connected_components(materialize(edges)).withColumnRenamed(
        "node", "station_id"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return component id (smallest node) and size per ``node``, given undirected bigint edges ``src``, ``dst``."""
    label_mappings, contracted = [], []
    while True:
        # xxhash64 is a bijection on 64-bit integers, so hashed node ids never collide.
        hashed = edges.selectExpr(
            "xxhash64(src) AS src",
            "xxhash64(dst) AS dst",
            "src AS old_src",
            "dst AS old_dst",
        )
        local_roots = map_chunks(hashed, _find_local_roots, "node bigint, name bigint")
        labels = materialize(
            local_roots.groupBy("node").agg(F.min("name").alias("name"))
        )
        label_mappings.append(labels)
        for key in ("src", "dst"):
            edges = (
                lookup_join(edges, labels.toDF(key, "name"), [key])
                .withColumn(key, col("name"))
                .drop("name")
            )
        edges, edge_count = materialize_and_measure(
            edges.filter("src != dst").distinct(), count("*")
        )
        release(*contracted)
        contracted = [edges]
        logger.info(
            "%d edges are left after %d contractions", edge_count, len(label_mappings)
        )
        if not edge_count:
            break
    members = materialize(_resolve_final_labels(label_mappings))
    release(*label_mappings, edges)
    return assign_component_ids(members, "depth", "name")


def assign_component_ids(members: DataFrame, *keys: str) -> DataFrame:
    """Replace the ``keys`` that identify each node's component with ``component_id`` and ``component_size``."""
    components = members.groupBy(*keys).agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    return lookup_join(members, components, keys).select(
        "node", "component_id", "component_size"
    )


def _resolve_final_labels(label_mappings: list[DataFrame]) -> DataFrame:
    """Compose the per-pass mappings to get each node's final label, starting from the smallest table."""
    *previous, final = (
        labels.withColumn("depth", lit(depth))
        for depth, labels in enumerate(label_mappings)
    )
    for labels in reversed(previous):
        final = lookup_join(
            labels, final.toDF("name", "later_name", "later_depth"), ["name"]
        ).selectExpr(
            "node",
            "coalesce(later_name, name) AS name",
            "coalesce(later_depth, depth) AS depth",
        )
    return final


def _find_local_roots(edges: pa.Table) -> pa.Table:
    """Label each node with the smallest hashed id it is connected to within this chunk of edges."""
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    hashed_ids, first_indices, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    root = merge_roots(np.arange(len(hashed_ids)), *np.split(inverse, 2))
    nodes = np.concatenate([edges["old_src"].to_numpy(), edges["old_dst"].to_numpy()])[
        first_indices
    ]
    return pa.table({"node": nodes, "name": hashed_ids[root]})


def merge_roots(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges ``src``, ``dst`` to the union-find array ``root`` and return each node's smallest connected node."""
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root
