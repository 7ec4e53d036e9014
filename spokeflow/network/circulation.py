"""Strongly connected components of the regular routes: groups of stations within which bikes circulate."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, expr, xxhash64

from spokeflow.network.components import REGULAR_RIDES, assign_component_ids
from spokeflow.network.propagation import least_labels, with_network_ids
from spokeflow.operators.routes import count_per_pair
from spokeflow.operators.trips import PAIR, explode_endpoints, complete_trips
from spokeflow.plans.concurrency import run_concurrently
from spokeflow.plans.joins import lookup_join
from spokeflow.plans.lineage import (
    materialize,
    materialize_and_measure,
    release,
    scratch_scope,
)


def route_network_strong_components(
    trips: DataFrame, min_rides: int = REGULAR_RIDES
) -> DataFrame:
    """Return each station's component. ``is_trap`` flags sinks: regular routes lead in but none lead out."""
    routes = materialize(count_per_pair(complete_trips(trips)))
    edges = (
        routes.filter(col("ride_count") >= min_rides)
        .select(*PAIR)
        .toDF("src", "dst")
        .filter("src != dst")
    )
    members = materialize(
        strong_components(explode_endpoints(routes).toDF("node"), edges)
    )
    sink_flags = (
        _join_endpoint_values(edges, members.select("node", "component_id"))
        .filter("src_component_id != dst_component_id")
        .selectExpr(
            "explode(map(false, src_component_id, true, dst_component_id)) AS (enters, component_id)"
        )
        .groupBy("component_id")
        .agg(every("enters").alias("is_trap"))
    )
    return lookup_join(members, sink_flags, ["component_id"]).selectExpr(
        "node AS station_id",
        "component_id",
        "component_size",
        "coalesce(is_trap, false) AS is_trap",
    )


def strong_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` with the id (smallest node) and size of its strongly connected component.

    Each node is labelled with its hash, then receives the minimum label among its ancestors and among its
    descendants. If the two match, it belongs to that label's component. Nodes that differ in either label cannot
    share a component, so edges between them are dropped and the search repeats on the remaining subgraphs.
    """
    initial_labels = nodes.selectExpr("node", "xxhash64(node) AS lot")
    resolved, labels = initial_labels.limit(0), None
    with scratch_scope() as keep_only:
        while True:
            edges, edge_count = materialize_and_measure(
                _trim_sources_and_sinks(edges), count("*")
            )
            keep_only(edges, labels)
            if not edge_count:
                return assign_component_ids(
                    initial_labels.union(resolved)
                    .groupBy("node")
                    .agg(F.min("lot").alias("lot")),
                    "lot",
                )
            labels = _propagate_min_labels(edges, resolved)
            resolved = labels.filter("ancestor = descendant").selectExpr(
                "node", "ancestor AS lot"
            )
            subgraphs = labels.filter("ancestor != descendant").selectExpr(
                "node", "struct(ancestor, descendant) AS piece"
            )
            edges = (
                _join_endpoint_values(edges, subgraphs)
                .filter("src_piece = dst_piece")
                .select("src", "dst")
            )


def _propagate_min_labels(edges: DataFrame, resolved: DataFrame) -> DataFrame:
    """Materialize minimum ``ancestor`` and ``descendant`` labels per node. Resolved nodes use their label for both."""
    seeds = (
        edges.selectExpr("explode(array(src, dst)) AS node")
        .distinct()
        .withColumn("origin", xxhash64("node"))
    )
    forward = with_network_ids(edges)
    searches = (
        partial(least_labels, graph, seeds)
        for graph in (forward, forward.toDF("dst", "src", "network"))
    )
    ancestors, descendants = run_concurrently(edges.sparkSession, *searches)
    joined_labels = ancestors.selectExpr("node", "origin AS ancestor").join(
        descendants.selectExpr("node", "origin AS descendant"), "node"
    )
    labels = materialize(joined_labels.union(resolved.select("node", "lot", "lot")))
    release(ancestors, descendants)
    return labels


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop edges incident to source or sink nodes, which cannot be part of a cycle."""
    node_flags = (
        edges.selectExpr("explode(map(false, src, true, dst)) AS (entered, node)")
        .groupBy("node")
        .agg(expr("any(entered) AND any(NOT entered) AS passable"))
    )
    return _join_endpoint_values(edges, node_flags.filter("passable")).select(
        "src", "dst"
    )


def _join_endpoint_values(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Inner join ``values`` (node, value) to both edge endpoints, adding ``src_<value>`` and ``dst_<value>``."""
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges,
            values.toDF(endpoint, f"{endpoint}_{values.columns[1]}"),
            [endpoint],
            "inner",
        )
    return edges
