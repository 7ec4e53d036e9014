"""Single-linkage clustering of points without enumerating every linked pair.

Points are bucketed into grid cells small enough that all points in a cell are within the link distance,
so only links between neighbouring cells need checking. Two cells are linked if their sample points are close
enough, and pruned if their bounding boxes are too far apart. Only unresolved pairs are subdivided and rechecked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from spokeflow.functions.coordinates import AXES, chord2_km, short_chord2_km
from spokeflow.functions.geodesic import EQUATORIAL_RADIUS_KM
from spokeflow.network.components import connected_components
from spokeflow.plans.joins import lookup_join
from spokeflow.plans.lineage import materialize, materialize_and_measure
from spokeflow.spatial.proximity import join_within_radius

# A part with at most this many distinct points is split into single points; a larger one into smaller cubes.
MAX_POINTS_PER_LEAF = 32
_SPLIT_FACTOR = 4
_BITS_PER_AXIS = 21


def with_cluster_id(points: DataFrame, link_km: float) -> DataFrame:
    """Add a ``group_id`` shared by all points transitively connected by links of at most ``link_km``."""
    side_km = math.sqrt(short_chord2_km(link_km) / 3)
    points = materialize(points.withColumn("cell", grid_cell_id(side_km)))
    components = connected_components(_find_cell_links(points, link_km, side_km))
    return lookup_join(
        points,
        components.selectExpr("node AS cell", "component_id AS group_id"),
        ["cell"],
    ).drop("cell")


def grid_cell_id(side_km: float) -> Column:
    """Return a unique 64-bit id for the grid cube of side ``side_km`` that contains the point ``x``, ``y``, ``z``."""
    offset = 2 ** (_BITS_PER_AXIS - 1)
    if EQUATORIAL_RADIUS_KM / side_km >= offset:
        raise ValueError(
            f"Cells of {side_km} km are too small to be numbered in 64 bits"
        )
    fields = (
        f"shiftleft(floor({axis} / {side_km}D) + {offset}, {i * _BITS_PER_AXIS})"
        for i, axis in enumerate(AXES)
    )
    return expr(" + ".join(fields))


def _find_cell_links(points: DataFrame, link_km: float, side_km: float) -> DataFrame:
    """Return the edges between linked cells as ``src`` and ``dst``, including a self-loop for every cell."""
    max_chord2 = short_chord2_km(link_km)
    members = (
        points.select("cell", *AXES)
        .distinct()
        .selectExpr("*", "0L AS parent", "0L AS part")
    )
    cells = materialize(_summarize_parts(members))
    edges = cells.selectExpr("cell AS src", "cell AS dst")
    # Sample points of linked cells are at most the link distance plus two cell diagonals apart.
    pairs = join_within_radius(
        cells.selectExpr("struct(*) AS a", *AXES),
        cells.selectExpr(
            "struct(*) AS b", *(f"{axis} AS site_{axis}" for axis in AXES)
        ),
        3.001 * link_km,
    ).filter("a.cell < b.cell")
    while True:
        candidates = pairs.filter(_squared_box_distance() <= max_chord2).selectExpr(
            "a.cell AS src", "b.cell AS dst", "a", "b"
        )
        classified, unresolved_count = materialize_and_measure(
            candidates.withColumn("linked", chord2_km("a.", "b.") <= max_chord2),
            expr("count_if(NOT linked)"),
        )
        new_edges = classified.filter("linked").select("src", "dst")
        edges = edges.unionByName(new_edges)
        if not unresolved_count:
            return edges.distinct()
        unresolved = classified.filter("NOT linked").join(
            new_edges.distinct(), ["src", "dst"], "left_anti"
        )
        side_km /= _SPLIT_FACTOR
        members = materialize(_split_parts(members, unresolved, side_km))
        pairs = _child_pairs(unresolved, _summarize_parts(members))


def _summarize_parts(members: DataFrame) -> DataFrame:
    """Return the point count, bounding box and a sample point for each part of a cell."""
    bounds = [
        expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in AXES
        for bound in ("min", "max")
    ]
    parts = members.groupBy("cell", "parent", "part").agg(
        count("*").alias("size"), F.min(struct(*AXES)).alias("sample"), *bounds
    )
    return parts.select("*", "sample.*").drop("sample")


def _squared_box_distance() -> Column:
    gaps = (
        f"greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0D)"
        for axis in AXES
    )
    return expr(" + ".join(f"{gap} * {gap}" for gap in gaps))


def _split_parts(
    members: DataFrame, unresolved: DataFrame, side_km: float
) -> DataFrame:
    """Subdivide the parts in unresolved pairs, returning their points assigned to child parts."""
    sizes = (
        unresolved.selectExpr("inline(array(a, b))")
        .select("cell", "part", "size")
        .distinct()
    )
    cube_indices = ", ".join(f"floor({axis} / {side_km}D)" for axis in AXES)
    child_id = f"if(size <= {MAX_POINTS_PER_LEAF} OR {side_km}D < 1e-12, xxhash64(x, y, z), xxhash64(part, {cube_indices}))"
    return lookup_join(members, sizes, ["cell", "part"], "inner").selectExpr(
        "cell", *AXES, "part AS parent", f"{child_id} AS part"
    )


def _child_pairs(unresolved: DataFrame, parts: DataFrame) -> DataFrame:
    a_children = parts.selectExpr("cell AS src", "parent AS a_parent", "struct(*) AS a")
    b_children = parts.selectExpr("cell AS dst", "parent AS b_parent", "struct(*) AS b")
    parents = unresolved.selectExpr(
        "src", "dst", "a.part AS a_parent", "b.part AS b_parent"
    )
    return parents.join(a_children, ["src", "a_parent"]).join(
        b_children, ["dst", "b_parent"]
    )
