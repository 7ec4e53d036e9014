"""Distance joins, implemented as equi-joins on an Earth-centred grid of cubes.

Queries have ``x``, ``y`` and ``z`` columns from ``cartesian_km``; sites have ``site_x``, ``site_y`` and ``site_z``.
Intended for radii of at most a few kilometres.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, when

from spokeflow.functions.coordinates import (
    AXES,
    cartesian_km,
    chord2_km,
    short_chord2_km,
    short_geodesic_km,
)
from spokeflow.plans.lineage import materialize
from spokeflow.plans.ranking import top_per_group

SITE_AXES = tuple(f"site_{axis}" for axis in AXES)

# Round distances to the micrometre so that floating-point error does not break a true tie.
DISTANCE_SORT_KEY = "rint(distance_km * 1e9)"

MAX_SITES_PER_CUBE = 256
_RADIUS_STEP = 4
_SMALLEST_RADIUS_KM = 1e-6


def as_sites(points: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert rows of ``id``, ``latitude`` and ``longitude`` to the site schema."""
    axes = (value.alias(f"site_{axis}") for axis, value in cartesian_km().items())
    return points.select(col("id").alias("site_id"), *axes, *extra_columns)


def limit_colocated_sites(sites: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` sites with the smallest ids at each location. The others would lose every tie-break."""
    return top_per_group(sites, SITE_AXES, ["site_id"], count).drop("place")


def join_within_radius(
    queries: DataFrame,
    sites: DataFrame,
    radius_km: float,
    by: Sequence[str] = (),
    how: str = "inner",
    only_if: str = "true",
) -> DataFrame:
    """Join each query to the sites within the radius that match on the ``by`` columns and satisfy ``only_if``.

    Cubes are twice the radius wide, so each site is replicated to eight and each query probes one. A sort-merge join
    is forced: Spark estimates the sites' size before the explode, and would broadcast many times its threshold.
    """
    exploded = sites.withColumn("_site_cube", explode(_cubes_around_site(radius_km)))
    exploded = exploded.withColumnsRenamed({name: f"_site_{name}" for name in by})
    condition = expr(
        " AND ".join(
            ["_cube = _site_cube", *(f"{name} = _site_{name}" for name in by), only_if]
        )
    )
    return (
        queries.withColumn("_cube", _cube(AXES, radius_km))
        .join(
            exploded.hint("merge"),
            condition & (chord2_km("", "site_") <= short_chord2_km(radius_km)),
            how,
        )
        .drop("_cube", "_site_cube", *(f"_site_{name}" for name in by))
    )


def anti_join_within_radius(
    queries: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Return the queries with no site within the radius. If sites are dense, smaller radii are searched first."""
    points = sites.select(*SITE_AXES).distinct()
    for radius in [*_narrower_radii(points, radius_km, by=()), radius_km]:
        queries = join_within_radius(queries, points, radius, how="left_anti")
    return queries


def find_nearest_sites(
    queries: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    radius_km: float,
    count: int = 1,
    by: Sequence[str] = (),
    only_if: str = "true",
    excluded: DataFrame | None = None,
    ranked: bool = True,
) -> DataFrame:
    """Return the ``count`` nearest ``join_within_radius`` matches for each query, identified by ``keys``.

    Adds ``site_id``, ``distance_km`` and ``place``; ties in ``DISTANCE_SORT_KEY`` go to the smaller id. An unmatched
    query is kept as one row with a null ``site_id``. Pairs in ``excluded`` are skipped. Callers that pick the nearest
    site in their own aggregation can save a shuffle with ``ranked=False``, which may also return farther sites.

    In dense areas the search starts with a small radius and expands only for queries
    with too few matches, so the cost does not grow quadratically with density.
    """

    def find_candidates(pending: DataFrame, radius: float) -> DataFrame:
        pairs = join_within_radius(pending, sites, radius, by, "left", only_if)
        if excluded is not None:
            flagged = pairs.join(
                excluded.withColumn("_excluded", lit(True)), excluded.columns, "left"
            )
            pairs = flagged.withColumn("site_id", expr("if(_excluded, NULL, site_id)"))
        distance = when(
            col("site_id").isNotNull(), short_geodesic_km(chord2_km("", "site_"))
        )
        return pairs.select(*pending.columns, "site_id", distance.alias("distance_km"))

    def keep_nearest(pairs: DataFrame) -> DataFrame:
        order = [expr(DISTANCE_SORT_KEY).asc_nulls_last(), "site_id"]
        return top_per_group(pairs, keys, order, count).filter(
            "site_id IS NOT NULL OR place = 1"
        )

    resolved = []
    if radii := _narrower_radii(sites, radius_km, by):
        # Search the smaller radii only for queries in dense cubes.
        dense_cubes = _find_dense_cubes(sites, radius_km)
        same_cube = _cube(AXES, radius_km) == col("_cube")
        pending, queries = queries.join(dense_cubes, same_cube, "semi"), queries.join(
            dense_cubes, same_cube, "anti"
        )
        has_enough_matches = F.count("site_id").over(Window.partitionBy(*keys)) == count
        for radius in radii:
            matches = materialize(
                keep_nearest(find_candidates(pending, radius)).withColumn(
                    "_enough", has_enough_matches
                )
            )
            resolved.append(matches.filter("_enough"))
            pending = matches.filter("NOT _enough AND place = 1").select(
                *queries.columns
            )
        queries = queries.union(pending)
    remaining = (
        keep_nearest(find_candidates(queries, radius_km))
        if ranked
        else find_candidates(queries, radius_km)
    )
    return reduce(
        DataFrame.union,
        (matches.select(*remaining.columns) for matches in resolved),
        remaining,
    )


def _find_dense_cubes(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return the cubes with more than ``MAX_SITES_PER_CUBE`` sites after replication."""
    exploded = sites.select(explode(_cubes_around_site(radius_km)).alias("_cube"))
    return (
        exploded.groupBy("_cube")
        .count()
        .filter(col("count") > MAX_SITES_PER_CUBE)
        .select("_cube")
    )


def _cubes_around_site(radius_km: float) -> Column:
    return array(
        *(
            _cube(SITE_AXES, radius_km, offsets)
            for offsets in product((-0.5, 0.5), repeat=3)
        )
    )


def _narrower_radii(
    sites: DataFrame, radius_km: float, by: Sequence[str]
) -> list[float]:
    """Return the radii to try before ``radius_km``, ascending from one with no dense cubes. Usually empty."""
    radii = []
    while radius_km > _SMALLEST_RADIUS_KM and _has_dense_cube(sites, radius_km, by):
        radius_km /= _RADIUS_STEP
        radii.insert(0, radius_km)
    return radii


def _has_dense_cube(sites: DataFrame, radius_km: float, by: Sequence[str]) -> bool:
    cube_counts = (
        sites.select(*by, *SITE_AXES)
        .distinct()
        .groupBy(*by, _cube(SITE_AXES, radius_km))
        .count()
    )
    return not cube_counts.filter(col("count") > MAX_SITES_PER_CUBE).isEmpty()


def _cube(
    axes: Sequence[str], radius_km: float, offsets: Sequence[float] = (0, 0, 0)
) -> Column:
    """Hash a cube's three indices into a join key. Collisions only add candidates that the distance filter rejects."""
    indices = (
        f"floor({axis} * {0.5 / radius_km}D + {offset}D)"
        for axis, offset in zip(axes, offsets)
    )
    return expr(f"xxhash64({', '.join(indices)})")
