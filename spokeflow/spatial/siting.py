"""Site selection and capacity sizing for new stations.

Demand is measured in movements (one departure or arrival) and has two sources: dockless fixes beyond
walking distance of any station, and station traffic in excess of dock capacity. Demand centres are
selected greedily by uncovered demand. Each pass selects, in parallel across the network, every candidate
that outranks all others whose catchments could overlap its own. A centre's demand is then split across
as many sites as the dock limits require, placed on the nearest free plots.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
)

from spokeflow.functions.coordinates import (
    AXES,
    cartesian_km,
    project_to_surface,
    cartesian_to_lat_lon,
)
from spokeflow.operators.stations import dock_counts, station_points
from spokeflow.operators.trips import explode_endpoints
from spokeflow.plans.joins import lookup_join
from spokeflow.plans.lineage import materialize, materialize_and_measure, scratch_scope
from spokeflow.plans.ranking import top_per_group
from spokeflow.spatial.dockless import WALKING_KM, unserved_fixes
from spokeflow.spatial.linkage import grid_cell_id
from spokeflow.spatial.proximity import as_sites, join_within_radius

MIN_DOCKS, MAX_DOCKS = 10, 60
# Minimum distance from a proposed site to any station or other site.
SPACING_KM = 0.1
# A station is overloaded above this multiple of the network-wide movements per dock.
OVERLOAD_FACTOR = 2.0
# Aggregate demand into cells a third of the catchment radius wide, to bound each candidate's neighbour count.
_CELLS_PER_RADIUS = 3
_SITE_AXIS_ALIASES = [f"{axis} AS site_{axis}" for axis in AXES]
_GOLDEN_ANGLE = math.pi * (3 - math.sqrt(5))
_MAX_PLOTS_PER_PASS = 100_000
_PLOTS_TO_TRY = f"least(4 * (site_count - placed) + tried + 16, {_MAX_PLOTS_PER_PASS})"


def new_station_sites(
    rides: DataFrame,
    trips: DataFrame,
    stations: DataFrame,
    radius_km: float = WALKING_KM,
    min_movements: int = 5,
) -> DataFrame:
    """Return one row per proposed site with its location, captured demand by source and dock count.

    No demand is double-counted, and selection continues until no candidate has ``min_movements`` in its catchment.
    Sites are sized for the network's current movements per dock. ``walk_km`` is the distance
    from a site to its demand centre.
    """
    usage, movements_per_dock = materialize_and_measure(
        _station_usage(trips, stations),
        expr("try_divide(sum(movements), sum(double(docks_count)))"),
    )
    turnover = lit(movements_per_dock).cast("double")
    excess = floor(col("movements") - OVERLOAD_FACTOR * turnover * col("docks_count"))
    overflow = usage.select(
        *AXES, lit(0).alias("dockless"), excess.alias("relieved")
    ).filter("relieved > 0")
    unserved = unserved_fixes(rides, stations, radius_km).selectExpr(
        *AXES, "1 AS dockless", "0L AS relieved"
    )
    demand = _aggregate_demand_by_cell(
        unserved.unionByName(overflow), radius_km / _CELLS_PER_RADIUS
    )
    site_count = coalesce(ceil(col("merit.movements") / (turnover * MAX_DOCKS)), lit(1))
    centres = _greedy_cover(demand, radius_km, min_movements).withColumn(
        "site_count", site_count
    )

    # Distribute movements round-robin across a centre's sites, dockless movements first.
    dockless, total = (
        f"({n} + site_count - turn) div site_count"
        for n in ("dockless_movements", "merit.movements")
    )
    docks = least(
        greatest(ceil(expr(total) / turnover), lit(MIN_DOCKS)), lit(MAX_DOCKS)
    )
    return (
        lookup_join(_find_free_plots(centres, stations), centres.drop(*AXES), ["cell"])
        .withColumns({**cartesian_to_lat_lon(), "docks_count": docks})
        .withColumns(
            {
                "dockless_movements": expr(dockless),
                "relieved_movements": expr(f"{total} - {dockless}"),
            }
        )
        .selectExpr(
            "xxhash64(cell, plot) AS site_id",
            "latitude",
            "longitude",
            "docks_count",
            "dockless_movements",
            "relieved_movements",
            "if(relieved_movements > dockless_movements, 'relief', 'coverage') AS purpose",
            "walk_km",
        )
    )


def _find_free_plots(centres: DataFrame, stations: DataFrame) -> DataFrame:
    """Search outwards from each centre until it has ``site_count`` free plots, numbered from 1 in ``turn``."""
    existing = materialize(
        as_sites(station_points(stations)).drop("site_id").distinct()
    )
    pending = centres.selectExpr(
        "cell", *AXES, "merit", "site_count", "0L AS placed", "0L AS tried"
    )
    sites = (
        _generate_spiral_plots(pending)
        .selectExpr("cell", *AXES, "plot", "walk_km", "0L AS turn")
        .limit(0)
    )
    with scratch_scope() as keep_only:
        while not pending.isEmpty():
            free_plots = join_within_radius(
                _generate_spiral_plots(pending),
                existing.union(sites.select(*AXES)),
                SPACING_KM,
                how="left_anti",
            )
            candidates = top_per_group(
                free_plots, ["cell"], ["plot"], _MAX_PLOTS_PER_PASS
            ).filter("place <= site_count - placed")
            candidates = materialize(
                candidates.withColumn("claim", expr("struct(-plot, merit)"))
            )
            competitors = candidates.selectExpr(*_SITE_AXIS_ALIASES, "claim AS rival")
            accepted = join_within_radius(
                candidates,
                competitors,
                SPACING_KM,
                how="left_anti",
                only_if="rival > claim",
            )
            site_number = col("placed") + row_number().over(
                Window.partitionBy("cell").orderBy("plot")
            )
            sites = materialize(
                sites.union(
                    accepted.withColumn("turn", site_number).select(*sites.columns)
                )
            )

            # Resume each centre after its last candidate, or after all the plots just tried if none was free.
            progress = candidates.groupBy("cell").agg(
                (F.max("plot") + 1).alias("next_plot")
            )
            # Force sort-merge joins: both lookups have one row per centre and would be rebroadcast on every pass.
            pending = materialize(
                pending.join(progress.hint("merge"), "cell", "left")
                .withColumn(
                    "tried", coalesce("next_plot", expr(f"tried + {_PLOTS_TO_TRY}"))
                )
                .join(sites.groupBy("cell").count().hint("merge"), "cell", "left")
                .withColumn("placed", expr("coalesce(count, 0)"))
                .filter("placed < site_count")
                .select(*pending.columns)
            )
            keep_only(sites, pending)
    return sites


def _generate_spiral_plots(centres: DataFrame) -> DataFrame:
    """Generate each centre's next batch of plots on a golden-angle spiral, slightly over ``SPACING_KM`` apart."""
    lat = "radians(latitude)"
    lon = "radians(longitude)"
    east, north = (
        f"walk_km * {trig_fn}(plot * {_GOLDEN_ANGLE}D)" for trig_fn in ("sin", "cos")
    )
    plot_coordinates = {
        "x": expr(f"x - {east} * sin({lon}) - {north} * sin({lat}) * cos({lon})"),
        "y": expr(f"y + {east} * cos({lon}) - {north} * sin({lat}) * sin({lon})"),
        "z": expr(f"z + {north} * cos({lat})"),
    }
    return (
        centres.withColumn(
            "plot", expr(f"explode(sequence(tried, tried + {_PLOTS_TO_TRY} - 1))")
        )
        .withColumns(
            {
                **cartesian_to_lat_lon(),
                "walk_km": expr(f"{SPACING_KM / 1.5}D * sqrt(plot + 2 * sign(plot))"),
            }
        )
        .withColumns(plot_coordinates)
        .withColumns(project_to_surface())
    )


def _station_usage(trips: DataFrame, stations: DataFrame) -> DataFrame:
    movements = (
        explode_endpoints(trips)
        .groupBy("station_id")
        .agg(count("*").alias("movements"))
    )
    points = (
        station_points(stations)
        .withColumns(cartesian_km())
        .withColumnRenamed("id", "station_id")
    )
    return movements.join(
        dock_counts(stations).filter("docks_count > 0"), "station_id"
    ).join(points, "station_id")


def _aggregate_demand_by_cell(demand: DataFrame, side_km: float) -> DataFrame:
    """Aggregate each cell's demand at its weighted centroid. Decimal sums make the result independent of row order."""
    weight = "(dockless + relieved)"
    centroid = (
        f"double(sum(CAST({axis} AS DECIMAL(11, 6)) * {weight})) / sum({weight}) AS {axis}"
        for axis in AXES
    )
    return demand.groupBy(grid_cell_id(side_km).alias("cell")).agg(
        *map(expr, centroid),
        F.sum("dockless").alias("dockless"),
        F.sum("relieved").alias("relieved"),
    )


def _greedy_cover(demand: DataFrame, radius_km: float, min_movements: int) -> DataFrame:
    is_candidate = col("merit.movements") >= min_movements
    selected = _with_catchment(demand, radius_km).limit(0)
    with scratch_scope() as keep_only:
        while True:
            cells = _with_catchment(demand, radius_km)
            cells, candidate_count = materialize_and_measure(
                cells, count_if(is_candidate)
            )
            keep_only(cells, selected)
            if not candidate_count:
                return selected
            candidates = cells.filter(is_candidate)
            competitors = candidates.selectExpr(*_SITE_AXIS_ALIASES, "merit AS rival")
            local_maxima = join_within_radius(
                candidates,
                competitors,
                2.001 * radius_km,
                how="left_anti",
                only_if="rival > merit",
            )
            selected = materialize(selected.union(local_maxima))
            # Scores never increase, so demand outside every candidate's catchment can be pruned from later passes.
            reachable = join_within_radius(
                cells,
                candidates.selectExpr(*_SITE_AXIS_ALIASES),
                radius_km,
                how="left_semi",
            )
            selected_sites = selected.selectExpr(*_SITE_AXIS_ALIASES)
            demand = join_within_radius(
                reachable.select(*demand.columns),
                selected_sites,
                radius_km,
                how="left_anti",
            )


def _with_catchment(demand: DataFrame, radius_km: float) -> DataFrame:
    """Add the total demand within the radius of each cell and its ``merit`` score, with a hash as the tie-breaker."""
    nearby = demand.selectExpr(
        *_SITE_AXIS_ALIASES, "struct(dockless, relieved) AS nearby"
    )
    return (
        join_within_radius(demand, nearby, radius_km)
        .groupBy(*demand.columns)
        .agg(
            F.sum("nearby.dockless").alias("dockless_movements"),
            F.sum("nearby.relieved").alias("relieved_movements"),
            expr(
                "struct(sum(nearby.dockless + nearby.relieved) AS movements, xxhash64(cell) AS lot) AS merit"
            ),
        )
    )
