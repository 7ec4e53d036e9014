"""Plan van moves that rebalance bikes from stations with a surplus to stations with a deficit.

Each town is a transportation problem, and a single town may be too large for one task. The initial
plan matches surpluses to deficits in order along a space-filling curve. Its moves are then
partitioned into small groups, from town-wide samples down to neighbourhoods, and each group is replaced
by the minimum-cost moves with the same net effect. The plan is complete and feasible after every step.

All towns use the same stopping criterion. Linear programming duality gives a lower bound on a town's cost, and
the town is finished when its cost is within ``MAX_OPTIMALITY_GAP`` of that bound or regrouping no longer reduces it.
"""

from __future__ import annotations

import logging
import math
from itertools import count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest

from spokeflow.functions.coordinates import cartesian_km
from spokeflow.functions.geodesic import MEAN_RADIUS_KM, geodesic_km
from spokeflow.network.transport import solve_min_cost_transport
from spokeflow.operators.endpoints import with_endpoints
from spokeflow.operators.routes import count_per_pair
from spokeflow.operators.stations import station_points
from spokeflow.operators.trips import explode_endpoints, one_way_trips
from spokeflow.plans.concurrency import repartition_by_keys
from spokeflow.plans.joins import lookup_join
from spokeflow.plans.lineage import materialize, materialize_and_measure, scratch_scope
from spokeflow.plans.running import (
    GroupSum,
    LastNonNull,
    RunningSum,
    with_running_columns,
)

logger = logging.getLogger(__name__)

MOVES_PER_GROUP = 256
MAX_OPTIMALITY_GAP = 0.1
# A town has converged when a full regrouping cycle reduces its cost by less than this fraction.
MIN_SAVING = 0.002

_STATION_TYPE = "struct<curve: bigint, id: bigint, latitude: double, longitude: double>"
_MOVES_SCHEMA = f"town string, source {_STATION_TYPE}, sink {_STATION_TYPE}, bikes bigint, cost double, group bigint, price double"
# Z-order (Morton) code: quantize the three axes to 8-metre steps and interleave their bits.
_Z_ORDER_SQL = """aggregate(sequence(20, 0), 0L, (code, place) -> code * 8
    + getbit(floor(x * 128) + 1048576, place) * 4
    + getbit(floor(y * 128) + 1048576, place) * 2
    + getbit(floor(z * 128) + 1048576, place))"""


def rebalancing_plan(
    trips: DataFrame, stations: DataFrame, moves_per_group: int = MOVES_PER_GROUP
) -> DataFrame:
    """Return within-town moves that bring every station's surplus to exactly 0 while keeping bike-kilometres low."""
    moves = _optimise_moves(
        _match_by_z_order(_compute_surpluses(trips, stations)), moves_per_group
    )
    distance = geodesic_km(
        "source.latitude", "source.longitude", "sink.latitude", "sink.longitude"
    )
    return (
        moves.groupBy("source", "sink", "town")
        .agg(F.sum("bikes").alias("bikes"))
        .withColumn("bike_km", col("bikes") * distance)
        .selectExpr(
            "source.id AS from_station_id",
            "sink.id AS to_station_id",
            "town",
            "bikes",
            "bike_km",
        )
    )


def _compute_surpluses(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each station's net inflow from rides within its own town, omitting balanced stations."""
    points = station_points(stations, "town")
    routes = with_endpoints(
        count_per_pair(one_way_trips(trips)), points.select("id", "town")
    )
    same_town_count = "if(start_town = end_town, ride_count, 0)"
    return (
        explode_endpoints(routes, gain=(f"-{same_town_count}", same_town_count))
        .groupBy(col("station_id").alias("id"))
        .agg(F.sum("gain").alias("surplus"))
        .filter("surplus != 0")
        .join(points.withColumns(cartesian_km()), "id")
        .selectExpr(
            "town",
            f"struct({_Z_ORDER_SQL} AS curve, id, latitude, longitude) AS station",
            "surplus",
        )
    )


def _match_by_z_order(surpluses: DataFrame) -> DataFrame:
    """Build the initial plan by matching each town's nth surplus bike to its nth empty dock in Z-order."""
    flagged = surpluses.withColumn("gives", col("surplus") > 0)
    cumulative = with_running_columns(
        flagged, ["town", "gives"], ["station"], up_to=RunningSum("abs(surplus)")
    )
    matched = with_running_columns(
        cumulative.withColumn("after", expr("up_to - abs(surplus)")),
        ["town"],
        ["after", "gives"],
        giver=LastNonNull("if(gives, struct(station, up_to), NULL)"),
        taker=LastNonNull("if(gives, NULL, struct(station, up_to))"),
    )
    return matched.selectExpr(
        "town",
        "if(gives, station, giver.station) AS source",
        "if(gives, taker.station, station) AS sink",
        "least(up_to, coalesce(if(gives, taker.up_to, giver.up_to), 0)) - after AS bikes",
    ).filter("bikes > 0")


def _optimise_moves(moves: DataFrame, group_size: int) -> DataFrame:
    final_moves, town_stats = None, moves.selectExpr(
        "town", "0D AS cost", "0D AS bound"
    ).limit(0)
    with scratch_scope() as keep_only:
        for cycle in count():
            moves = materialize(
                _improve_moves(moves, group_size, "source", level=0, cycle=cycle)
            )
            town_stats, (max_active_moves, cost, bound) = materialize_and_measure(
                _evaluate_convergence(moves, town_stats),
                expr("struct(max(if(done, NULL, move_count)), sum(cost), sum(bound))"),
            )
            logger.info(
                "After %d cycles, towns that need at least %s bike-kilometres cost %s",
                cycle,
                bound,
                cost,
            )
            converged_moves, moves = (
                lookup_join(
                    moves,
                    town_stats.filter(condition).select("town"),
                    ["town"],
                    "inner",
                )
                for condition in ("done", "NOT done")
            )
            final_moves = (
                converged_moves
                if final_moves is None
                else final_moves.union(converged_moves)
            )
            if not max_active_moves:
                return final_moves
            final_moves = materialize(final_moves)
            levels = range(
                1 + math.ceil(math.log(math.ceil(max_active_moves / group_size), 4))
            )
            for level, endpoint in list(product(levels, ("source", "sink")))[1:]:
                moves = materialize(
                    _improve_moves(moves, group_size, endpoint, level, cycle)
                )
                keep_only(moves, final_moves, town_stats)


def _evaluate_convergence(moves: DataFrame, previous_stats: DataFrame) -> DataFrame:
    """Return each town's ``cost``, its best lower ``bound`` so far, and a ``done`` flag.

    The dual price at any location is the minimum of price plus distance over the sources in one town-wide group. Prices
    then differ by at most the distance, so the sum of bikes * (sink price - source price) bounds any plan's cost from below.
    """
    source_prices = (
        moves.filter("group = 0")
        .groupBy("town")
        .agg(expr("collect_set(struct(source, price)) AS offers"))
    )

    def dual_price_sql(station: str) -> str:
        return f"array_min(transform(offers, offer -> offer.price + {_great_circle_km('offer.source', station)}))"

    town_stats = (
        lookup_join(moves, source_prices, ["town"])
        .withColumn(
            "rise",
            expr(f"bikes * ({dual_price_sql('sink')} - {dual_price_sql('source')})"),
        )
        .groupBy("town")
        .agg(
            F.count("*").alias("move_count"),
            F.sum("cost").alias("cost"),
            F.sum("rise").alias("rise"),
        )
        .join(
            previous_stats.selectExpr(
                "town", "cost AS last_cost", "bound AS last_bound"
            ),
            "town",
            "left",
        )
        .withColumn("bound", greatest("rise", "last_bound"))
    )
    is_converged = f"cost <= {1 + MAX_OPTIMALITY_GAP}D * bound OR coalesce(cost >= {1 - MIN_SAVING}D * last_cost, false)"
    return town_stats.selectExpr(
        "town", "move_count", "cost", "bound", f"{is_converged} AS done"
    )


def _great_circle_km(a: str, b: str) -> str:
    lat_term, lon_term = (
        f"pow(sin(radians({b}.{name} - {a}.{name}) / 2), 2)"
        for name in ("latitude", "longitude")
    )
    haversine = f"{lat_term} + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * {lon_term}"
    return f"{2 * MEAN_RADIUS_KM}D * asin(sqrt(least({haversine}, 1D)))"


def _improve_moves(
    moves: DataFrame, group_size: int, endpoint: str, level: int, cycle: int
) -> DataFrame:
    """Rank moves by the Z-order of their ``endpoint``, then re-solve groups of evenly spaced moves.

    At level 0 a group spans its whole town; each further level covers a quarter of the previous span.
    """
    order_by = ["source", "sink"] if endpoint == "source" else ["sink", "source"]
    ranked = with_running_columns(
        moves.select("town", "source", "sink", "bikes"),
        ["town"],
        order_by,
        rank=RunningSum("1"),
        in_town=GroupSum("1"),
    )
    ranked = ranked.withColumn("stride", ceil(col("in_town") / (group_size * 4**level)))
    # Offset by the golden ratio so each cycle's group boundaries differ from those of earlier cycles.
    position = f"((rank + floor({cycle * 0.618 * group_size}D * stride)) % in_town)"
    group = expr(
        f"{position} div ({group_size} * stride) * stride + {position} % stride"
    )
    grouped = repartition_by_keys(ranked.withColumn("group", group), "town", "group")
    return grouped.groupBy("town", "group").applyInArrow(_solve_group, _MOVES_SCHEMA)


def _solve_group(moves: pa.Table) -> pa.Table:
    """Return the minimum-cost equivalent moves. Great-circle distance is close enough to the geodesic to compare costs."""
    sources, supply, source_vectors = _distinct_endpoint_stations(moves, "source")
    sinks, demand, sink_vectors = _distinct_endpoint_stations(moves, "sink")
    chords = np.linalg.norm(source_vectors[:, None] - sink_vectors[None], axis=2)
    distances_km = 2 * MEAN_RADIUS_KM * np.arcsin(np.minimum(chords / 2, 1))
    flow, prices = solve_min_cost_transport(supply, demand, distances_km)
    used_arcs = np.nonzero(flow)
    return pa.table(
        {
            "town": pa.repeat(moves["town"][0], len(used_arcs[0])),
            "source": sources.take(used_arcs[0]),
            "sink": sinks.take(used_arcs[1]),
            "bikes": flow[used_arcs],
            "cost": flow[used_arcs] * distances_km[used_arcs],
            "group": pa.repeat(moves["group"][0], len(used_arcs[0])),
            "price": prices[used_arcs[0]],
        }
    )


def _distinct_endpoint_stations(
    moves: pa.Table, endpoint: str
) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """Return the distinct stations in the ``endpoint`` column, their bike totals and their unit-sphere vectors."""
    endpoints = moves[endpoint].combine_chunks()
    _, first_indices, inverse = np.unique(
        endpoints.field("id").to_numpy(), return_index=True, return_inverse=True
    )
    bike_counts = np.zeros(len(first_indices), np.int64)
    np.add.at(bike_counts, inverse, moves["bikes"].to_numpy())
    stations = endpoints.take(first_indices)
    lat, lon = (
        np.radians(stations.field(name).to_numpy())
        for name in ("latitude", "longitude")
    )
    return (
        stations,
        bike_counts,
        np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        ),
    )
