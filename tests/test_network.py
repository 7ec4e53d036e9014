import itertools
import logging
import random
from collections import Counter

import numpy as np
import pytest

from spokeflow.network import jobs, propagation
from spokeflow.network.balancing import route_matrix_balancing
from spokeflow.network.circulation import (
    route_network_strong_components,
    strong_components,
)
from spokeflow.network.communities import station_communities
from spokeflow.network.components import connected_components
from spokeflow.network.hubs import travel_times_from_hubs
from spokeflow.network.pagerank import station_pagerank
from spokeflow.network.rebalancing import rebalancing_plan
from spokeflow.network.transport import solve_min_cost_transport
from spokeflow.sources.locations import shared_folder
from spokeflow.sources.readers import read_trips
from spokeflow.sql_specs import expand_shared_sql
from tests.support.compare import assert_same_rows, run_sql, to_tuples
from tests.support.geodesy import vincenty_distance_km
from tests.support.graphs import (
    exact_pagerank,
    louvain,
    modularity,
    find_reachable_nodes,
)
from tests.support.tables import create_df, station, make_trip

DIRECTED_ROUTES_SQL = """
    SELECT start_station_id AS a, end_station_id AS b, count(*) FROM trips WHERE a <> b GROUP BY ALL ORDER BY ALL"""


def create_trips_df(spark, routes):
    return create_df(
        spark,
        "trips",
        [make_trip(a, b) for a, b, count in routes for _ in range(count)],
    )


def test_connected_components_of_long_chains_across_partitions(spark, as_if_large):
    rng = random.Random(1)
    random_ids = rng.sample(range(-(2**62), 2**62, 2**40), 300)
    edges = [
        *itertools.pairwise(range(1, 300)),
        *itertools.pairwise(random_ids),
        (500, 500),
    ]
    rng.shuffle(edges)
    result = connected_components(
        spark.createDataFrame(edges, "src bigint, dst bigint")
    )
    reachable = find_reachable_nodes(edges + [(b, a) for a, b in edges])
    assert_same_rows(
        result.collect(),
        [(node, min(members), len(members)) for node, members in reachable.items()],
    )


def test_strong_components_of_a_chain_of_cycles_and_a_long_ring(spark):
    cycles = [(3 * i + j, 3 * i + (j + 1) % 3) for i in range(8) for j in range(3)]
    bridges = [(3 * i, 3 * i + 3) for i in range(10)]
    arcs = cycles + bridges + [(100 + i, 100 + (i + 1) % 400) for i in range(400)]
    reachable = find_reachable_nodes(arcs)
    nodes = spark.createDataFrame([(node,) for node in reachable], "node bigint")
    result = strong_components(
        nodes, spark.createDataFrame(arcs, "src bigint, dst bigint")
    )
    components = {
        node: {other for other in reachable[node] if node in reachable[other]}
        for node in reachable
    }
    assert_same_rows(
        result.collect(),
        [(node, min(members), len(members)) for node, members in components.items()],
    )


def test_flags_sink_components_with_incoming_routes(spark):
    routes = [
        (1, 2, 3),
        (2, 1, 3),
        (2, 3, 3),
        (3, 4, 3),
        (4, 3, 3),
        (4, 1, 2),
        (5, 5, 9),
        (6, None, 9),
    ]
    assert_same_rows(
        route_network_strong_components(create_trips_df(spark, routes)).collect(),
        [
            (1, 1, 2, False),
            (2, 1, 2, False),
            (3, 3, 2, True),
            (4, 3, 2, True),
            (5, 5, 1, False),
        ],
    )


def test_travel_times_follow_long_chains_and_prefer_fewer_legs(spark):
    legs = [(i, i + 1, 10) for i in range(500)] + [(0, 2, 20), (0, 400, 5000)]
    rides = [
        make_trip(a, b, duration=seconds + offset)
        for a, b, seconds in legs
        for offset in (-1, 0, 7, 99)
    ]
    result = travel_times_from_hubs(
        create_df(spark, "trips", rides),
        create_df(spark, "stations", [station(0, 1, 1, town="A")]),
    )
    assert_same_rows(
        result.collect(), [(i, 0, 10 * i, i - (i >= 2)) for i in range(501)]
    )


def test_propagation_reprocesses_only_changed_regions_and_releases_intermediate_tables(
    spark, caplog, monkeypatch
):
    caplog.set_level(logging.INFO, propagation.__name__)
    monkeypatch.setattr(propagation, "MAX_REGION_ARCS", 60)
    small_chain = [(n, n + 1) for n in range(50)]
    large_star = [(100, 100 + n) for n in range(1, 100)]
    tail = [(n, n + 1) for n in range(199, 204)]
    arcs = spark.createDataFrame(
        small_chain + large_star + tail, "src bigint, dst bigint"
    )
    arcs = propagation.with_network_ids(arcs.selectExpr("*", "1L AS legs"))
    initial_table_count = len(shared_folder(spark).names())

    result = propagation.least_labels(
        arcs,
        spark.range(0, 101, 100).selectExpr("id AS node", "id AS origin"),
        ["legs"],
    )
    expected_legs = (
        {n: n for n in range(51)}
        | {100: 0}
        | {n: max(1, n - 198) for n in range(101, 205)}
    )
    assert dict(result["node", "legs"].collect()) == expected_legs
    counts_per_pass = [
        record.args[1]
        for record in caplog.records
        if record.name == propagation.__name__
    ]
    assert counts_per_pass == [50 + 99, 50 + 1, 1, 1, 1, 1, 0]
    assert len(shared_folder(spark).names()) == initial_table_count + 1


def test_pagerank_on_sample_tables(spark, sample_dir):
    expected = exact_pagerank(to_tuples(run_sql(DIRECTED_ROUTES_SQL, sample_dir)))
    assert dict(jobs.station_pagerank(spark, sample_dir).collect()) == pytest.approx(
        expected, rel=1e-3
    )


def test_pagerank_with_dangling_nodes_a_hub_and_a_cycle(spark):
    routes = [(i, 0, 1) for i in range(10, 200)] + [
        (0, 1, 5),
        (1, 0, 1),
        (10, 2, 7),
        (3, 4, 1),
    ]
    result = station_pagerank(
        create_trips_df(spark, [*routes, (0, 0, 4), (None, 1, 1)])
    )
    assert dict(result.collect()) == pytest.approx(exact_pagerank(routes), rel=1e-3)


def test_balanced_matrix_matches_arrival_totals(spark):
    routes = [
        (1, 2, 2),
        (1, 3, 2),
        (2, 3, 4),
        (1, None, 4),
        (None, 3, 2),
        (9, None, 50),
    ]
    cells = route_matrix_balancing(
        create_trips_df(spark, routes), iterations=2
    ).collect()
    arrivals = {
        end: sum(cell.balanced_rides for cell in cells if cell.end_station_id == end)
        for end in (2, 3)
    }
    assert arrivals == pytest.approx({2: 2 * 1.2, 3: 8 * 1.2})


def assert_zone_quality(rows, routes):
    communities = {row.station_id: row.community_id for row in rows}
    degree = Counter()
    for a, b, count in routes:
        degree.update({a: count, b: count})
    assert {row.station_id: row.degree for row in rows} == degree
    internal_arcs = [
        arc
        for a, b, _ in routes
        if communities[a] == communities[b]
        for arc in ((a, b), (b, a))
    ]
    assert {
        node: min(members)
        for node, members in find_reachable_nodes(
            internal_arcs + [(n, n) for n in communities]
        ).items()
    } == communities
    assert modularity(routes, communities) >= modularity(routes, louvain(routes)) - 0.03


def test_communities_approach_louvain_modularity_and_are_partition_independent(
    spark, sample_dir
):
    communities = jobs.station_communities(spark, sample_dir).collect()
    assert_zone_quality(
        communities, to_tuples(run_sql(DIRECTED_ROUTES_SQL, sample_dir))
    )
    assert_same_rows(
        station_communities(read_trips(spark, sample_dir).repartition(5)).collect(),
        communities,
    )


def test_communities_of_one_large_town_with_a_dominant_hub(spark):
    rng = np.random.default_rng(2)
    points = rng.uniform(0, 8, (120, 2))
    ride_counts = rng.poisson(
        3 * np.exp(-np.linalg.norm(points[:, None] - points, axis=2))
    )
    ride_counts[0] += ride_counts.sum() // 240
    routes = [
        (a, b, int(count))
        for (a, b), count in np.ndenumerate(ride_counts)
        if count and a != b
    ]
    assert_zone_quality(
        station_communities(create_trips_df(spark, routes)).collect(), routes
    )


@pytest.mark.parametrize("seed", range(20))
def test_transport_cost_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(0, 4, 7)
    sinks = rng.integers(0, 3, 7)
    supply = np.bincount(sources, minlength=4)
    demand = np.bincount(sinks, minlength=3)
    cost = rng.integers(0, 6, (4, 3)).astype(float)
    flow, dual_prices = solve_min_cost_transport(supply, demand, cost)
    adjusted_cost = dual_prices[:, None] + cost
    assert (adjusted_cost == adjusted_cost[supply > 0].min(axis=0))[flow > 0].all()
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == supply).all()
        and (flow.sum(axis=0) == demand).all()
    )
    assert (flow * cost).sum() == min(
        cost[sources, assignment].sum()
        for assignment in set(itertools.permutations(sinks))
    )


def assert_plan_rebalances_stations(moves, stations, max_excess):
    """Assert that the moves balance every station at near-optimal cost, and return the optimal cost.

    ``stations`` maps each ID to its town, latitude, longitude and surplus.
    """
    optimal_cost, allowed_move_km = 0, {}
    for town in {values[0] for values in stations.values()}:
        source_ids, sink_ids = (
            [i for i, s in stations.items() if s[0] == town and sign * s[3] > 0]
            for sign in (1, -1)
        )
        sources, sinks = (
            np.array([stations[i][1:] for i in ids], float)
            for ids in (source_ids, sink_ids)
        )
        km = vincenty_distance_km(
            sources[:, :1], sources[:, 1:2], sinks[:, 0], sinks[:, 1]
        )
        optimal_cost += (
            solve_min_cost_transport(
                sources[:, 2].astype(int), -sinks[:, 2].astype(int), km
            )[0]
            * km
        ).sum()
        allowed_move_km.update(
            zip(itertools.product(source_ids, sink_ids, [town]), km.ravel())
        )

    remaining_surplus = {
        station_id: surplus for station_id, (_, _, _, surplus) in stations.items()
    }
    for move in moves:
        assert move.bikes > 0 and move.bike_km == pytest.approx(
            move.bikes * allowed_move_km.pop(move[:3]), rel=1e-9
        )
        remaining_surplus[move.from_station_id] -= move.bikes
        remaining_surplus[move.to_station_id] += move.bikes
    assert not any(remaining_surplus.values())
    assert sum(move.bike_km for move in moves) <= (1 + max_excess) * optimal_cost
    return optimal_cost


def test_rebalancing_on_sample_tables(spark, sample_dir):
    surplus_sql = expand_shared_sql("""
        SELECT id, town, latitude, longitude, sum(gain)::BIGINT
        FROM (
            SELECT unnest([a.id, b.id]) AS id, unnest([-1, 1]) AS gain
            FROM trips JOIN {points} a ON a.id = start_station_id JOIN {points} b ON b.id = end_station_id
            WHERE a.town = b.town
        ) gains JOIN {points} points USING (id)
        GROUP BY ALL""")
    stations = {row[0]: row[1:] for row in to_tuples(run_sql(surplus_sql, sample_dir))}
    assert_plan_rebalances_stations(
        jobs.rebalancing_plan(spark, sample_dir).collect(), stations, max_excess=0.01
    )


def test_rebalancing_a_town_much_larger_than_one_group(spark, caplog):
    caplog.set_level(logging.INFO, "spokeflow.network.rebalancing")
    rng = np.random.default_rng(3)
    latitudes = rng.normal(-17, 0.03, 600)
    longitudes = (rng.normal(180, 0.03, 600) + 180) % 360 - 180
    starts = np.where(rng.random(6000) < 1 / 3, 0, rng.integers(0, 600, 6000))
    ends = np.where(rng.random(6000) < 0.3, 0, rng.integers(0, 600, 6000))
    surplus = np.bincount(ends, minlength=600) - np.bincount(starts, minlength=600)
    stations = {i: ("Big", latitudes[i], longitudes[i], surplus[i]) for i in range(600)}
    station_rows = [
        station(i, latitudes[i], longitudes[i], town="Big") for i in range(600)
    ] + [station(600, 0, 0)]
    rides = [make_trip(a, b) for a, b in zip(starts, ends)] + [
        make_trip(1, 600),
        make_trip(None, 2),
        make_trip(3, 999),
    ]
    plan = rebalancing_plan(
        create_df(spark, "trips", rides),
        create_df(spark, "stations", station_rows),
        moves_per_group=64,
    )
    optimal_cost = assert_plan_rebalances_stations(
        plan.collect(), stations, max_excess=0.15
    )
    _, lower_bound, _ = caplog.records[-1].args
    assert 0.5 * optimal_cost < lower_bound < 1.006 * optimal_cost


@pytest.mark.parametrize(
    "job", [jobs.station_pagerank, jobs.station_communities, jobs.rebalancing_plan]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
