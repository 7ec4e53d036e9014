from collections import defaultdict

import numpy as np
import pytest

from spokeflow.functions.coordinates import cartesian_km
from spokeflow.plans.lineage import materialize
from spokeflow.spatial import jobs, linkage, proximity, siting
from spokeflow.spatial.siting import MAX_DOCKS, MIN_DOCKS, SPACING_KM, new_station_sites
from spokeflow.spatial.stations import nearest_stations
from spokeflow.spatial.traffic import traffic_map
from spokeflow.sql_specs import expand_shared_sql, load_sql_spec
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    to_tuples,
)
from tests.support.geodesy import KM_PER_DEGREE, approx_distance_km
from tests.support.graphs import find_reachable_nodes
from tests.support.sessions import get_executed_plan
from tests.support.tables import create_df, station, make_trip


def generate_clustered_points(rng, centres, size, std_devs):
    """Return latitude and longitude arrays with `size` Gaussian samples per centre and standard deviation."""
    points = np.concatenate(
        [
            rng.normal(centre, std_dev, (size, 2))
            for centre in centres
            for std_dev in std_devs
        ]
    )
    return np.minimum(points[:, 0], 90), (points[:, 1] + 180) % 360 - 180


def distance_matrix(latitudes, longitudes):
    return approx_distance_km(
        latitudes[:, None], longitudes[:, None], latitudes[None], longitudes[None]
    )


def cluster_points(spark, latitudes, longitudes):
    rows = [
        (i, float(lat), float(lon))
        for i, (lat, lon) in enumerate(zip(latitudes, longitudes))
    ]
    points = spark.createDataFrame(
        rows, "id int, latitude double, longitude double"
    ).withColumns(cartesian_km())
    clusters = defaultdict(set)
    for point_id, cluster_id in (
        linkage.with_cluster_id(points, 0.2).select("id", "group_id").collect()
    ):
        clusters[cluster_id].add(point_id)
    return set(map(frozenset, clusters.values()))


def test_nearest_stations_handles_dense_colocated_and_sparse_points(spark):
    latitudes, longitudes = generate_clustered_points(
        np.random.default_rng(1), [(-17, 180), (70, 20)], 300, [0, 0.001, 0.1]
    )
    distances_km = distance_matrix(latitudes, longitudes) + np.diag(
        np.full(len(latitudes), np.inf)
    )
    expected = [
        (i, rank, int(j), distances_km[i, j])
        for i in range(len(distances_km))
        for rank, j in enumerate(distances_km[i].argsort(kind="stable")[:3], 1)
        if distances_km[i, j] <= 1
    ]
    stations = create_df(
        spark,
        "stations",
        [station(i, *point) for i, point in enumerate(zip(latitudes, longitudes))],
    )
    assert_same_rows(nearest_stations(stations).collect(), expected)


@pytest.mark.parametrize(
    "job", [jobs.gps_rides_to_routes, jobs.unserved_demand_hotspots]
)
def test_results_match_sql_spec_with_small_initial_search_radius(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(proximity, "MAX_SITES_PER_CUBE", 1)
    assert_matches_sql(
        job(spark, awkward_dir), load_sql_spec("spatial", job.__name__), awkward_dir
    )


def test_clusters_match_brute_force_connected_components(spark):
    rng = np.random.default_rng(2)
    latitudes, longitudes = generate_clustered_points(
        rng, rng.normal((0, 180), 0.004, (12, 2)), 40, [0.00005, 0.0002]
    )
    edges = np.argwhere(distance_matrix(latitudes, longitudes) <= 0.2).tolist()
    expected = set(map(frozenset, find_reachable_nodes(edges).values()))
    assert 1 < len(expected) < 12
    assert cluster_points(spark, latitudes, longitudes) == expected


def test_dense_parallel_lines_cluster_only_within_distance_threshold(spark):
    positions = np.linspace(0, 0.05, 200)
    offsets = np.repeat([0, 0.199, 0.401], len(positions))
    north = (np.tile(positions, 3) + offsets) / np.sqrt(2)
    east = (np.tile(positions, 3) - offsets) / np.sqrt(2)
    clusters = cluster_points(spark, north / 110.574276, east / KM_PER_DEGREE)
    assert clusters == {frozenset(range(400)), frozenset(range(400, 600))}


@pytest.mark.parametrize(
    ("path", "tiles"),
    [
        ([(0.5, 0.5), (2.5, 1.1)], {(0, 0): 1, (1, 0): 0, (2, 0): 0, (2, 1): 1}),
        ([(-0.5, -0.5), (0.5, 0.5)], {(-1, -1): 1, (0, 0): 1}),
        ([(-0.5, 0.5), (0.5, -0.5)], {(-1, 0): 1, (0, 0): 0, (0, -1): 1}),
        ([(0, 0), (0, -2.5), (0, 0)], {(0, 0): 2, (0, -1): 0, (0, -2): 0, (0, -3): 1}),
        ([(0.5, 0), (0, 99_000), (20.5, 0)], {(0, 0): 1, (20, 0): 1}),
        (
            [(2**17 - 1.5, 0), (2**17, 0)],
            {(2**17 - 2, 0): 1, (2**17 - 1, 0): 0, (-(2**17), 0): 1},
        ),
    ],
    ids=[
        "sloping",
        "past a corner",
        "through a corner",
        "along an edge",
        "gap",
        "date line",
    ],
)
def test_traffic_map_counts_traversed_tiles_in_both_directions(spark, path, tiles):
    """Positions are offsets in zoom-18 tiles east and south of the map centre, where tiles are nearly square."""
    fixes = [
        {"latitude": -y * 360 / 2**18, "longitude": x * 360 / 2**18} for x, y in path
    ]
    rides = [
        {"ride_id": 1, "waypoints": fixes},
        {"ride_id": 2, "waypoints": [None, *reversed(fixes)]},
    ]
    rows = traffic_map(create_df(spark, "gps_rides", rides)).collect()
    for zoom in range(10, 19):
        expected = defaultdict(int)
        for (x, y), fix_count in tiles.items():
            expected[x + 2**17 >> 18 - zoom, y + 2**17 >> 18 - zoom, 2] += 2 * fix_count
        assert {row[1:4]: row.fix_count for row in rows if row.zoom == zoom} == expected


def test_sites_are_placed_near_unserved_demand_and_overloaded_stations(spark):
    def make_rides(longitude, count):
        return [
            {"start_latitude": 0.0, "start_longitude": longitude + n * 1e-6}
            for n in range(count)
        ]

    served = make_rides(0.001, 90)
    hotspot = make_rides(179.9999, 300)
    sparse = make_rides(50, 4)
    sites = new_station_sites(
        create_df(
            spark,
            "gps_rides",
            [
                {"ride_id": n, **ride}
                for n, ride in enumerate(served + hotspot + sparse)
            ],
        ),
        create_df(spark, "trips", [make_trip(0, end) for end in range(1, 10)] * 50),
        create_df(
            spark, "stations", [station(i, 0, i, docks_count=10) for i in range(10)]
        ),
    )
    coverage, relief = sorted(sites.collect(), key=lambda site: site.purpose)
    assert approx_distance_km(
        coverage.latitude, coverage.longitude, 0, 180
    ) < 0.05 and coverage[3:6] == (34, 300, 0)
    assert SPACING_KM < approx_distance_km(
        relief.latitude, relief.longitude, 0, 0
    ) < 0.15 and relief[3:6] == (30, 0, 270)
    assert (coverage.purpose, relief.purpose) == ("coverage", "relief")


def test_site_search_iterations_avoid_broadcast_joins(spark, monkeypatch):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(siting, "materialize", record_plan_and_materialize)
    rides = [
        {"ride_id": n, "start_latitude": 0.0, "start_longitude": 5.0} for n in range(8)
    ]
    [site] = new_station_sites(
        create_df(spark, "gps_rides", rides),
        create_df(spark, "trips", [make_trip(0, 1)] * 10),
        create_df(
            spark, "stations", [station(i, 0, i, docks_count=10) for i in range(2)]
        ),
    ).collect()
    assert site.dockless_movements == 8
    assert any("Join" in plan for plan in plans) and not any(
        "Broadcast" in plan for plan in plans
    )


def assert_valid_site_capacity_and_spacing(sites, station_points):
    latitudes, longitudes = (
        np.array([site[1:3] for site in sites] + station_points).reshape(-1, 2).T
    )
    distances_km = distance_matrix(latitudes, longitudes) + np.eye(len(latitudes))
    assert (distances_km[: len(sites)] > 0.999 * SPACING_KM).all()
    assert all(MIN_DOCKS <= site.docks_count <= MAX_DOCKS for site in sites)


def test_excess_demand_of_adjacent_stations_is_fully_allocated_to_valid_sites(spark):
    points = [(0, 0), (0, 0.002), *((1, n) for n in range(2, 100))]
    sites = new_station_sites(
        create_df(spark, "gps_rides", []),
        create_df(
            spark,
            "trips",
            [make_trip(0, 1)] * 4902 + [make_trip(n, n) for n in range(2, 100)],
        ),
        create_df(
            spark,
            "stations",
            [station(n, *point, docks_count=10) for n, point in enumerate(points)],
        ),
    ).collect()
    assert len(sites) == 16 and sum(site.relieved_movements for site in sites) == 2 * (
        4902 - 200
    )
    assert_valid_site_capacity_and_spacing(sites, points)
    assert max(site.walk_km for site in sites) < 0.5


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_sites_cover_unserved_demand_without_double_counting(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    unserved = to_tuples(
        run_sql(
            expand_shared_sql(
                "SELECT latitude, longitude FROM {snapped_fixes} WHERE id IS NULL"
            ),
            data_dir,
        )
    )
    sites = jobs.new_station_sites(spark, data_dir).collect()
    assert len({site.site_id for site in sites}) == len(sites)
    assert_valid_site_capacity_and_spacing(
        sites,
        to_tuples(
            run_sql(
                expand_shared_sql("SELECT latitude, longitude FROM {points}"), data_dir
            )
        ),
    )
    assert (
        0.5 * len(unserved)
        <= sum(site.dockless_movements for site in sites)
        <= len(unserved)
    )
    for site in sites:
        is_nearby = (
            approx_distance_km(
                *np.array(unserved).T,
                np.array([site.latitude]),
                np.array([site.longitude]),
            )
            <= 0.48
        )
        assert (
            site.dockless_movements <= is_nearby.sum() and site.docks_count >= MIN_DOCKS
        )
