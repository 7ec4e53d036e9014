"""Test jobs on small inputs against hand-computed results. Stations lie on the equator to keep distances simple."""

from datetime import date
from decimal import Decimal

import pytest

from spokeflow.catalog import get_all_jobs
from tests.support.compare import assert_same_rows
from tests.support.geodesy import KM_PER_DEGREE
from tests.support.tables import at, station, make_trip, write_tables

# Station n is at longitude n * STEP_DEGREES. ID 9 is not in the stations table.
STEP_DEGREES = 0.01
STEP_KM = STEP_DEGREES * KM_PER_DEGREE
STATIONS = [station(n, 0, n * STEP_DEGREES) for n in (1, 2, 3)]


@pytest.fixture
def result_of(spark, tmp_path):
    def run_job(job_name, **tables):
        return get_all_jobs()[job_name](
            spark, write_tables(tmp_path, **{"stations": STATIONS, **tables})
        ).collect()

    return run_job


def ride(ride_id, start_longitude, end_longitude, waypoints=None):
    """Build a dockless ride record between two longitudes on the equator."""
    endpoints = {
        "start_latitude": 0.0,
        "start_longitude": start_longitude,
        "end_latitude": 0.0,
        "end_longitude": end_longitude,
    }
    return {"ride_id": ride_id, **endpoints, "waypoints": waypoints}


def put(change_id, station_id, latitude, longitude, kind="put", day=0):
    values = {"latitude": latitude, "longitude": longitude, "changed_at": at(days=day)}
    return {
        "change_id": change_id,
        "station_id": station_id,
        "change_kind": kind,
        **values,
    }


def test_top_routes_breaks_ties_by_id_and_limits_each_ranking_to_100(result_of):
    trips = [make_trip(2, 1), make_trip(1, 2)] * 2 + [
        make_trip(1, 3),
        *[make_trip(1, None)] * 5,
        *(make_trip(9, n) for n in range(100, 200)),
    ]
    rows = sorted(result_of("top_routes", trips=trips))
    assert [row[:2] for row in rows] == [
        (ranking, rank) for ranking in ("km", "rides") for rank in range(1, 101)
    ]
    assert [row[2:5] for row in rows[:4]] == [
        (1, 2, 2),
        (1, 3, 1),
        (2, 1, 2),
        (9, 100, 1),
    ]
    assert [row[2:5] for row in rows[100:104]] == [
        (1, 2, 2),
        (2, 1, 2),
        (1, 3, 1),
        (9, 100, 1),
    ]
    assert [row.total_distance_km for row in rows[:4]] == pytest.approx(
        [2 * STEP_KM, 2 * STEP_KM, 2 * STEP_KM, 0]
    )


def test_district_flow_matrix_labels_missing_locations_as_unknown(result_of):
    locations = [("A", "North"), ("A", None), (None, "North")]
    stations = [
        {**row, "town": town, "district": district}
        for row, (town, district) in zip(STATIONS, locations)
    ]
    trips = [
        make_trip(1, 2),
        make_trip(1, 2),
        make_trip(1, 3),
        make_trip(1, 9),
        make_trip(None, 1),
    ]
    assert_same_rows(
        result_of("district_flow_matrix", trips=trips, stations=stations),
        [
            ("district", "A", "North", "A", "(unknown)", 2, 2 * STEP_KM),
            ("district", "A", "North", "(unknown)", "North", 1, 2 * STEP_KM),
            ("district", "A", "North", "(unknown)", "(unknown)", 1, 0.0),
            ("town", "A", None, "A", None, 2, 2 * STEP_KM),
            ("town", "A", None, "(unknown)", None, 2, 2 * STEP_KM),
            ("all", None, None, None, None, 4, 4 * STEP_KM),
        ],
    )


def test_hourly_demand_averages_over_network_active_days_and_breaks_peak_ties_by_earliest_hour(
    result_of,
):
    departures = [
        (1, 0, 17),
        (1, 0, 8),
        (2, 1, 9),
        (1, 5, 23),
        (1, 5, 23),
        (1, 5, 0),
        (None, 2, 0),
    ]
    trips = [
        make_trip(station_id, None, start_date=at(days=day, hours=hour))
        for station_id, day, hour in departures
    ]
    assert sorted(
        result_of("hourly_demand_profile", trips=[*trips, make_trip(1, 2)])
    ) == [
        (1, "weekday", 8, 1, 0.5, True),
        (1, "weekday", 17, 1, 0.5, False),
        (1, "weekend", 0, 1, 1.0, False),
        (1, "weekend", 23, 2, 2.0, True),
        (2, "weekday", 9, 1, 0.5, True),
    ]


def test_distance_histogram_puts_20_km_and_above_in_last_bucket(result_of):
    stations = [
        *STATIONS,
        station(4, 0, 18 * STEP_DEGREES),
        station(5, 0, 19 * STEP_DEGREES),
        station(6, 0, 101 * STEP_DEGREES),
    ]
    trips = [
        make_trip(1, end_station_id, bike_model="classic")
        for end_station_id in (2, 4, 5, 6, 1, 9)
    ] + [make_trip(3, 1)]
    assert_same_rows(
        result_of("distance_histogram", trips=trips, stations=stations),
        [
            ("classic", 2, 1, STEP_KM, 0.25),
            ("classic", 37, 1, 17 * STEP_KM, 0.5),
            ("classic", 40, 2, 118 * STEP_KM, 1.0),
            (None, 4, 1, 2 * STEP_KM, 1.0),
        ],
    )


def test_route_travel_times_interpolates_percentiles_and_skips_invalid_durations(
    result_of,
):
    trips = [
        make_trip(1, 2, duration=seconds)
        for seconds in (100, 200, 400, 1400, 0, -5, None)
    ]
    assert_same_rows(
        result_of(
            "route_travel_times",
            trips=[*trips, make_trip(3, 3, duration=50), make_trip(1, 9, duration=60)],
        ),
        [
            (1, 2, 4, 300.0, 1100.0, 12 * STEP_KM),
            (3, 3, 1, 50.0, 50.0, 0.0),
            (1, 9, 1, 60.0, 60.0, None),
        ],
    )


def test_bike_mileage_accumulates_across_months_and_uses_latest_trip_version(result_of):
    trip_versions = [
        (1, 2, -10, 0),
        (1, 3, -10, 1),
        (2, 2, 0, 0),
        (2, 2, 0, 0),
        (3, 9, 1, 0),
        (4, None, 30, 0),
    ]
    trips = [
        make_trip(
            1,
            end_station_id,
            rental_id=rental_id,
            bike_id=7,
            start_date=at(days=start_day),
            loaded_at=at(days=load_day),
        )
        for rental_id, end_station_id, start_day, load_day in trip_versions
    ]
    assert_same_rows(
        result_of(
            "bike_mileage",
            trips=[*trips, make_trip(1, 2, rental_id=5, start_date=at())],
        ),
        [
            (7, date(2024, 2, 1), 1, 0, 2 * STEP_KM, 2 * STEP_KM),
            (7, date(2024, 3, 1), 2, 1, STEP_KM, 3 * STEP_KM),
            (7, date(2024, 4, 1), 1, 1, 0.0, 3 * STEP_KM),
        ],
    )


def test_unknown_stations_counts_round_trips_twice_and_breaks_name_ties_by_code_point(
    result_of,
):
    trips = [
        make_trip(
            9,
            9,
            start_date=at(days=1),
            start_station_name="pier",
            end_station_name="Pier",
        ),
        make_trip(9, None, start_date=at(days=3)),
        make_trip(1, 9, start_station_name="Gate"),
        make_trip(None, 8),
    ]
    assert_same_rows(
        result_of(
            "unknown_stations", trips=trips, stations=[*STATIONS, station(None, 0, 0)]
        ),
        [(9, 2, 2, at(days=1), at(days=3), "Pier"), (8, 0, 1, None, None, None)],
    )


def test_only_rides_above_40_kmh_are_flagged_as_implausible(result_of):
    trips = [make_trip(1, 2, duration=seconds) for seconds in (100, 100, 101, 0, None)]
    rows = result_of(
        "implausible_speed_rides",
        trips=[*trips, make_trip(1, 1, duration=1), make_trip(1, 9, duration=1)],
    )
    assert_same_rows(rows, [(1, 1, 2, 100, STEP_KM, 36 * STEP_KM)] * 2)


def test_routes_are_restated_when_station_is_moved_added_or_deleted(result_of):
    changes = [
        put(1, 1, " 0.0 ", "1e-2"),
        put(2, 2, "0", "0.05", day=2),
        put(3, 2, "0", "0.09", day=1),
        put(4, 3, None, None, kind="delete"),
        put(5, 9, "0", "0.02"),
        put(6, 1, "0", "0,5", day=3),
    ]
    assert_same_rows(
        result_of(
            "route_summary_restated",
            station_changes=changes,
            trips=[make_trip(1, n) for n in (1, 2, 2, 3, 9, None)],
        ),
        [
            (1, 2, 2, 2 * STEP_KM, 8 * STEP_KM),
            (1, 3, 1, 2 * STEP_KM, 0.0),
            (1, 9, 1, 0.0, STEP_KM),
        ],
    )


def test_reconciliation_assigns_each_route_status(result_of):
    zero_km = Decimal("0.00")
    assert_same_rows(
        result_of(
            "report_reconciliation",
            trips=[
                make_trip(1, 2),
                make_trip(1, 2),
                make_trip(3, 3),
                make_trip(9, 9),
                make_trip(9, None),
            ],
        ),
        [
            (1, 2, 2, Decimal("2.23"), Decimal("2.23"), "measured"),
            (3, 3, 1, zero_km, zero_km, "round_trip"),
            (9, 9, 1, None, zero_km, "unknown_station"),
            (9, None, 1, None, None, "null_id"),
        ],
    )


def test_gps_track_lengths_skips_invalid_waypoints_and_keeps_duplicates(result_of):
    valid_point = {"latitude": 0.0, "longitude": 3 * STEP_DEGREES}
    invalid_point = {"latitude": 91.0, "longitude": 0.0}
    rides = [
        ride(1, 0, STEP_DEGREES, [valid_point, None, invalid_point, valid_point]),
        ride(2, 0, 360, [valid_point]),
        ride(3, 0, 1, [invalid_point]),
    ]
    rows = result_of(
        "gps_track_lengths", gps_rides=[*rides, ride(4, None, 1, [valid_point])]
    )
    assert_same_rows(
        rows, [(1, 2, 5 * STEP_KM, STEP_KM, 5.0), (2, 1, 6 * STEP_KM, 0.0, None)]
    )


def test_gps_points_snap_to_nearest_station_within_radius_including_across_antimeridian(
    result_of,
):
    stations = [
        *STATIONS,
        station(0, 0, 2 * STEP_DEGREES),
        station(4, 0, 1.3 * STEP_DEGREES),
        station(5, 0, -179.999),
    ]
    rides = [
        ride(1, 1.1 * STEP_DEGREES, 2.1 * STEP_DEGREES),
        ride(2, 1.2 * STEP_DEGREES, 3.27 * STEP_DEGREES),
        ride(3, 179.999, 179.999),
    ]
    assert_same_rows(
        result_of(
            "gps_rides_to_routes",
            gps_rides=[*rides, ride(4, 0, None)],
            stations=stations,
        ),
        [(1, 0, 1, STEP_KM), (4, None, 1, 2.07 * STEP_KM), (5, 5, 1, 0.0)],
    )


def test_hotspot_requires_at_least_five_connected_unserved_gps_points(result_of):
    hotspot_rides = [
        ride(5, STEP_DEGREES, 1),
        ride(6, 1.0017, 1.0034),
        ride(7, 1.0051, 1.0051),
    ]
    small_cluster_rides = [ride(1, 1.007, 1.007), ride(2, 1.007, 1.007)]
    served_rides = [ride(n, STEP_DEGREES, STEP_DEGREES) for n in (10, 11, 12)]
    assert result_of(
        "unserved_demand_hotspots",
        gps_rides=hotspot_rides + small_cluster_rides + served_rides,
    ) == [(5, "end", 5, 3)]


def test_three_rides_in_either_direction_connect_two_stations(result_of):
    routes = [
        (5, 2),
        (5, 2),
        (2, 5),
        *[(5, 9)] * 3,
        (9, 3),
        (3, 9),
        *[(4, 4)] * 3,
        *[(1, None)] * 3,
    ]
    rows = result_of(
        "route_network_components", trips=[make_trip(*route) for route in routes]
    )
    assert sorted(rows) == [(2, 2, 3), (3, 3, 1), (4, 4, 1), (5, 2, 3), (9, 2, 3)]


def test_station_lookup_selects_max_coordinate_pair_and_measures_distance_to_conflicting_points(
    result_of,
):
    stations = [
        station(1, 0, STEP_DEGREES),
        station(1, 0, STEP_DEGREES),
        station(1, 0, 4 * STEP_DEGREES),
        station(None, 5, 6),
    ]
    assert_same_rows(
        result_of(
            "station_lookup",
            stations=[*stations, station(2, 0, 3), station(2, 1e-13, 2)],
        ),
        [
            (1, 0.0, 0.04, 3, 2, 3 * STEP_KM),
            (2, 1e-13, 2.0, 2, 2, KM_PER_DEGREE),
            (None, 5.0, 6.0, 1, 1, 0.0),
        ],
    )


def test_raw_coordinates_get_first_matching_validation_status(result_of):
    cases = [
        ((" +5.50 ", "-1.8E2"), ("ok", 5.5, -180.0)),
        ((".5", "0"), ("ok", 0.5, 0.0)),
        (("n/a", "  "), ("missing", None, None)),
        ((None, "1"), ("missing", None, None)),
        (("99", "1,5"), ("not_numeric", None, None)),
        (("NaN", "1"), ("not_numeric", None, None)),
        (("1.5d", "1"), ("not_numeric", None, None)),
        (("90.01", "1"), ("out_of_range", None, None)),
    ]
    changes = [
        put(change_id, None, *raw_coords)
        for change_id, (raw_coords, _) in enumerate(cases)
    ] + [put(99, 1, "1", "1", "PUT")]
    rows = result_of("station_coordinates", station_changes=changes)
    assert sorted(rows) == [
        (change_id, None, *expected) for change_id, (_, expected) in enumerate(cases)
    ]


def test_ride_distances_looks_up_start_and_end_stations_independently(result_of):
    trips = [
        make_trip(1, 3),
        make_trip(1, 3),
        make_trip(2, 2),
        make_trip(9, 2),
        make_trip(1, None),
    ]
    assert_same_rows(
        result_of(
            "ride_distances",
            trips=trips,
            stations=[*STATIONS, *STATIONS, station(None, 1, 1)],
        ),
        [
            *[(1, 1, 3, 0.0, 0.01, 0.0, 0.03, 2 * STEP_KM)] * 2,
            (1, 2, 2, 0.0, 0.02, 0.0, 0.02, 0.0),
            (1, 9, 2, None, None, 0.0, 0.02, None),
            (1, 1, None, 0.0, 0.01, None, None, None),
        ],
    )
