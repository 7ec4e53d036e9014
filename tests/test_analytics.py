"""Tests for the analytics jobs, using small inputs with hand-computed results."""

import re
from datetime import date

import pytest

from spokeflow.analytics import fleet, outages, routes, stations, trends
from spokeflow.sources.readers import read_trips
from spokeflow.sql_specs import load_sql_spec
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.geodesy import KM_PER_DEGREE
from tests.support.sessions import get_executed_plan
from tests.support.tables import (
    at,
    create_df,
    make_rental,
    station,
    make_trip,
    write_tables,
)


def test_top_destinations_computes_shares_over_all_one_way_rides_and_breaks_ties_by_lowest_id(
    spark,
):
    trips = [make_trip(1, end) for end in (5, 5, 4, 3, 2, 1, None)]
    assert_same_rows(
        routes.top_destinations(create_df(spark, "trips", trips)).collect(),
        [(1, 1, 5, 2, 0.4), (1, 2, 2, 1, 0.2), (1, 3, 3, 1, 0.2)],
    )


def test_route_concentration_and_asymmetry(spark):
    trips_df = create_df(
        spark,
        "trips",
        [make_trip(2, 1)] * 3 + [make_trip(1, 2), make_trip(1, 1), make_trip(None, 1)],
    )
    assert_same_rows(
        routes.route_concentration(trips_df).collect(),
        [(2, 1, 3, 1, 3, 0.6), (1, 1, 1, 2, 4, 0.8), (1, 2, 1, 3, 5, 1.0)],
    )
    assert routes.route_asymmetry(trips_df).collect() == [(1, 2, 1, 3, -0.5)]


def test_station_flows_include_unused_and_unregistered_stations(spark):
    trips_df = create_df(
        spark,
        "trips",
        [
            make_trip(1, 2),
            make_trip(1, 1),
            make_trip(1, 9),
            make_trip(1, None),
            make_trip(None, 2),
        ],
    )
    stations_df = create_df(
        spark,
        "stations",
        [station(1, 0, 0), station(2, 0, 1), station(3, 5, 5), station(None, 6, 6)],
    )
    assert_same_rows(
        stations.station_flows(trips_df, stations_df).collect(),
        [
            (1, True, 4, 1, 1, -3, 2, KM_PER_DEGREE),
            (2, True, 0, 2, 0, 2, 0, 0.0),
            (3, True, 0, 0, 0, 0, 0, 0.0),
            (9, False, 0, 1, 0, 1, 0, 0.0),
        ],
    )


def test_weekly_trend_includes_first_inactive_week_only_within_date_range(spark):
    trips_df = create_df(
        spark, "trips", [make_trip(1, 2, start_date=at(days=day)) for day in (0, 6, 21)]
    )
    assert sorted(trends.weekly_route_trend(trips_df).collect()) == [
        (date(2024, 3, 4), 1, 2, 2, 0, None),
        (date(2024, 3, 11), 1, 2, 0, 2, -1.0),
        (date(2024, 3, 25), 1, 2, 1, 0, None),
    ]


def test_rolling_seven_day_sum_includes_days_without_rides(spark):
    trips_df = create_df(
        spark,
        "trips",
        [
            make_trip(1, end, start_date=at(days=day))
            for day, end in ((0, 2), (0, None), (7, 2))
        ],
    )
    rows = sorted(
        trends.daily_network_totals(
            trips_df, create_df(spark, "stations", [])
        ).collect()
    )
    assert [(row.ride_count, row.route_count, row.rides_7d) for row in rows] == [
        (2, 1, 2),
        *[(0, 0, 2)] * 6,
        (1, 1, 1),
    ]


def test_stock_swing_nets_simultaneous_arrivals_and_departures(spark):
    rentals = [
        make_rental(1, 1, None, 10, 20),
        make_rental(2, 1, None, 30, 40),
        make_rental(3, None, 1, 0, 30),
    ]
    rentals += [make_rental(rental_id, None, 1, 0, 50) for rental_id in (4, 5, 5, 6)]
    station_rows = [station(1, 0, 0, docks_count=2), station(1, 1, 1)]
    swing_df = stations.station_stock_swing(
        create_df(spark, "trips", rentals), create_df(spark, "stations", station_rows)
    )
    assert swing_df.collect() == [(1, date(2024, 3, 4), 1, 3, 2, True)]


def test_chained_journeys_allow_gaps_of_up_to_five_minutes(spark):
    legs = [
        make_rental(1, 1, 2, 0, 10),
        make_rental(2, 2, 3, 15, 20),
        make_rental(3, 3, 4, 20, 30),
        make_rental(4, 4, 5, 35.01, 40),
    ]
    assert fleet.chained_journeys(create_df(spark, "trips", legs * 2)).collect() == [
        (1, 1, 1, 4, at(), at(minutes=30), 3)
    ]


def test_no_relocation_is_inferred_after_null_end_station(spark):
    rentals = [
        make_rental(1, 1, 2, 0, 1),
        make_rental(2, 3, None, 2, 3),
        make_rental(3, 4, 2, 4, 5),
        make_rental(4, 3, 1, 6, 7),
    ]
    relocations_df = fleet.bike_relocations(
        create_df(spark, "trips", rentals), create_df(spark, "stations", [])
    )
    assert relocations_df.collect() == [(2, 3, 2, 1, None)]


def test_daily_peak_can_occur_at_midnight_and_adjacent_rides_do_not_overlap(spark):
    minute_intervals = [(1400, 1500), (1410, 1450), (1500, 1600), (1600, 9000)]
    rentals = [
        make_rental(rental_id, 1, 2, *interval)
        for rental_id, interval in enumerate(minute_intervals)
    ]
    assert sorted(
        fleet.peak_rides_in_progress(create_df(spark, "trips", rentals)).collect()
    ) == [
        (date(2024, 3, 4), 2, 2, at(minutes=1410)),
        (date(2024, 3, 5), 2, 2, at(days=1)),
    ]


def test_outages_estimate_lost_departures_from_usual_station_share(spark):
    """Station 1 has a third of weekday departures in the 09:00 hour. Station 2 is inactive only in low-traffic hours."""
    departure_counts = [
        (1, 0, 9, 30),
        (2, 0, 9, 15),
        (2, 1, 9, 15),
        (1, 1, 10, 1),
        (2, 2, 9, 30),
        (2, 5, 9, 99),
    ]
    departures = [
        (start, at(days=day, hours=hour, minutes=30))
        for start, day, hour, n in departure_counts
        for _ in range(n)
    ]
    trips = [
        make_trip(start, None, rental_id=i, start_date=time)
        for i, (start, time) in enumerate(departures)
    ]
    assert_same_rows(
        outages.station_outages(
            create_df(spark, "trips", trips + trips[:40])
        ).collect(),
        [
            (1, at(hours=10), at(days=1, hours=10), 5.0, False),
            (1, at(days=1, hours=11), at(days=5, hours=10), 10.0, True),
        ],
    )


@pytest.mark.parametrize(
    ("max_hours", "joins"),
    [
        (
            1000,
            [
                ("SortMerge", "station_id"),
                ("BroadcastHash", "hour"),
                ("BroadcastHash", "last"),
            ],
        ),
        (
            2,
            [("SortMerge", "hour"), ("SortMerge", "last"), ("SortMerge", "station_id")],
        ),
    ],
)
def test_outages_shuffle_hourly_totals_only_above_broadcast_limit_and_handle_dirty_data(
    spark, as_if_large, tmp_path, monkeypatch, max_hours, joins
):
    monkeypatch.setattr(outages, "MAX_BROADCAST_HOURS", max_hours)
    departures = [
        (start, at(days=day, hours=9))
        for start, day in [(1, 0), (2, 0), (2, 1), (1, 2), (2, 3)]
    ] * 20
    trips = [
        make_trip(start, None, rental_id=i, start_date=time)
        for i, (start, time) in enumerate(departures)
    ]
    corrections = [
        {"start_station_id": None},
        {"start_date": None},
        {"start_station_id": 0},
    ]
    corrected_trips = [
        {**row, **correction, "loaded_at": at(days=9)}
        for row, correction in zip(trips, corrections)
    ]
    data_dir = write_tables(tmp_path, trips=trips + trips[::3] + corrected_trips)
    outages_df = outages.station_outages(read_trips(spark, data_dir))
    assert_matches_sql(
        outages_df, load_sql_spec("analytics", "station_outages"), data_dir
    )
    assert (
        re.findall(r"(\w+)Join \[coalesce\((\w+)#", get_executed_plan(outages_df))[::-1]
        == joins
    )
