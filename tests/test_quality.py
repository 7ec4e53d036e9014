"""Test the data quality checks on small inputs with hand-computed expected results."""

from datetime import date

from spokeflow.quality import audit, station_ids, suspect_rides
from tests.support.compare import assert_same_rows
from tests.support.geodesy import KM_PER_DEGREE
from tests.support.tables import at, create_df, make_rental, station, make_trip


def test_audit_counts_only_values_above_each_threshold(spark):
    rows = [
        make_rental(1, 1, 1, 0, 10, duration=660, loaded_at=at(days=1)),
        make_rental(2, 1, 9, 0, 10, duration=661, loaded_at=at(days=1, microseconds=1)),
        make_rental(1, None, 1, 10, 0, loaded_at=at(days=2)),
    ]
    daily_audit = audit.trip_quality_audit(
        create_df(spark, "trips", rows),
        create_df(spark, "stations", [station(1, 0, 0)]),
    )
    assert sorted(daily_audit.collect()) == [
        (date(2024, 3, 5), 2, 0, 1, 0, 0, 1, 1, 0),
        (date(2024, 3, 6), 1, 1, 0, 1, 1, 0, 1, 1),
    ]


def test_duplicate_and_superseded_rows_are_reported_as_overcounts(spark):
    rows = [
        make_trip(1, 2),
        make_trip(1, 2),
        make_trip(1, 3, rental_id=2),
        make_trip(1, 4, rental_id=2, loaded_at=at(days=1)),
    ]
    stations = create_df(spark, "stations", [station(1, 0, 0), station(2, 0, 1)])
    assert_same_rows(
        audit.route_overcounts(create_df(spark, "trips", rows), stations).collect(),
        [(1, 2, 2, 1, 2 * KM_PER_DEGREE, KM_PER_DEGREE), (1, 3, 1, 0, 0.0, 0.0)],
    )


def test_recovers_station_id_only_from_unambiguous_name(spark):
    names = [
        (1, "Åby Quay"),
        (1, "åbyquay"),
        (None, "Åby Quay"),
        (2, "Mill"),
        (3, "MILL"),
        (4, " "),
    ]
    stations = create_df(
        spark, "stations", [station(i, 0, 0, station_name=name) for i, name in names]
    )
    rows = [
        make_trip(None, 7, start_station_name=name)
        for name in (" ÅBY  QUAY", "Aby Quay", "Mill", "", None)
    ]
    rows += [
        make_trip(1, 7, start_station_name="Mill"),
        make_trip(8, 7, start_station_name="Åby Quay"),
    ]
    recovered = station_ids.station_id_recovery(
        create_df(spark, "trips", rows), stations
    )
    assert sorted(recovered.collect()) == [(1, 7, 2, 1), (8, 7, 1, 0)]


def test_outlier_must_exceed_five_median_absolute_deviations(spark):
    durations = [49, 90, 90, 95, 100, 100, 105, 110, 110, 150, 0]
    rows = [
        make_trip(1, 2, rental_id=seconds, duration=seconds) for seconds in durations
    ]
    assert suspect_rides.route_duration_outliers(
        create_df(spark, "trips", rows)
    ).collect() == [(49, 1, 2, 49, 100.0, 10.0)]


def test_long_rental_overlaps_contained_rides_but_not_adjacent_rides(
    spark, as_if_large
):
    short_rentals = [make_rental(i, 1, 2, i, i + 1) for i in range(1, 300)]
    overlaps = suspect_rides.bike_overlaps(
        create_df(
            spark, "trips", [*short_rentals, *[make_rental(0, 1, 2, 2, 250.5)] * 50]
        )
    )
    assert sorted(overlaps.collect()) == [(1, 0, i, 60) for i in range(2, 250)] + [
        (1, 0, 250, 30)
    ]
