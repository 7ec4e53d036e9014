import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.functions.coordinates import (
    cartesian_km,
    chord2_km,
    short_geodesic_km,
    cartesian_to_lat_lon,
)
from spokeflow.functions.geodesic import geodesic_km
from tests.support.geodesy import compute_destination

HALF_MERIDIAN_KM = 20003.931458625
ENDPOINTS_SCHEMA = "lat1 double, lon1 double, lat2 double, lon2 double"

KNOWN_DISTANCES = [
    ((51.5, -0.1, 51.52, -0.12), 2.622839878),
    ((51.5, -0.1, 51.49, -0.11), 1.311538215),
    ((52.52, 13.405, 51.5074, 0.1278), 917.180630280),
    ((0, 0, 0, 1), 111.319490793),
    ((0, 179.5, 0, -179.5), 111.319490793),
    ((0, 720, 0, -359), 111.319490793),
    ((0, 0, 1, 0), 110.574388558),
    ((0, 0, 51.5, -0.1), 5707.720023542),
    ((90, 0, -90, 0), HALF_MERIDIAN_KM),
    ((0, 0, 0, 180), HALF_MERIDIAN_KM),
    ((30, 10, -30, -170), HALF_MERIDIAN_KM),
    ((90, 0, 90, 50), 0),
    # Nearly antipodal points from Karney's worked example.
    ((-30, 0, 29.9, 179.8), 19989.832827610),
]


def measure(spark, pairs):
    df = spark.createDataFrame(
        [[None if v is None else float(v) for v in pair] for pair in pairs],
        ENDPOINTS_SCHEMA,
    )
    return [km for (km,) in df.select(geodesic_km(*df.columns)).collect()]


def test_known_distances(spark):
    pairs, expected = zip(*KNOWN_DISTANCES)
    assert measure(spark, pairs) == pytest.approx(expected, abs=1e-7)


def test_distance_matches_length_of_random_geodesics(spark):
    rng = np.random.default_rng(1)
    expected_km = np.concatenate(
        [10 ** rng.uniform(-3, 4.3, 400), rng.uniform(19_800, 19_970, 100)]
    )
    latitude = rng.uniform(-90, 90, 500)
    longitude = rng.uniform(-180, 180, 500)
    azimuth = rng.uniform(0, 360, 500)
    latitude[::5], latitude[1::17], latitude[2::19], azimuth[::7], azimuth[1::11] = (
        0,
        90,
        1e-7,
        90,
        0,
    )
    pairs = zip(
        latitude,
        longitude,
        *compute_destination(latitude, longitude, azimuth, expected_km),
    )
    assert measure(spark, pairs) == pytest.approx(expected_km, rel=1e-10, abs=1e-10)


points = st.tuples(st.floats(-90, 90), st.floats(-1e6, 1e6))


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(points, points, points), min_size=30, max_size=30))
def test_distance_satisfies_metric_axioms(spark, triangles):
    side_lengths = measure(
        spark,
        [pair for a, b, c in triangles for pair in (a + a, a + b, b + a, b + c, a + c)],
    )
    for aa, ab, ba, bc, ac in np.reshape(side_lengths, (-1, 5)):
        assert aa == 0 and ab == ba and 0 <= ac <= min(ab + bc, HALF_MERIDIAN_KM) + 1e-6


def test_null_coordinate_returns_null(spark):
    assert (
        measure(
            spark,
            [(None, 0, 50, 50), (0, None, 50, 50), (0, 0, None, 0), (0, 0, 0, None)],
        )
        == [None] * 4
    )


@pytest.mark.parametrize(
    "pair", [(90.001, 0, 90, 0), (0, 0, math.nan, 0), (0, math.inf, 0, 0)]
)
def test_out_of_range_or_non_finite_coordinate_raises(spark, pair):
    with pytest.raises(Exception, match="Not on the globe"):
        measure(spark, [pair])


def test_cartesian_conversion_preserves_short_distances_and_round_trips(spark):
    pairs = [
        (0.0, 0.0, 0.02, 0.0),
        (60.0, 179.99, 60.01, -179.98),
        (89.99, 0.0, 89.99, 170.0),
    ]
    df = spark.createDataFrame(pairs, ENDPOINTS_SCHEMA)
    other_point_cols = {
        f"other_{axis}": value for axis, value in cartesian_km("lat2", "lon2").items()
    }
    cartesian_df = df.withColumns({**cartesian_km("lat1", "lon1"), **other_point_cols})
    distance_cols = {
        "short": short_geodesic_km(chord2_km("", "other_")),
        "exact": geodesic_km(*df.columns),
    }
    for row in cartesian_df.withColumns(
        {**distance_cols, **cartesian_to_lat_lon()}
    ).collect():
        assert (row.short, row.latitude, row.longitude) == pytest.approx(
            (row.exact, row.lat1, row.lon1), abs=1e-9
        )
