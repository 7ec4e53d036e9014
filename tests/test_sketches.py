import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from spokeflow.sketches import activity, jobs, merging, similarity
from spokeflow.sketches.heavy_routes import heavy_routes
from spokeflow.sketches.quantiles import ride_quantiles
from spokeflow.sketches.sampling import sample_by_station
from spokeflow.sketches.similarity import similar_stations
from spokeflow.sources.readers import read_trips
from spokeflow.sql_specs import expand_shared_sql
from tests.support.compare import assert_same_rows, run_sql, to_tuples
from tests.support.tables import create_df, station, make_trip


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_exact_at_low_cardinality(spark, data_dir):
    exact_counts_sql = """
        SELECT grain, period_start, count(*), count(DISTINCT start_station_id || ',' || end_station_id),
               count(DISTINCT bike_id)
        FROM (
            SELECT *, unnest(['day', 'week', 'all']) AS grain,
                   unnest([start_date::DATE, date_trunc('week', start_date)::DATE, NULL]) AS period_start
            FROM trips WHERE start_date IS NOT NULL
        ) GROUP BY ALL"""
    assert_same_rows(
        jobs.approx_active_routes_and_bikes(spark, data_dir).collect(),
        to_tuples(run_sql(exact_counts_sql, data_dir)),
    )


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(merging, "TASKS_PER_GROUP", 2)
    trips = spark.range(300_000).selectExpr(
        "id div 500 AS start_station_id",
        "id % 500 AS end_station_id",
        "bigint(NULL) AS bike_id",
        "make_timestamp_ntz(2024, 3, 3 + int(id % 2), 0, 0, 0) AS start_date",
    )
    estimates = activity.period_estimates(activity.daily_summaries(trips)).collect()
    assert {row.period_start for row in estimates if row.grain == "week"} == {
        date(2024, 2, 26),
        date(2024, 3, 4),
    }
    for row in estimates:
        assert (
            row.route_estimate == pytest.approx(row.ride_count, rel=0.03)
            and row.bike_estimate == 0
        )
    with_duplicates = activity.period_estimates(
        activity.daily_summaries(trips.union(trips).repartition(3))
    ).collect()
    assert sorted(row.route_estimate for row in with_duplicates) == sorted(
        row.route_estimate for row in estimates
    )


def assert_heavy_hitter_routes(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {pair for pair, count in exact_counts.items() if count >= 0.001 * total} <= {
        row[:2] for row in estimates
    }
    for row in estimates:
        assert row.total_rides == total and exact_counts[row[:2]] >= 0.0005 * total
        assert abs(row.ride_estimate - exact_counts[row[:2]]) <= 0.0005 * total


def test_heavy_hitter_routes_are_within_error_bounds(spark, data_dir):
    pairs = to_tuples(
        run_sql("SELECT start_station_id, end_station_id FROM trips", data_dir)
    )
    exact_counts = Counter(pair for pair in pairs if None not in pair)
    assert_heavy_hitter_routes(
        jobs.approx_heavy_routes(spark, data_dir).collect(), exact_counts
    )


def test_heavy_hitters_are_found_among_many_single_ride_routes(spark, monkeypatch):
    monkeypatch.setattr(merging, "TASKS_PER_GROUP", 2)
    trips = spark.range(0, 400_000, numPartitions=4).selectExpr(
        "if(id < 90000, -bigint(sqrt(id)), id) AS start_station_id",
        f"{2**62}L AS end_station_id",
    )
    exact_counts = Counter(
        (-math.isqrt(i) if i < 90_000 else i, 2**62) for i in range(400_000)
    )
    assert_heavy_hitter_routes(heavy_routes(trips).collect(), exact_counts)


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    rides = defaultdict(list)
    rides_sql = expand_shared_sql(
        "SELECT start_station_id, km, duration FROM {rides} WHERE km IS NOT NULL AND duration > 0"
    )
    for station_id, km, seconds in to_tuples(run_sql(rides_sql, data_dir)):
        rides[station_id].append((km, seconds))
    estimates = jobs.approx_ride_quantiles(spark, data_dir).collect()
    assert {row.start_station_id: row.ride_count for row in estimates} == {
        s: len(r) for s, r in rides.items()
    }
    for row in estimates:
        for values, unit in zip(
            np.array(rides[row.start_station_id]).T, ("km", "seconds")
        ):
            for percentile in (50, 95):
                diffs = values - row[f"p{percentile}_{unit}"]
                assert abs(diffs).min() < 1e-6
                assert (
                    100 * (diffs < -1e-6).mean() <= percentile + 1
                    and 100 * (diffs < 1e-6).mean() >= percentile - 1
                )


def test_quantiles_preserve_durations_beyond_double_precision(spark):
    trips = create_df(spark, "trips", [make_trip(1, 1, duration=2**53 + 1)])
    assert ride_quantiles(
        trips, create_df(spark, "stations", [station(1, 0, 0)])
    ).first()[-2:] == (2**53 + 1, 2**53 + 1)


def test_stratified_sample_is_complete_and_unbiased(spark, data_dir):
    population = defaultdict(list)
    rentals_sql = "SELECT DISTINCT start_station_id s, rental_id FROM trips WHERE s IS NOT NULL ORDER BY ALL"
    for station_id, rental_id in to_tuples(run_sql(rentals_sql, data_dir)):
        population[station_id].append(rental_id)
    sample = jobs.ride_sample_by_station(spark, data_dir).collect()
    assert len(set(sample)) == len(sample)
    assert Counter(row.start_station_id for row in sample) == {
        s: min(len(r), 50) for s, r in population.items()
    }
    relative_ranks = []
    for station_id, rental_id, count, weight in sample:
        assert count == len(population[station_id]) and weight == pytest.approx(
            count / min(count, 50)
        )
        relative_ranks += [(population[station_id].index(rental_id) + 0.5) / count] * (
            count > 50
        )
    assert abs(sum(relative_ranks) - len(relative_ranks) / 2) <= 2 * math.sqrt(
        len(relative_ranks)
    )


def test_sample_depends_on_seed_not_partitioning_or_duplicates(spark, sample_dir):
    trips = read_trips(spark, sample_dir)
    sample = set(sample_by_station(trips, seed=1).collect())
    assert (
        set(sample_by_station(trips.union(trips).repartition(7), seed=1).collect())
        == sample
    )
    assert set(sample_by_station(trips, seed=2).collect()) != sample


def test_dissimilar_stations_with_shared_destinations_yield_few_candidate_pairs(spark):
    rng = random.Random(5)
    rows = [
        (start, end, 12) for start in range(2000) for end in rng.sample(range(60), 12)
    ]
    destinations = spark.createDataFrame(
        rows, "station bigint, destination bigint, size bigint"
    )
    assert similarity.find_candidate_pairs(destinations, 0.7).count() < 5000


@pytest.mark.parametrize("block_stations", [similarity.BLOCK_STATIONS, 4])
def test_finds_all_pairs_at_or_above_jaccard_threshold(
    spark, monkeypatch, block_stations
):
    monkeypatch.setattr(similarity, "BLOCK_STATIONS", block_stations)
    rng = random.Random(4)
    dests = {
        start: set(rng.sample(range(22), rng.randint(9, 20))) for start in range(120)
    }
    result_df = similar_stations(
        create_df(
            spark, "trips", [make_trip(a, b) for a, ends in dests.items() for b in ends]
        )
    )
    expected = [
        (
            a,
            b,
            len(dests[a] & dests[b]),
            len(dests[a] & dests[b]) / len(dests[a] | dests[b]),
        )
        for b in dests
        for a in range(b)
        if min(len(dests[a]), len(dests[b])) >= 10
        and 10 * len(dests[a] & dests[b]) >= 7 * len(dests[a] | dests[b])
    ]
    assert any(jaccard == 0.7 for *_, jaccard in expected)
    assert_same_rows(result_df.collect(), expected)
