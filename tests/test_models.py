import math
from collections import Counter, defaultdict
from datetime import timedelta
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import expr

from spokeflow.models import demand, jobs, locations
from spokeflow.models.anomalies import ride_anomaly_scores
from spokeflow.models.destinations import destination_prediction
from spokeflow.models.duration import (
    FALLBACK_SECONDS,
    DurationModel,
    ride_duration_model,
)
from spokeflow.models.gravity import gravity_model
from spokeflow.models.locations import estimate_locations
from spokeflow.models.new_routes import new_route_prediction
from spokeflow.models.usage import station_usage_clusters
from spokeflow.operators.stations import station_points
from spokeflow.plans import lineage
from spokeflow.sources.readers import read_stations, read_trips
from spokeflow.sources.tables import open_table
from spokeflow.sql_specs import expand_shared_sql
from tests.support.compare import assert_same_rows, run_sql, to_tuples
from tests.support.geodesy import approx_distance_km
from tests.support.tables import at, create_df, station, make_trip, write_tables

# Rides with their distance and their age in days, relative to the latest ride.
RIDES_WITH_AGE_SQL = """
    SELECT start_station_id AS a, end_station_id AS b, *, max(start_date::DATE) OVER () - start_date::DATE AS age
    FROM {rides}"""
LAST_WEEK_FILTER = "start_date >= TIMESTAMP_NTZ '2024-03-25 00:00:00'"


def query_rows(sql, data_dir):
    return to_tuples(
        run_sql(
            expand_shared_sql(f"WITH aged AS ({RIDES_WITH_AGE_SQL}) {sql}"), data_dir
        )
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def learnable(data_dir, sample_dir):
    """Return whether the dataset has predictive signal. Times and destinations in ``awkward_dir`` are random."""
    return data_dir == sample_dir


class TestDuration:
    ELIGIBLE = (
        "FROM aged WHERE duration BETWEEN 60 AND 7200 AND a <> b AND km IS NOT NULL"
    )

    def test_predicts_all_eligible_rides_and_beats_median_baseline(
        self, spark, data_dir, learnable
    ):
        rows = jobs.ride_duration_model(spark, data_dir).collect()
        expected = query_rows(
            f"SELECT rental_id, a, b, duration {self.ELIGIBLE} AND age < 7", data_dir
        )
        assert_same_rows([row[:4] for row in rows], expected)
        assert all(0 < row.predicted_seconds < math.inf for row in rows)
        if learnable:
            [(median,)] = query_rows(
                f"SELECT median(duration) {self.ELIGIBLE} AND age >= 7", data_dir
            )
            error = sum(abs(row.duration - row.predicted_seconds) for row in rows)
            assert error <= 0.6 * sum(abs(row.duration - median) for row in rows)

    def test_is_partition_independent_and_has_no_target_leakage(
        self, spark, sample_dir
    ):
        trips = read_trips(spark, sample_dir)
        stations = read_stations(spark, sample_dir)
        masked_duration = expr(
            f"if({LAST_WEEK_FILTER} AND duration BETWEEN 60 AND 7200, 60, duration)"
        )
        original_rows, masked_rows = (
            sorted(ride_duration_model(rides, stations).drop("duration").collect())
            for rides in (
                trips,
                trips.repartition(5).withColumn("duration", masked_duration),
            )
        )
        assert original_rows == masked_rows

    def test_save_and_load_preserves_predictions(self, spark, output):
        rides = create_df(
            spark,
            "trips",
            [make_trip(1, end, start_date=at(), duration=100 * end) for end in (2, 3)]
            * 50,
        )
        model = DurationModel.fit(
            rides,
            station_points(
                create_df(spark, "stations", [station(i, 0, i) for i in range(4)])
            ),
        )
        model.save(output)
        predictions = set(DurationModel.load(output).predict(rides).collect())
        assert predictions == set(model.predict(rides).collect())
        assert all(
            row.predicted_seconds == pytest.approx(row.duration, rel=0.02)
            for row in predictions
        )

    def test_falls_back_without_any_history(self, spark):
        trips = create_df(
            spark, "trips", [make_trip(1, 2, start_date=at(), duration=100)]
        )
        stations = create_df(spark, "stations", [station(1, 0, 0), station(2, 0, 0.01)])
        [row] = ride_duration_model(trips, stations).collect()
        assert row.predicted_seconds == pytest.approx(FALLBACK_SECONDS, rel=1e-5)


class TestDestinations:
    def test_predictions_beat_most_frequent_destination_baseline(
        self, spark, data_dir, learnable
    ):
        train_counts = defaultdict(Counter)
        for a, b in query_rows(
            "SELECT a, b FROM aged WHERE a IS NOT NULL AND b IS NOT NULL AND age >= 7",
            data_dir,
        ):
            train_counts[a][b] += 1
        rows = jobs.destination_prediction(spark, data_dir).collect()
        test_rides = query_rows(
            "SELECT rental_id, a, b FROM aged WHERE b IS NOT NULL AND age < 7", data_dir
        )
        assert_same_rows(
            [row[:3] for row in rows],
            [ride for ride in test_rides if ride[1] in train_counts],
        )
        for _, start, _, predictions in rows:
            assert len(set(predictions)) == len(predictions) == min(
                3, len(train_counts[start])
            ) and set(predictions) <= set(train_counts[start])
        if learnable:
            baseline = {
                a: sorted(ends, key=lambda b: (-ends[b], b))[:3]
                for a, ends in train_counts.items()
            }
            assert sum(b in predictions for _, _, b, predictions in rows) >= 1.1 * sum(
                b in baseline[a] for _, a, b, _ in rows
            )

    def test_uses_time_of_day_and_has_no_target_leakage(self, spark):
        train_rides = [make_trip(1, 2, start_date=at(hours=8))] * 30 + [
            make_trip(1, 3, start_date=at(hours=18))
        ] * 40
        test_rides = [
            make_trip(1, 4, rental_id=hour, start_date=at(days=14, hours=hour))
            for hour in (2, 8, 18)
        ]
        predictions = destination_prediction(
            create_df(spark, "trips", train_rides + test_rides)
        ).select("rental_id", "guesses")
        assert dict(predictions.collect()) == {2: [3, 2], 8: [2, 3], 18: [3, 2]}


class TestDemand:
    def test_forecast_covers_test_week_and_beats_seasonal_naive_baseline(
        self, spark, data_dir, learnable
    ):
        rides = query_rows(
            "SELECT a, start_date::DATE, age FROM aged WHERE a IS NOT NULL AND age >= 0",
            data_dir,
        )
        counts = Counter((a, day) for a, day, _ in rides)
        station_days = {
            (a, day + timedelta(age - days_back))
            for a, day, age in set(rides)
            if age >= 7
            for days_back in range(7)
        }
        forecast = demand.backtest(read_trips(spark, data_dir))
        assert_same_rows(
            forecast.drop("predicted_departures").collect(),
            [
                (a, day, counts[a, day], counts[a, day - timedelta(7)])
                for a, day in station_days
            ],
        )
        assert all(
            0 <= row.predicted_departures < math.inf for row in forecast.collect()
        )
        if learnable:
            assert demand.backtest_errors(forecast).first().error_ratio <= 0.85

    def test_forecast_has_no_target_leakage_and_writes_error_metrics(
        self, spark, sample_dir, output
    ):
        trips = read_trips(spark, sample_dir)
        columns = ("start_station_id", "forecast_day", "predicted_departures")
        perturbed_forecast = demand.backtest(
            trips.union(trips.filter(LAST_WEEK_FILTER)).repartition(3)
        )
        forecast = jobs.station_demand_forecast(spark, sample_dir, output.path)
        assert sorted(perturbed_forecast.select(*columns).collect()) == sorted(
            forecast.select(*columns).collect()
        )
        [errors] = open_table(output / "forecast_errors").collect()
        assert 0 < errors.forecast_error < errors.baseline_error

    def monday_forecast(self, spark, weekly_rides):
        trips = [
            make_trip(1, 2, start_date=at(weeks=week))
            for week, count in enumerate(weekly_rides)
            for _ in range(count)
        ]
        last_sunday_trip = make_trip(
            2, 1, start_date=at(weeks=len(weekly_rides), days=6)
        )
        return min(
            demand.backtest(
                create_df(spark, "trips", [*trips, last_sunday_trip])
            ).collect()
        ).predicted_departures

    def test_old_weeks_contribute_with_exponentially_decayed_weights(self, spark):
        weights = [0.5 ** (weeks_back / 3) for weeks_back in range(20, 0, -1)]
        weekly_rides = [1000] + [10] * 19
        assert self.monday_forecast(spark, weekly_rides) == pytest.approx(
            np.average(weekly_rides, weights=weights)
        )

    def test_forecast_tracks_rapid_growth(self, spark):
        weekly_rides = [round(20 * 1.3**week) for week in range(13)]
        assert self.monday_forecast(spark, weekly_rides[:-1]) == pytest.approx(
            weekly_rides[-1], rel=0.2
        )


class TestGravity:
    def test_matches_numpy_least_squares(self, spark, data_dir):
        observations_sql = """
            SELECT x.town, ln(ride_count), 1, ln(sum(ride_count) OVER (PARTITION BY x.id)),
                   ln(sum(ride_count) OVER (PARTITION BY y.id)), ln(km)
            FROM {routes} routes JOIN {points} x ON x.id = start_station_id JOIN {points} y ON y.id = end_station_id
            WHERE x.town = y.town AND km >= 0.05"""
        observations_by_town = defaultdict(list)
        expected = []
        for town, *values in query_rows(observations_sql, data_dir):
            observations_by_town[town].append(values)
        for town, values in observations_by_town.items():
            if len(values) >= 30:
                log_rides = np.array(values)[:, 0]
                features = np.array(values)[:, 1:]
                coefficients, (residual,), _, _ = np.linalg.lstsq(features, log_rides)
                expected.append(
                    (
                        town,
                        len(values),
                        *coefficients,
                        1 - residual / (len(values) * log_rides.var()),
                    )
                )
        assert_same_rows(jobs.gravity_model(spark, data_dir).collect(), expected)

    def test_is_null_without_a_unique_fit(self, spark):
        star_trips = [
            make_trip(0, end) for end in range(1, 31) for _ in range(end % 3 + 1)
        ]
        uniform_trips = [
            make_trip(a, b) for a in range(100, 110) for b in range(100, a)
        ]
        stations = [
            station(i, i * i / 1e4 + i / 1e3, 0, town="star" if i < 100 else "level")
            for i in range(110)
        ]
        fits = gravity_model(
            create_df(spark, "trips", star_trips + uniform_trips),
            create_df(spark, "stations", stations),
        )
        assert_same_rows(
            fits.collect(), [("star", 30, *[None] * 5), ("level", 45, *[None] * 5)]
        )


def best_kmeans_error(vectors):
    rng, errors = np.random.default_rng(0), []
    for _ in range(10):
        centroids = vectors[rng.choice(len(vectors), 4, replace=False)]
        for _ in range(100):
            distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    vectors[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        errors.append(distances.min(axis=1).sum())
    return min(errors)


class TestUsageClusters:
    def test_error_is_close_to_best_of_ten_kmeans_runs(self, spark, data_dir):
        movements = defaultdict(lambda: np.zeros(48))
        movements_sql = "SELECT unnest([a, b]), unnest([hour(start_date), 24 + hour(end_date)]) FROM aged"
        for station_id, slot in query_rows(movements_sql, data_dir):
            if station_id is not None and slot is not None:
                movements[station_id][slot] += 1
        rows = jobs.station_usage_clusters(spark, data_dir).collect()
        assert dict(row[:2] for row in rows) == {
            i: slots.sum() for i, slots in movements.items() if slots.sum() >= 50
        }
        if rows:
            vectors = np.array(
                [movements[row.station_id] / row.movement_count for row in rows]
            )
            clusters = np.array([row.cluster for row in rows])
            distances = (
                (
                    vectors[:, None]
                    - [vectors[clusters == c].mean(axis=0) for c in range(4)]
                )
                ** 2
            ).sum(axis=2)
            assigned_distances = distances[np.arange(len(rows)), clusters]
            assert [row.squared_distance for row in rows] == pytest.approx(
                assigned_distances, abs=1e-10
            )
            assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
            assert assigned_distances.sum() <= 1.1 * best_kmeans_error(vectors)

    def test_is_partition_independent_and_labels_usage_types(self, spark, sample_dir):
        trips = read_trips(spark, sample_dir)
        stations, profiles = station_usage_clusters(trips)
        assert sorted(
            station_usage_clusters(trips.repartition(5))[0].collect()
        ) == sorted(stations.collect())
        assert {row.kind for row in profiles.collect()} == {"home", "work", "leisure"}
        assert dict(row[:2] for row in profiles.collect()) == Counter(
            row.cluster for row in stations.collect()
        )

    def test_handles_fewer_profiles_than_clusters(self, spark):
        rides = [
            make_trip(start, 9, start_date=at(hours=8), end_date=at(hours=9))
            for start in (1, 2)
        ] * 50
        rows = sorted(
            station_usage_clusters(create_df(spark, "trips", rides))[0].collect()
        )
        assert [row.squared_distance for row in rows] == [0, 0, 0]
        assert rows[0].cluster == rows[1].cluster != rows[2].cluster


class TestNewRoutes:
    CANDIDATES = """
        SELECT a, b, EXISTS (FROM aged r WHERE (r.a, r.b) = (near.a, near.b) AND age < 14)
        FROM (
            SELECT *, {geodesic_km} AS km
            FROM (
                SELECT x.id AS a, y.id AS b, x.latitude AS lat1, x.longitude AS lon1,
                       y.latitude AS lat2, y.longitude AS lon2
                FROM {points} x JOIN {points} y ON x.id <> y.id AND abs(x.latitude - y.latitude) < 0.03
            )
        ) near
        WHERE km <= 3 AND a IN (SELECT a FROM aged r WHERE r.a <> r.b AND r.km IS NOT NULL AND age >= 14)
          AND NOT EXISTS (FROM aged r WHERE (r.a, r.b) = (near.a, near.b) AND age >= 14)
        ORDER BY km, b"""

    def checked_hits(self, spark, data_dir):
        """Assert that predictions are complete and valid; return hit counts for the model and the nearest-five baseline."""
        candidates = defaultdict(dict)
        predictions = defaultdict(dict)
        for a, b, ridden in query_rows(self.CANDIDATES, data_dir):
            candidates[a][b] = ridden
        for a, rank, b, ridden in sorted(
            jobs.new_route_prediction(spark, data_dir).collect()
        ):
            predictions[a][b] = ridden
            assert candidates[a][b] == ridden and rank == len(predictions[a])
        assert {a: len(ends) for a, ends in predictions.items()} == {
            a: min(5, len(ends)) for a, ends in candidates.items()
        }
        return [
            sum(sum(list(ends.values())[:5]) for ends in rankings.values())
            for rankings in (predictions, candidates)
        ]

    def test_predictions_are_complete_and_contain_only_candidates(
        self, spark, data_dir
    ):
        self.checked_hits(spark, data_dir)

    def test_beats_nearest_candidate_baseline(self, spark, data_root):
        hits, baseline_hits = self.checked_hits(spark, str(data_root / "sf0.1"))
        assert hits >= 1.15 * baseline_hits

    def test_skips_existing_routes_between_colocated_stations(self, spark):
        rides = [make_trip(0, end, start_date=at()) for end in range(1, 97)] + [
            make_trip(0, 98, start_date=at(days=20))
        ]
        stations = [station(i, 0, 0) for i in range(100)]
        predictions = new_route_prediction(
            create_df(spark, "trips", rides), create_df(spark, "stations", stations)
        )
        assert sorted(predictions.collect()) == [
            (0, 1, 97, False),
            (0, 2, 98, True),
            (0, 3, 99, False),
        ]


class TestLocations:
    def test_estimates_beat_busiest_partner_baseline(self, spark, data_dir, learnable):
        points = {
            i: point
            for i, *point in query_rows(
                "SELECT id, latitude, longitude FROM {points}", data_dir
            )
        }
        partners = defaultdict(Counter)
        for station_id, partner_id in query_rows(
            "SELECT unnest([a, b]), unnest([b, a]) FROM aged WHERE a <> b", data_dir
        ):
            partners[station_id].update([partner_id] if partner_id in points else [])
        rows = jobs.unknown_station_locations(spark, data_dir).collect()
        expected = [
            (i, i in points, len(ride_counts))
            for i, ride_counts in partners.items()
            if len(ride_counts) >= 3
        ]
        assert_same_rows([row[:3] for row in rows], expected)
        assert all(
            abs(row.estimated_latitude) <= 90 and abs(row.estimated_longitude) <= 180
            for row in rows
        )
        known_rows = [row for row in rows if row.known]
        if learnable:
            errors = [
                approx_distance_km(*row[3:], *points[row[0]]) for row in known_rows
            ]
            baseline_errors = [
                approx_distance_km(
                    *points[partners[row[0]].most_common(1)[0][0]], *points[row[0]]
                )
                for row in known_rows
            ]
            assert np.median(errors) <= 0.3 * np.median(baseline_errors)

    def test_antimeridian_estimate_ignores_registered_location_and_distant_hub(
        self, spark
    ):
        ring = [
            station(i, 0.01 * math.sin(i), (360 + 0.01 * math.cos(i)) % 360 - 180)
            for i in range(1, 7)
        ]
        rides = create_df(
            spark,
            "trips",
            [make_trip(0, i, duration=460) for i in [*range(1, 7), *[7] * 9]],
        )
        distant_hub = station(7, 50, 50)
        misplaced = station(0, 10, 10)
        unknown, known = (
            estimate_locations(
                rides,
                create_df(spark, "stations", [*ring, distant_hub, *extra_stations]),
            ).first()
            for extra_stations in ([], [misplaced])
        )
        assert (
            not unknown.known
            and known.known
            and unknown[3:] == pytest.approx(known[3:])
        )
        assert approx_distance_km(*unknown[3:5], 0, 180) < 0.1

    def test_fits_pace_from_few_rides_and_locates_outlying_station(self, spark):
        points = {
            1: (0, 0),
            2: (0.02, 0),
            3: (0, 0.02),
            4: (0.02, 0.02),
            5: (0.01, 0.01),
            9: (0.01, 0.05),
        }
        km = {
            (a, b): approx_distance_km(*points[a], *points[b])
            for a in points
            for b in points
        }
        rides = [make_trip(*pair, duration=round(30 + 150 * km[pair])) for pair in km]
        stations = create_df(
            spark,
            "stations",
            [station(i, *point) for i, point in points.items() if i != 9],
        )
        estimate = (
            estimate_locations(create_df(spark, "trips", rides), stations)
            .filter("NOT known")
            .first()
        )
        assert (
            approx_distance_km(
                estimate.estimated_latitude, estimate.estimated_longitude, *points[9]
            )
            < 0.3
        )

    @pytest.mark.parametrize(
        "job",
        ["route_summary_estimated", "misplaced_stations", "unknown_station_locations"],
    )
    def test_slow_convergence_adds_no_materializations(self, spark, tmp_path, job):
        points = {1: (0, 0), 2: (0.02, 0), 3: (0, 0.01), 4: (0.02, 0.01)}
        stations = [station(i, *point) for i, point in points.items()]

        def count_materializations(name, unregistered_point):
            rides = [
                make_trip(
                    9,
                    i,
                    duration=round(
                        60 + 360 * approx_distance_km(*unregistered_point, *points[i])
                    ),
                )
                for i in points
            ]
            with patch.object(
                lineage, "scratch_folder", wraps=lineage.scratch_folder
            ) as scratch_folder_spy:
                getattr(jobs, job)(
                    spark, write_tables(tmp_path / name, trips=rides, stations=stations)
                )
            return scratch_folder_spy.call_count

        assert count_materializations(
            "far_outside", (0.03, 0.05)
        ) == count_materializations("in_the_middle", (0.01, 0.005))

    def test_skips_percentile_approx_for_keys_that_fit_in_one_task(self, spark):
        rides = create_df(
            spark,
            "trips",
            [make_trip(a, b, duration=300) for a in range(6) for b in range(a)],
        )
        stations = create_df(
            spark, "stations", [station(i, 0, i / 100) for i in range(6)]
        )
        with (
            patch.object(
                lineage, "materialize", wraps=lineage.materialize
            ) as materialize_spy,
            patch.object(locations, "materialize", materialize_spy),
        ):
            assert estimate_locations(rides, stations).count() == 6
        plans = [
            call.args[0]._jdf.queryExecution().optimizedPlan().toString()
            for call in materialize_spy.call_args_list
        ]
        assert plans and not any("percentile_approx" in plan for plan in plans)

    def test_numpy_and_spark_initial_estimates_match(self, spark):
        rng = np.random.default_rng(0)
        counts = np.arange(1, 30)
        rides = rng.choice([1, 2, 3, 4, 7, 8, 1024], counts.sum())
        measures = np.array(
            [rides, rides, rides, *rng.integers(-20, 20, (3, counts.sum()))], float
        )
        rows = zip(counts.repeat(counts).tolist(), *measures.tolist())
        spark_estimates = locations._initial_estimates(
            spark.createDataFrame(rows, ["station_id", *locations._LINK_MEASURES])
        )
        assert locations._initial_estimates_numpy(measures, counts).T.tolist() == [
            list(row[2:]) for row in sorted(spark_estimates.collect())
        ]

    def test_hot_key_handling_and_small_buckets_do_not_change_estimates(self, spark):
        points = {i: (45 + 0.01 * math.sin(i), 0.004 * i) for i in range(8)}
        pairs = [
            (a, b) for a in points for b in points if a < b and (a == 0 or b - a <= 3)
        ]
        rides = [
            make_trip(
                a,
                b,
                duration=round(
                    60 + 9 * a + 300 * approx_distance_km(*points[a], *points[b])
                ),
            )
            for a, b in pairs
        ]
        untimed_rides = [make_trip(1, 7), *(make_trip(20, i) for i in range(3))]
        single_partner_rides = [make_trip(i, 0) for i in range(30, 40)]
        tables = (
            create_df(spark, "trips", rides + untimed_rides + single_partner_rides),
            create_df(
                spark, "stations", [station(i, *point) for i, point in points.items()]
            ),
        )
        expected = sorted(estimate_locations(*tables).collect())
        with patch.multiple(locations, MAX_ROWS_PER_KEY=5, _LINKS_PER_BUCKET=4):
            result = sorted(estimate_locations(*tables).collect())
        assert [row.station_id for row in expected] == [*points, 20]
        assert {row.partner_count > 5 for row in expected} == {False, True}
        assert np.array(result) == pytest.approx(np.array(expected), abs=1e-9)


class TestRegistryRepair:
    @pytest.fixture
    def two_towns(self, tmp_path):
        """Build two towns where station 4 is misplaced at (0, 0), 14 is unregistered, and all have a trip to placeholder ID 99."""
        grid = {
            10 * town + i: (45 + i // 3 / 100, 20 * town + i % 3 / 100)
            for town in (0, 1)
            for i in range(9)
        }
        rides = [
            make_trip(
                a, b, duration=round(60 + 300 * approx_distance_km(*grid[a], *grid[b]))
            )
            for a in grid
            for b in grid
            if a // 10 == b // 10
        ]
        stations = [
            station(i, *((0, 0) if i == 4 else point))
            for i, point in grid.items()
            if i != 14
        ]
        return grid, write_tables(
            tmp_path,
            trips=rides * 3 + [make_trip(a, 99) for a in grid],
            stations=stations,
        )

    def test_flags_only_the_misplaced_station(self, spark, two_towns):
        grid, data_dir = two_towns
        [row] = jobs.misplaced_stations(spark, data_dir).collect()
        assert (
            row.station_id == 4
            and approx_distance_km(
                row.estimated_latitude, row.estimated_longitude, *grid[4]
            )
            < 0.05
        )

    def test_station_pairs_are_materialized_once_and_released_after_estimation(
        self, spark, two_towns
    ):
        _, data_dir = two_towns
        row_counts = {}

        def materialize_and_count(df):
            materialized_df = lineage.materialize(df)
            row_counts[materialized_df] = materialized_df.count()
            return materialized_df

        with (
            patch.object(locations, "materialize", materialize_and_count),
            patch.object(locations, "release", wraps=lineage.release) as release_spy,
        ):
            assert [
                row.station_id
                for row in jobs.misplaced_stations(spark, data_dir).collect()
            ] == [4]
        largest_df = max(row_counts, key=row_counts.get)
        assert row_counts[largest_df] == 2 * math.comb(9, 2) + 18
        release_spy.assert_any_call(largest_df)

    def test_route_summary_approximates_true_distances(self, spark, two_towns):
        grid, data_dir = two_towns
        rows = jobs.route_summary_estimated(spark, data_dir).collect()
        assert len(rows) == 2 * 81 + 18
        for a, b, ride_count, km, basis in rows:
            assert basis == (
                "unlocated"
                if b == 99
                else "estimated" if {a, b} & {4, 14} else "registered"
            )
            assert km == pytest.approx(
                0 if b == 99 else ride_count * approx_distance_km(*grid[a], *grid[b]),
                rel=0.02,
            )


class TestAnomalies:
    def test_every_rental_gets_one_finite_score(self, spark, data_dir):
        rows = jobs.ride_anomaly_scores(spark, data_dir).collect()
        assert_same_rows(
            [row[:1] for row in rows],
            query_rows("SELECT DISTINCT rental_id FROM trips", data_dir),
        )
        assert all(
            0 <= row.score < math.inf and (row.suspicion != "none") == bool(row.signs)
            for row in rows
        )

    def test_scores_ignore_duplicates_and_rarely_tie(self, spark, sample_dir):
        trips = read_trips(spark, sample_dir)
        stations = read_stations(spark, sample_dir)
        duplicates = (
            trips.filter("duration > 3000")
            .withColumn("copy", expr("explode(sequence(1, 4))"))
            .drop("copy")
        )
        scores, scores_with_duplicates = (
            ride_anomaly_scores(df, stations).collect()
            for df in (trips, trips.union(duplicates))
        )
        assert_same_rows(scores, scores_with_duplicates)
        assert max(Counter(row.score for row in scores).values()) < 0.05 * len(scores)

    def test_injected_anomalies_score_highest_and_are_classified(self, spark):
        def make_ride(rental_id, seconds=600, **overrides):
            start_time = at(days=rental_id // 10, hours=9)
            end_time = start_time + timedelta(seconds=seconds)
            base_trip = make_trip(
                1,
                2,
                rental_id=rental_id,
                bike_id=rental_id % 10,
                start_date=start_time,
                end_date=end_time,
            )
            return {**base_trip, "duration": seconds, **overrides}

        normal_rides = [
            make_ride(rental_id, 500 + rental_id) for rental_id in range(200)
        ]
        anomalous_rides = [
            make_ride(200, end_station_id=None, end_date=None, duration=None),
            make_ride(201, seconds=20_000),
            make_ride(202, seconds=20, end_station_id=1),
        ]
        stations = create_df(spark, "stations", [station(1, 0, 0), station(2, 0, 0.01)])
        rows = (
            ride_anomaly_scores(
                create_df(spark, "trips", normal_rides + anomalous_rides), stations
            )
            .orderBy("score")
            .collect()
        )
        assert {row.rental_id: row.suspicion for row in rows[-3:]} == {
            200: "theft",
            201: "misuse",
            202: "dock_fault",
        }
        assert (
            not any(row.signs for row in rows[:-3])
            and rows[-4].score < 0.2 * rows[-3].score
        )
