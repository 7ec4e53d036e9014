"""Estimate station locations using only their trips to and from registered stations.

Trip durations give an approximate distance (range) to each partner station. Each estimate is initialized near
the closest partners and refined by iteratively reweighted least squares until it converges on the point that
best fits those ranges. Outliers, such as partners linked through an incorrect id, are downweighted.

Estimates are independent, so the links are partitioned once and each id is solved within a single task.
Hubs (ids with too many partners for one task) run the same algorithm as Spark aggregations over their links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    sqrt,
    xxhash64,
)

from spokeflow.functions.coordinates import (
    AXES,
    cartesian_km,
    chord2_km,
    project_to_surface,
    cartesian_to_lat_lon,
)
from spokeflow.functions.geodesic import ECCENTRICITY2, EQUATORIAL_RADIUS_KM
from spokeflow.operators.stations import station_points
from spokeflow.operators.trips import END, START, explode_endpoints, one_way_trips
from spokeflow.plans.joins import MAX_ROWS_PER_KEY, lookup_join
from spokeflow.plans.lineage import materialize, materialize_and_measure, release

# Trips outside this duration range, and partners beyond TOWN_KM, carry no useful distance information.
PLAUSIBLE_DURATION = "duration BETWEEN 30 AND 7200"
TOWN_KM = 15
# Two (km, seconds) pseudo-observations that regularize the travel time model when real data is sparse.
PRIOR_LINKS = ((0.5, 240.0), (3.0, 1140.0))
# An estimate has converged when an iteration moves it by less than this.
TOLERANCE_KM = 0.005

# About a tenth of the weight of one observed trip.
_PRIOR_WEIGHT = 0.1
_FASTEST_SECONDS_PER_KM = 60.0
# Number of iterations between convergence checks.
_STEPS_PER_CONVERGENCE_CHECK = 6
_LINKS_PER_BUCKET = 50_000
_LINK_MEASURES = (
    "rides",
    "timed_rides",
    "range_km",
    *(f"partner_{axis}" for axis in AXES),
)


def estimate_locations(
    trips: DataFrame, stations: DataFrame, min_partners: int = 3
) -> DataFrame:
    """Estimate the location of every id with enough registered partners. Use ``known`` rows to assess accuracy.

    ``local_share`` is the fraction of the id's trips whose partner is within ``TOWN_KM`` of the estimate.
    It is low for placeholder ids reported by terminals across the network.
    """
    points = station_points(stations).withColumns(cartesian_km()).select("id", *AXES)
    pairs = materialize(_aggregate_station_pairs(trips, points))
    overhead, seconds_per_km = _fit_travel_time_model(pairs)
    links = _build_partner_links(pairs).withColumn(
        "range_km", greatest((col("seconds") - overhead) / seconds_per_km, lit(0.0))
    )

    estimates = _solve_locations(links, min_partners)
    release(pairs)
    registered = points.selectExpr("id AS station_id", "true AS known")
    return estimates.join(registered, "station_id", "left").select(
        "station_id",
        col("known").isNotNull().alias("known"),
        "partner_count",
        *(
            degrees.alias(f"estimated_{name}")
            for name, degrees in cartesian_to_lat_lon().items()
        ),
        "local_share",
    )


def _aggregate_station_pairs(trips: DataFrame, points: DataFrame) -> DataFrame:
    """Return trip counts, geometric mean duration and any registered coordinates per undirected station pair."""
    log_duration = f"if({PLAUSIBLE_DURATION}, ln(duration), NULL)"
    pairs = (
        one_way_trips(trips)
        .groupBy(least(START, END).alias(START), greatest(START, END).alias(END))
        .agg(
            count("*").alias("rides"),
            expr(f"count({log_duration}) AS timed_rides"),
            expr(f"exp(avg({log_duration})) AS seconds"),
        )
    )
    for endpoint, key in (("start", START), ("end", END)):
        pairs = lookup_join(
            pairs, points.toDF(key, *(f"{endpoint}_{axis}" for axis in AXES)), [key]
        )
    return pairs


def _build_partner_links(pairs: DataFrame) -> DataFrame:
    """Return one row per id and registered partner, with partner coordinates, trip counts and typical duration."""
    partner_columns = {
        f"partner_{axis}": (f"end_{axis}", f"start_{axis}") for axis in AXES
    }
    links = explode_endpoints(
        pairs,
        "rides",
        "timed_rides",
        "seconds",
        partner_id=(END, START),
        **partner_columns,
    )
    return links.filter("partner_x IS NOT NULL")


def _range_variance(km: str) -> str:
    """Build SQL for a range's variance: a fixed relative error of ~1/7, plus sampling error (~1/3 for one trip)."""
    return f"(pow({km} + 0.2D, 2) * (0.02D + 0.12D / timed_rides))"


def _fit_travel_time_model(pairs: DataFrame) -> tuple[float, float]:
    """Fit docking overhead and seconds per km by weighted least squares on timed links and ``PRIOR_LINKS``.

    Links are weighted by inverse range variance, with the weight decaying beyond ``TOWN_KM``.
    A pair of registered stations counts as two links, one per station.
    """
    observed_sums = (
        pairs.filter("timed_rides > 0")
        .withColumn("km", sqrt(chord2_km("start_", "end_")))
        .withColumn(
            "weight",
            expr(f"2 / {_range_variance('km')} / (1 + pow(km / {TOWN_KM}, 8))"),
        )
        .selectExpr(
            *(
                f"coalesce(sum(weight * {x}), 0D)"
                for x in ("1", "km", "km * km", "seconds", "km * seconds")
            )
        )
        .first()
    )
    prior_terms = (
        [_PRIOR_WEIGHT * x for x in (1, km, km * km, seconds, km * seconds)]
        for km, seconds in PRIOR_LINKS
    )
    weight, km, km2, seconds, km_seconds = map(sum, zip(observed_sums, *prior_terms))
    slope = max(
        (weight * km_seconds - km * seconds) / (weight * km2 - km * km),
        _FASTEST_SECONDS_PER_KM,
    )
    return round((seconds - slope * km) / weight, 3), round(slope, 3)


def _solve_locations(links: DataFrame, min_partners: int) -> DataFrame:
    """Iterate each estimate to convergence, which is guaranteed because the robust loss never increases."""
    hubs = materialize(
        links.groupBy("station_id").count().filter(col("count") > MAX_ROWS_PER_KEY)
    )
    if hubs.isEmpty():
        return _solve_by_bucket(links, min_partners)
    hub_links = materialize(links.join(broadcast(hubs), "station_id", "semi"))
    initial_estimates = _initial_estimates(hub_links).filter(
        col("partner_count") >= min_partners
    )
    hub_estimates = _solve_hubs_distributed(initial_estimates, hub_links)
    release(hub_links)
    non_hub_estimates = _solve_by_bucket(
        links.join(broadcast(hubs), "station_id", "anti"), min_partners
    )
    return non_hub_estimates.union(hub_estimates.select(*non_hub_estimates.columns))


def _solve_by_bucket(links: DataFrame, min_partners: int) -> DataFrame:
    """Solve ids in hash buckets. The bucket count scales with the link count to bound memory per task."""
    bucket = pmod(xxhash64("station_id"), lit(links.count() // _LINKS_PER_BUCKET + 1))
    buckets = links.select("station_id", "partner_id", *_LINK_MEASURES).groupBy(bucket)
    double_columns = (f"0D AS {name}" for name in (*AXES, "local_share"))
    schema = links.selectExpr(
        "station_id", "0L AS partner_count", *double_columns
    ).schema
    return materialize(
        buckets.applyInArrow(
            lambda bucket_links: _solve_bucket(bucket_links, min_partners), schema
        )
    )


def _solve_bucket(links: pa.Table, min_partners: int) -> pa.Table:
    """Solve one bucket with vectorized updates, dropping converged ids and their links from the active set."""
    ids = links.group_by("station_id", use_threads=False).aggregate([([], "count_all")])
    ids = ids.filter(pc.greater_equal(ids["count_all"], min_partners)).sort_by(
        "station_id"
    )
    links = links.join(ids, "station_id", join_type="left semi", use_threads=False)
    links = links.sort_by([("station_id", "ascending"), ("partner_id", "ascending")])
    measures = np.array([links[name].to_numpy() for name in _LINK_MEASURES], float)
    counts = ids["count_all"].to_numpy()
    points, local_share = _update_estimates_numpy(
        _initial_estimates_numpy(measures, counts), measures, counts, first=True
    )
    active = np.arange(len(ids))
    while len(active):
        for _ in range(_STEPS_PER_CONVERGENCE_CHECK):
            previous_points = points[:, active]
            points[:, active], local_share[active] = _update_estimates_numpy(
                previous_points, measures, counts[active]
            )
        unconverged = (
            np.linalg.norm(points[:, active] - previous_points, axis=0) >= TOLERANCE_KM
        )
        measures = measures.compress(unconverged.repeat(counts[active]), axis=1)
        active = active[unconverged]
    station_columns = {"station_id": ids["station_id"], "partner_count": counts}
    return pa.table(
        {**station_columns, **dict(zip(AXES, points)), "local_share": local_share}
    )


def _initial_estimates_numpy(measures: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute ``_initial_estimates`` in NumPy. ``counts`` gives the number of consecutive links per id."""
    weights = np.log2(measures[0]).astype(int) + 1
    partners = measures[3:]
    station_indices = np.arange(len(counts)).repeat(counts)
    cumulative_weights = np.cumsum(weights)[np.cumsum(counts) - 1]
    median_ranks = cumulative_weights - np.diff(cumulative_weights, prepend=0) // 2

    def weighted_median(values: np.ndarray) -> np.ndarray:
        order = np.lexsort((values, station_indices))
        return values[order[np.searchsorted(np.cumsum(weights[order]), median_ranks)]]

    return np.array([weighted_median(values) for values in partners])


def _update_estimates_numpy(
    points: np.ndarray, measures: np.ndarray, counts: np.ndarray, first: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``_update_estimates`` points and local shares using NumPy, given ``counts`` consecutive links per id."""
    (rides, timed_rides, range_km), partners = measures[:3], measures[3:]
    offsets = points.repeat(counts, axis=1) - partners
    distance_km = np.linalg.norm(offsets, axis=0)
    is_timed = timed_rides > 0
    if first:
        proximity = np.where(
            is_timed, np.sqrt(timed_rides) / (range_km + 0.3) ** 3, 1e-6 * rides
        )
        weight = proximity / (1 + (distance_km / TOWN_KM) ** 8)
        reach = 0.0
    else:
        variance = (range_km + 0.2) ** 2 * (0.02 + 0.12 / np.maximum(timed_rides, 1))
        weight = np.where(
            is_timed, 1 / (variance + (distance_km - range_km) ** 2), 1e-3
        )
        reach = np.divide(
            range_km,
            distance_km,
            out=np.ones_like(distance_km),
            where=is_timed & (distance_km > 1e-6),
        )

    def sum_by_station(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(counts) - counts, axis=-1)

    x, y, z = means = sum_by_station(
        weight * (partners + reach * offsets)
    ) / sum_by_station(weight)
    radius = np.maximum(np.sqrt(x * x + y * y + z * z / (1 - ECCENTRICITY2)), 1e-9)
    return means * EQUATORIAL_RADIUS_KM / radius, sum_by_station(
        rides * (distance_km < TOWN_KM)
    ) / sum_by_station(rides)


def _solve_hubs_distributed(hubs: DataFrame, links: DataFrame) -> DataFrame:
    """Iterate hub estimates to convergence. Hubs are few, so broadcast the estimates to avoid shuffling the links."""
    proximity = (
        "if(timed_rides > 0, sqrt(timed_rides) / pow(range_km + 0.3D, 3), 1e-6 * rides)"
    )
    estimates = _update_estimates(
        hubs,
        links,
        weight=f"{proximity} / (1 + pow(apart_km / {TOWN_KM}, 8))",
        reach="0D",
    )
    weight = f"if(timed_rides > 0, 1 / ({_range_variance('range_km')} + pow(apart_km - range_km, 2)), 1e-3)"
    reach = "if(timed_rides > 0 AND apart_km > 1e-6, range_km / apart_km, 1D)"
    is_active = col("step_km") >= TOLERANCE_KM
    estimates = estimates.withColumn("step_km", lit(float("inf")))
    active_count = 1
    while active_count:
        previous_estimates = estimates
        active = estimates.filter(is_active)
        for _ in range(_STEPS_PER_CONVERGENCE_CHECK):
            active = _update_estimates(active, links, weight, reach)
        estimates = previous_estimates.filter(~is_active).union(active)
        estimates, active_count = materialize_and_measure(
            estimates, count_if(is_active)
        )
        release(previous_estimates)
    return estimates


def _initial_estimates(links: DataFrame) -> DataFrame:
    """Return the per-axis weighted median of partners. Weights grow with log2(rides), so no hub dominates."""
    medians = (percentile_approx(f"partner_{axis}", 0.5).alias(axis) for axis in AXES)
    replicated_links = links.withColumn(
        "vote", expr("explode(sequence(0, int(log2(rides))))")
    )
    return replicated_links.groupBy("station_id").agg(
        expr("count_if(vote = 0) AS partner_count"), *medians
    )


def _update_estimates(
    estimates: DataFrame, links: DataFrame, weight: str, reach: str
) -> DataFrame:
    """Update each estimate to the weighted mean of ``partner + reach * (estimate - partner)`` over its partners."""
    targets = (f"partner_{axis} + reach * ({axis} - partner_{axis})" for axis in AXES)
    return (
        links.join(broadcast(estimates), "station_id")
        .withColumn("apart_km", sqrt(chord2_km("", "partner_")))
        .withColumns({"weight": expr(weight), "reach": expr(reach)})
        .groupBy("station_id", "partner_count")
        .agg(
            *(
                expr(f"sum(weight * ({target})) / sum(weight) AS {axis}")
                for axis, target in zip(AXES, targets)
            ),
            expr(
                f"sum(if(apart_km < {TOWN_KM}, rides, 0)) / sum(rides) AS local_share"
            ),
            *(F.max(axis).alias(f"last_{axis}") for axis in AXES),
        )
        .withColumns(project_to_surface())
        .withColumn("step_km", sqrt(chord2_km("", "last_")))
        .drop(*(f"last_{axis}" for axis in AXES))
    )
