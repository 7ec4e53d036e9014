"""A per-town gravity model of rides between two stations as a function of station volume and distance.

The model is ln n = intercept + origin_coef ln O + destination_coef ln D + distance_coef ln d. Least squares
needs only means and covariances, which can be aggregated in parallel regardless of town size.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, expr, ln

from spokeflow.operators.endpoints import UnknownStationPolicy, with_distance
from spokeflow.operators.routes import count_per_pair
from spokeflow.operators.stations import station_points
from spokeflow.operators.trips import END, PAIR, START, one_way_trips
from spokeflow.plans.joins import lookup_join
from spokeflow.plans.lineage import materialize

_FEATURES = ("origin", "destination", "distance")
_VARIABLES = (*_FEATURES, "rides")
# A variance or correlation matrix determinant below these tolerances is numerically zero, so the fit is not unique.
_MIN_VARIANCE = 1e-20
_MIN_DETERMINANT = 1e-12


def gravity_model(
    trips: DataFrame, stations: DataFrame, min_km: float = 0.05, min_pairs: int = 30
) -> DataFrame:
    """Return the coefficients and ``r_squared`` for each town with at least ``min_pairs`` routes.

    These are null if the solution is not unique or the ride count is constant.
    """
    means = (avg(name).alias(f"mean_{name}") for name in _VARIABLES)
    covariances = (
        covar_pop(a, b).alias(_covariance_column_name(a, b))
        for a, b in combinations_with_replacement(_VARIABLES, 2)
    )
    moments = (
        _build_observations(trips, stations, min_km)
        .groupBy("town")
        .agg(count("*").alias("pair_count"), *means, *covariances)
        .filter(col("pair_count") >= min_pairs)
    )
    has_variance = " AND ".join(
        f"{_covariance_column_name(name, name)} > {_MIN_VARIANCE}"
        for name in _VARIABLES
    )
    variance_product = " * ".join(
        _covariance_column_name(name, name) for name in _FEATURES
    )
    determinant = _determinant_sql(_FEATURES)
    divisor = f"if({has_variance} AND {determinant} > {_MIN_DETERMINANT} * {variance_product}, {determinant}, NULL)"
    # Solve the normal equations with Cramer's rule.
    coefficients = {
        f"{name}_coef": expr(
            f"{_determinant_sql(['rides' if f == name else f for f in _FEATURES])} / divisor"
        )
        for name in _FEATURES
    }
    mean_effect = " + ".join(f"{name}_coef * mean_{name}" for name in _FEATURES)
    explained_variance = " + ".join(
        f"{name}_coef * {_covariance_column_name(name, 'rides')}" for name in _FEATURES
    )
    return (
        moments.withColumn("divisor", expr(divisor))
        .withColumns(coefficients)
        .selectExpr(
            "town",
            "pair_count",
            f"mean_rides - ({mean_effect}) AS intercept",
            *coefficients,
            f"try_divide({explained_variance}, {_covariance_column_name('rides', 'rides')}) AS r_squared",
        )
    )


def _build_observations(
    trips: DataFrame, stations: DataFrame, min_km: float
) -> DataFrame:
    """Return the log-transformed ``_VARIABLES`` for each within-town route of at least ``min_km``."""
    routes = with_distance(
        count_per_pair(one_way_trips(trips)),
        station_points(stations, "town"),
        UnknownStationPolicy.DROP,
    )
    town_routes = routes.filter("start_town = end_town").selectExpr(
        "start_town AS town", *PAIR, "ride_count", "distance_km"
    )
    features = eligible = materialize(town_routes).filter(col("distance_km") >= min_km)
    for key, volume_col in ((START, "origin"), (END, "destination")):
        features = lookup_join(
            features,
            eligible.groupBy(key).agg(ln(F.sum("ride_count")).alias(volume_col)),
            [key],
        )
    return features.selectExpr(
        "town",
        "origin",
        "destination",
        "ln(distance_km) AS distance",
        "ln(ride_count) AS rides",
    )


def _covariance_column_name(a: str, b: str) -> str:
    return "_by_".join(sorted((a, b)))


def _determinant_sql(columns: Sequence[str]) -> str:
    """Build SQL for the determinant of the 3x3 covariance matrix between the features and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance_column_name(row, column) for column in columns]
        for row in _FEATURES
    )
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"
