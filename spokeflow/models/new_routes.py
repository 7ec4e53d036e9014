"""Predict which nearby station pairs with no trip history will get their first trips.

A candidate's score is its destination's attractiveness, rounded down to a power of two, times a distance
decay. Within an attractiveness level the nearest destinations score highest, so one nearest-neighbour
search per level finds the exact top-k without enumerating all nearby pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    log2,
    struct,
)

from spokeflow.functions.coordinates import AXES, cartesian_km
from spokeflow.models.calendar import first_test_day
from spokeflow.operators.endpoints import with_endpoints
from spokeflow.operators.stations import station_points
from spokeflow.operators.trips import END, PAIR, START, dated_trips, one_way_trips
from spokeflow.plans.joins import lookup_join
from spokeflow.plans.lineage import materialize, materialize_and_measure
from spokeflow.plans.ranking import top_per_group
from spokeflow.plans.running import RunningSum, with_running_columns
from spokeflow.spatial.proximity import SITE_AXES, as_sites, find_nearest_sites

# The distance over which a destination's likelihood halves.
DECAY_HALF_DISTANCE_KM = 0.85
# Attractiveness floor for stations with few or no arrivals. The average attractiveness is 1.
MIN_ATTRACTIVENESS = 1 / 16


def new_route_prediction(
    trips: DataFrame,
    stations: DataFrame,
    count: int = 5,
    radius_km: float = 3.0,
    test_days: int = 14,
) -> DataFrame:
    """Predict each origin's top new destinations within the radius. ``ridden`` flags those seen in the test period."""
    points = station_points(stations)
    is_test = col("ride_day") >= first_test_day(trips, test_days)
    counts = (
        dated_trips(one_way_trips(trips))
        .groupBy(*PAIR)
        .agg(count_if(~is_test).alias("ride_count"), bool_or(is_test).alias("ridden"))
    )
    routes = materialize(with_endpoints(counts, points.select("id"), "inner"))
    return (
        predict_top_new_routes(
            routes.filter("ride_count > 0").drop("ridden"), points, count, radius_km
        )
        .join(routes.filter("ride_count = 0"), list(PAIR), "left")
        .selectExpr(START, "place", END, "coalesce(ridden, false) AS ridden")
    )


def predict_top_new_routes(
    routes: DataFrame, points: DataFrame, count: int, radius_km: float
) -> DataFrame:
    """Return the top ``count`` destinations within the radius per origin in ``routes``, excluding existing routes."""
    origins = routes.groupBy(START).agg(
        F.sum("ride_count").alias("departures"), F.count("*").alias("route_count")
    )
    sites, classes = materialize_and_measure(
        _classify_sites(routes, origins, points),
        collect_set(struct("appeal_level", "stack_level")),
    )
    # Both levels are logarithmic, so there are only a few dozen classes.
    literals = (
        f"struct({appeal}L AS appeal_level, {stack}L AS stack_level)"
        for appeal, stack in classes or [(0, 0)]
    )
    queries = (
        origins.join(
            points.withColumnRenamed("id", START).withColumns(cartesian_km()), START
        )
        .selectExpr(
            START, "route_count", *AXES, f"inline(array({', '.join(literals)}))"
        )
        .filter(f"stack_level <= {_stack_level_sql(f'route_count + {count + 1}')}")
        .drop("route_count")
    )
    excluded = (
        routes.select(*PAIR).union(origins.select(START, START)).toDF(START, "site_id")
    )
    class_keys = ["appeal_level", "stack_level"]
    nearest = find_nearest_sites(
        queries,
        sites,
        [START, *class_keys],
        radius_km,
        count,
        class_keys,
        excluded=excluded,
    )
    candidates = nearest.filter("site_id IS NOT NULL")
    score = col("appeal_level") - col("distance_km") / DECAY_HALF_DISTANCE_KM
    return top_per_group(
        candidates, [START], [score.desc(), "site_id"], count
    ).selectExpr(START, "place", f"site_id AS {END}")


def _classify_sites(
    routes: DataFrame, origins: DataFrame, points: DataFrame
) -> DataFrame:
    """Convert stations to sites with an ``appeal_level`` and a ``stack_level``.

    Attractiveness is the sum of a station's shares of other stations' departures. ``stack_level`` is 0 unless
    many stations have identical coordinates, in which case an origin only needs enough of them to fill its top-k.
    """
    attractiveness = (
        lookup_join(routes, origins, [START])
        .groupBy(col(END).alias("id"))
        .agg(expr("sum(CAST(ride_count / departures AS DECIMAL(13, 12))) AS appeal"))
    )
    level = floor(log2(greatest(col("appeal").cast("double"), lit(MIN_ATTRACTIVENESS))))
    sites = as_sites(
        points.join(attractiveness, "id", "left").withColumn("appeal_level", level),
        "appeal_level",
    )
    ranked_sites = with_running_columns(
        sites, ["appeal_level", *SITE_AXES], ["site_id"], depth=RunningSum("1")
    )
    return ranked_sites.withColumn("stack_level", expr(_stack_level_sql("depth"))).drop(
        "depth"
    )


def _stack_level_sql(depth: str) -> str:
    return f"floor(log2({depth}) / 3)"
