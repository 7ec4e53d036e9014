"""Ride duration prediction from distance, start time, bike model and stations.

Log duration is modelled as a sum of effects. Each effect is the mean residual after the preceding
effects, shrunk towards 0 for small samples. Logarithms are stored in fixed point (integer millionths),
so sums are exact and fitting is deterministic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from spokeflow.models.calendar import first_test_day, period_of_week
from spokeflow.operators.endpoints import UnknownStationPolicy, with_distance
from spokeflow.operators.stations import station_points
from spokeflow.operators.trips import END, PAIR, START, dated_trips, one_way_trips
from spokeflow.plans.joins import lookup_join
from spokeflow.plans.lineage import materialize, materialize_and_measure
from spokeflow.sources.locations import Location

# Each effect's grouping keys, in fitting order, mapped to the ride count at which it is shrunk by half.
EFFECTS = {
    ("distance_band",): 1,
    ("bike_model", "period"): 20,
    (START,): 20,
    (END,): 20,
    PAIR: 10,
}
# The default prediction when the training set is empty.
FALLBACK_SECONDS = 600

_UNIT = 1_000_000
_TABLE_NAMES = ("points", *("-".join(keys) for keys in EFFECTS))


@dataclass(frozen=True)
class DurationModel:
    """A fitted model: station coordinates, mean log duration, and one lookup table for each of ``EFFECTS``."""

    points: DataFrame
    mean: int
    effects: tuple[DataFrame, ...]

    @classmethod
    def fit(cls, rides: DataFrame, points: DataFrame) -> DurationModel:
        """Fit the model to rides, which must have a positive ``duration``.

        The input is scanned once and aggregated by route, bike model and period.
        """
        sums = rides.groupBy(
            *PAIR, "bike_model", period_of_week("start_date").alias("period")
        ).agg(
            count("*").alias("rides"),
            expr(f"sum(CAST(ln(duration) * {_UNIT} AS DECIMAL(18, 0))) AS logs"),
        )
        group_stats, mean = materialize_and_measure(
            _with_distance_band(sums, points), expr("sum(logs) div sum(rides)")
        )
        mean = int(math.log(FALLBACK_SECONDS) * _UNIT) if mean is None else mean
        group_stats = group_stats.withColumn("fitted", lit(mean))
        effects = []
        for keys, prior_rides in EFFECTS.items():
            shrunk_residual = expr(
                f"sum(logs - decimal(fitted) * rides) div (sum(rides) + {prior_rides}) AS effect"
            )
            effects.append(materialize(group_stats.groupBy(*keys).agg(shrunk_residual)))
            group_stats = _with_effect(group_stats, effects[-1])
        return cls(points, mean, tuple(effects))

    @classmethod
    def load(cls, folder: Location) -> DurationModel:
        """Load a model written by ``save``."""
        points, *effects = (
            folder.spark.read.parquet((folder / name).path) for name in _TABLE_NAMES
        )
        return cls(points, int((folder / "mean.txt").read_text()), tuple(effects))

    def save(self, folder: Location) -> None:
        """Save the model to a new folder for reuse in other Spark applications."""
        for name, table in zip(_TABLE_NAMES, (self.points, *self.effects)):
            table.write.parquet((folder / name).path)
        (folder / "mean.txt").write_text(str(self.mean))

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` to each ride, dropping rides with an unknown station."""
        scored = _with_distance_band(rides, self.points)
        scored = scored.withColumns(
            {"period": period_of_week("start_date"), "fitted": lit(self.mean)}
        )
        for effect in self.effects:
            scored = _with_effect(scored, effect)
        return scored.selectExpr(
            *rides.columns, f"exp(fitted / {_UNIT}) AS predicted_seconds"
        )


def ride_duration_model(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Train on earlier weeks and predict the last week's durations, for one-way rides of one minute to two hours."""
    rides = dated_trips(one_way_trips(trips)).filter("duration BETWEEN 60 AND 7200")
    is_test = col("ride_day") >= first_test_day(trips)
    model = DurationModel.fit(rides.filter(~is_test), station_points(stations))
    return model.predict(rides.filter(is_test)).select(
        "rental_id", *PAIR, "duration", "predicted_seconds"
    )


def _with_distance_band(df: DataFrame, points: DataFrame) -> DataFrame:
    """Bucket log distance into bands of width 0.1. Distances are capped at 50 km, as more implies bad coordinates."""
    band_sql = "floor(10 * ln(least(distance_km, 50D) + 0.2D)) AS distance_band"
    return with_distance(df, points, UnknownStationPolicy.DROP).selectExpr(
        *df.columns, band_sql
    )


def _with_effect(df: DataFrame, effect: DataFrame) -> DataFrame:
    joined = lookup_join(df, effect, effect.columns[:-1])
    return joined.withColumn("fitted", expr("fitted + coalesce(effect, 0)")).drop(
        "effect"
    )
