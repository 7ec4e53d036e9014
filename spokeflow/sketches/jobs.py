"""Approximation and sampling jobs that run on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.sketches import activity, heavy_routes, quantiles, sampling, similarity
from spokeflow.sources.locations import output_folder
from spokeflow.sources.readers import read_stations, read_trips
from spokeflow.sources.tables import store


def approx_active_routes_and_bikes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate distinct active routes and bikes per day, week and overall."""
    summaries = activity.daily_summaries(read_trips(spark, data_dir))
    return activity.period_estimates(
        store(summaries, output_folder(spark, output_dir) / "daily_activity")
    )


def approx_ride_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 95th percentile of ride distance and duration per start station."""
    return quantiles.ride_quantiles(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.1% of all rides, with a bounded count error."""
    return heavy_routes.heavy_routes(read_trips(spark, data_dir))


def approx_similar_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stations with nearly identical destination sets, which could substitute for each other."""
    return similarity.similar_stations(read_trips(spark, data_dir))


def ride_sample_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of up to 50 rentals per start station, with sampling weights."""
    return sampling.sample_by_station(read_trips(spark, data_dir))
