"""Entry points for running the graph jobs on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.network import (
    balancing,
    circulation,
    communities,
    components,
    hubs,
    pagerank,
    rebalancing,
)
from spokeflow.sources.readers import read_stations, read_trips


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by PageRank, weighting routes by trip count."""
    return pagerank.station_pagerank(read_trips(spark, data_dir))


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into connected components over regularly used routes."""
    return components.route_network_components(read_trips(spark, data_dir))


def route_network_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components and flag the sinks, which bikes enter but never leave."""
    return circulation.route_network_strong_components(read_trips(spark, data_dir))


def travel_times_from_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from a town hub to every station over observed routes."""
    return hubs.travel_times_from_hubs(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into communities (service zones) within which most trips stay."""
    return communities.station_communities(read_trips(spark, data_dir))


def route_matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the route matrix to each station's total traffic to account for trips with one missing station id."""
    return balancing.route_matrix_balancing(read_trips(spark, data_dir))


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan van transfers from surplus to deficit stations, keeping total bike-kilometres low."""
    return rebalancing.rebalancing_plan(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )
