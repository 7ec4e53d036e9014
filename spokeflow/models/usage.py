"""Cluster stations by their hourly departure and arrival profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from spokeflow.models.kmeans import Clustering, fit_kmeans
from spokeflow.operators.trips import explode_endpoints
from spokeflow.plans.lineage import materialize

# Net share of movements with (or against) the commute direction needed to label a cluster 'home' (or 'work').
COMMUTING_SHARE = 0.1


def usage_profiles(trips: DataFrame, min_movements: int = 50) -> DataFrame:
    """Build a normalized ``vector`` per station with enough movements: 24 hourly departures, then 24 arrivals."""
    return (
        explode_endpoints(trips, slot=("hour(start_date)", "24 + hour(end_date)"))
        .filter("slot IS NOT NULL")
        .groupBy("station_id", "slot")
        .agg(count("*").alias("movements"))
        .groupBy("station_id")
        .agg(
            F.sum("movements").alias("movement_count"),
            expr("map_from_entries(collect_list(struct(slot, movements))) AS by_slot"),
        )
        .filter(col("movement_count") >= min_movements)
        .selectExpr(
            "station_id",
            "movement_count",
            "transform(sequence(0, 47), slot -> coalesce(by_slot[slot], 0) / movement_count) AS vector",
        )
    )


def station_usage_clusters(trips: DataFrame, k: int = 4) -> tuple[DataFrame, DataFrame]:
    """Return cluster assignments for stations with enough movements, and a cluster summary table."""
    profiles = materialize(usage_profiles(trips))
    clustering = fit_kmeans(profiles, "station_id", k)
    return clustering.assign(profiles), _describe_clusters(
        trips.sparkSession, clustering
    )


def _describe_clusters(spark: SparkSession, clustering: Clustering) -> DataFrame:
    """Summarize the centroids. 'home' has net outflow before noon and net inflow after; 'work' is the reverse."""
    rows = [
        (cluster, int(size), centroid[:24].tolist(), centroid[24:].tolist())
        for cluster, (size, centroid) in enumerate(
            zip(clustering.sizes, clustering.means)
        )
    ]
    outflow = "zip_with(departure_shares, arrival_shares, (leaving, arriving) -> leaving - arriving)"
    net_share = expr(
        f"aggregate(transform({outflow}, (net, h) -> if(h < 12, net, -net)), 0D, (a, b) -> a + b)"
    )
    kind = (
        when(net_share > COMMUTING_SHARE, "home")
        .when(net_share < -COMMUTING_SHARE, "work")
        .otherwise("leisure")
    )
    schema = "cluster int, station_count bigint, departure_shares array<double>, arrival_shares array<double>"
    peak_hours = {
        f"peak_{side}_hour": expr(
            f"int(array_position({side}_shares, array_max({side}_shares))) - 1"
        )
        for side in ("departure", "arrival")
    }
    return spark.createDataFrame(rows, schema).withColumns({"kind": kind, **peak_hours})
