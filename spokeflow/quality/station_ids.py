"""Detection of unregistered station ids and recovery of null station ids in trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from spokeflow.operators.stations import known_ids
from spokeflow.operators.trips import (
    END,
    PAIR,
    START,
    explode_endpoints,
    complete_trips,
)
from spokeflow.plans.joins import lookup_join


def unknown_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return unregistered ids in ``trips`` with their traffic, first and last seen times, and most frequent name."""
    endpoints = explode_endpoints(
        trips,
        "start_date",
        name=("start_station_name", "end_station_name"),
        departs=("true", "false"),
    )
    stats_by_name = endpoints.groupBy("station_id", "name").agg(
        expr("count_if(departs)").alias("departures"),
        expr("count_if(NOT departs)").alias("arrivals"),
        F.min("start_date").alias("first_seen"),
        F.max("start_date").alias("last_seen"),
    )
    return (
        lookup_join(stats_by_name, known_ids(stations), ["station_id"], "left_anti")
        .groupBy("station_id")
        .agg(
            F.sum("departures").alias("departures"),
            F.sum("arrivals").alias("arrivals"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            expr(
                "min_by(name, if(name IS NULL, NULL, struct(-departures - arrivals, name)))"
            ).alias("usual_name"),
        )
    )


def station_id_recovery(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Count rides per route after filling each null id whose name matches exactly one registered station."""
    unique_names = (
        stations.filter("id IS NOT NULL")
        .groupBy(expr(_normalised_name_sql("station_name")).alias("name"))
        .agg(F.min("id").alias("named_id"), F.max("id").alias("highest_id"))
        .filter("name != '' AND named_id = highest_id")
    )
    # Keep the joins small by filtering to rides with a null id and pre-aggregating them.
    recovered = (
        trips.filter(f"{START} IS NULL OR {END} IS NULL")
        .selectExpr(
            *PAIR,
            f"if({START} IS NULL, {_normalised_name_sql('start_station_name')}, NULL) AS start_name",
            f"if({END} IS NULL, {_normalised_name_sql('end_station_name')}, NULL) AS end_name",
        )
        .groupBy(*PAIR, "start_name", "end_name")
        .agg(count("*").alias("rides"))
    )
    for id_col, name_col in ((START, "start_name"), (END, "end_name")):
        matched = lookup_join(
            recovered,
            unique_names.selectExpr(f"name AS {name_col}", "named_id"),
            [name_col],
        )
        recovered = matched.withColumn(id_col, coalesce(id_col, "named_id")).drop(
            "named_id"
        )
    return (
        complete_trips(trips)
        .selectExpr(*PAIR, "1L AS rides", "0L AS recovered")
        .unionByName(
            complete_trips(recovered).selectExpr(*PAIR, "rides", "rides AS recovered")
        )
        .groupBy(*PAIR)
        .agg(
            F.sum("rides").alias("ride_count"),
            F.sum("recovered").alias("recovered_count"),
        )
    )


def _normalised_name_sql(column: str) -> str:
    """Return SQL that lowercases a name and removes spaces. Accents and punctuation do not vary by terminal."""
    return f"replace(lower({column}), ' ', '')"
