"""Find stations with similar destination sets, using MinHash LSH for candidates and exact Jaccard to verify them.

Two stations become a candidate pair if their MinHash signatures match in at least one band. This is rare for
dissimilar stations, so the cost is not quadratic in the number of stations in a dense town. The number of bands is
chosen for a false negative rate of 1 in 10,000 at the threshold, and lower for more similar pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from spokeflow.operators.trips import complete_trips, trip_pairs
from spokeflow.plans.concurrency import repartition_by_keys
from spokeflow.plans.joins import lookup_join
from spokeflow.plans.lineage import materialize

FALSE_NEGATIVE_RATE = 1e-4
# To limit skew, buckets with more stations than this are split into blocks, and each block pair is joined separately.
BLOCK_STATIONS = 512

_BAND_MATCH_PROBABILITY = 0.08
_DESTINATIONS_PER_TASK = 100_000


def similar_stations(
    trips: DataFrame, threshold: float = 0.7, min_destinations: int = 10
) -> DataFrame:
    """Return station pairs whose destination sets have an exact Jaccard ``similarity`` of at least ``threshold``."""
    routes = trip_pairs(complete_trips(trips)).distinct().toDF("station", "destination")
    set_sizes = (
        routes.groupBy("station")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_destinations)
    )
    destinations = materialize(lookup_join(routes, set_sizes, ["station"], "inner"))
    overlaps = (
        find_candidate_pairs(destinations, threshold)
        .join(
            destinations.selectExpr("station AS station_a", "destination"), "station_a"
        )
        .join(
            destinations.selectExpr("station AS station_b", "destination"),
            ["station_b", "destination"],
        )
        .groupBy("station_a", "station_b", "size_sum")
        .agg(count("*").alias("shared_count"))
    )
    similarity = expr("shared_count / (size_sum - shared_count)")
    return (
        overlaps.withColumn("similarity", similarity)
        .drop("size_sum")
        .filter(col("similarity") >= threshold)
    )


def find_candidate_pairs(destinations: DataFrame, threshold: float) -> DataFrame:
    """Return station pairs that share an LSH bucket and have a set size ratio of at least ``threshold``.

    ``destinations`` must contain distinct rows of ``station``, ``destination`` and ``size``.
    """
    bucketed = materialize(_assign_lsh_buckets(destinations, threshold))
    bucket_counts = bucketed.groupBy("bucket").count().filter("count > 1")
    blocked = lookup_join(bucketed, bucket_counts, ["bucket"], "inner").selectExpr(
        "*",
        f"ceil(count / {BLOCK_STATIONS}) AS blocks",
        "pmod(xxhash64(station), blocks) AS own",
    )
    blocked = blocked.withColumn("other", expr("explode(sequence(0, blocks - 1))"))
    left, right = (
        repartition_by_keys(
            blocked.selectExpr(
                f"{key} AS cell", f"station AS station_{side}", f"size AS size_{side}"
            ),
            "cell",
        )
        for side, key in (
            ("a", "xxhash64(bucket, own, other)"),
            ("b", "xxhash64(bucket, other, own)"),
        )
    )
    candidates = left.join(right, "cell").filter("station_a < station_b")
    candidates = candidates.filter(
        least("size_a", "size_b") / greatest("size_a", "size_b") >= threshold
    )
    return candidates.selectExpr(
        "station_a", "station_b", "size_a + size_b AS size_sum"
    ).distinct()


def _assign_lsh_buckets(destinations: DataFrame, threshold: float) -> DataFrame:
    """Assign each station an LSH bucket per band. Repartitioning first lets partial aggregation shrink the shuffle."""
    lsh_threshold = min(threshold, 0.9)
    rows_per_band = max(1, int(math.log(_BAND_MATCH_PROBABILITY, lsh_threshold)))
    num_bands = math.ceil(
        math.log(FALSE_NEGATIVE_RATE, 1 - lsh_threshold**rows_per_band)
    )
    salt = pmod(xxhash64("destination"), ceil(col("size") / _DESTINATIONS_PER_TASK))
    min_hashes = (F.min(xxhash64("banded", lit(seed))) for seed in range(rows_per_band))
    return (
        repartition_by_keys(destinations.withColumn("part", salt), "station", "part")
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .withColumn("banded", xxhash64("destination", "band"))
        .groupBy("station", "size", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )
