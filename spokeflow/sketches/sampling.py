"""Deterministic stratified sampling of rentals, for rider surveys and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, xxhash64

from spokeflow.operators.trips import START
from spokeflow.plans.ranking import top_per_group


def sample_by_station(
    trips: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` distinct rentals per start station, with an inverse-probability ``weight``.

    The rentals with the smallest hashes are selected, so for a given input the sample depends only on the seed.
    """
    rentals = trips.filter(f"{START} IS NOT NULL").select(START, "rental_id").distinct()
    counts = rentals.groupBy(START).agg(count("*").alias("rental_count"))
    sampled = top_per_group(
        rentals, [START], [xxhash64(lit(seed), START, "rental_id")], sample_size
    )
    return sampled.join(counts, START).selectExpr(
        START,
        "rental_id",
        "rental_count",
        f"rental_count / least(rental_count, {sample_size}) AS weight",
    )
