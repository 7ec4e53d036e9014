"""Single-pass detection of heavy-hitter routes that shuffles sketches instead of per-route counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from spokeflow.operators.trips import END, START, complete_trips
from spokeflow.sketches.merging import task_group


def heavy_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every route with at least ``min_share`` of all rides, and none with less than half that share.

    A frequent-items sketch with k counters has an error of at most 3.5 / k of the total, in any input order.
    The sketch is sized for an error below ``min_share / 4``, and the reporting threshold is ``0.75 * min_share``.
    """
    num_counters = math.ceil(14 / min_share)
    partial_sketches = (
        complete_trips(trips)
        .withColumns(
            {"task_group": task_group(), "route": expr(f"{START} || ',' || {END}")}
        )
        .groupBy("task_group")
        .agg(
            expr(f"approx_top_k_accumulate(route, {num_counters}) AS sketch"),
            count("*").alias("rides"),
        )
    )
    return (
        # Spark cannot combine an empty set of sketches. Grouping by a constant returns no rows for empty input.
        partial_sketches.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("rides").alias("total_rides"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))",
            "total_rides",
        )
        .filter(col("count") >= 0.75 * min_share * col("total_rides"))
        .selectExpr(
            f"bigint(split_part(item, ',', 1)) AS {START}",
            f"bigint(split_part(item, ',', 2)) AS {END}",
            "count AS ride_estimate",
            "total_rides",
        )
    )
