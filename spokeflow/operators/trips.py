"""Views of the trips table.

Route metrics count every row as one ride, including duplicates. Fleet metrics track physical bikes,
so they use ``current_rentals``, which keeps one version of each rental.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from spokeflow.plans.ranking import max_row_per_group

START = "start_station_id"
END = "end_station_id"
PAIR = (START, END)

# A rental's current version is the row that sorts highest by these columns.
VERSION_ORDER = ("loaded_at", "end_date", END, "start_date", START, "bike_id")


def trip_pairs(trips: DataFrame) -> DataFrame:
    """Select each ride's directed pair of station ids."""
    return trips.select(*PAIR)


def complete_trips(trips: DataFrame) -> DataFrame:
    """Return rides with both station ids. Unlike ``dropna``, this filter is pushed down to the Parquet reader."""
    return trips.filter(f"{START} IS NOT NULL AND {END} IS NOT NULL")


def one_way_trips(trips: DataFrame) -> DataFrame:
    """Return rides between two different station ids."""
    return trips.filter(f"{START} != {END}")


def dated_trips(trips: DataFrame) -> DataFrame:
    """Return rides with a start date, adding its calendar day as ``ride_day``."""
    return trips.filter("start_date IS NOT NULL").withColumn(
        "ride_day", to_date("start_date")
    )


def current_rentals(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest version of each rental, with the ``VERSION_ORDER`` columns and any ``extra_columns``."""
    return max_row_per_group(trips, ["rental_id"], [*VERSION_ORDER, *extra_columns])


def explode_endpoints(
    rides: DataFrame, *shared_columns: str, **endpoint_exprs: tuple[str, str]
) -> DataFrame:
    """Explode each ride into a start row and an end row in one scan, dropping endpoints with a null id.

    Each row has ``station_id``, the ``shared_columns``, and one column per entry of ``endpoint_exprs``,
    which maps a column name to its (start, end) SQL expressions.
    """
    columns = {"station_id": PAIR, **endpoint_exprs}
    struct_fields = (
        ", ".join(f"{exprs[i]} AS {name}" for name, exprs in columns.items())
        for i in (0, 1)
    )
    exploded = rides.selectExpr(
        *shared_columns, "inline(array(struct({}), struct({})))".format(*struct_fields)
    )
    return exploded.filter("station_id IS NOT NULL")
