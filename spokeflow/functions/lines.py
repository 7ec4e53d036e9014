"""Layouts of the three text reports, used to format rows as lines and parse lines back into rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, col, concat, expr, lit, split

# Placeholder for a null station id in the reports.
NULL_ID = "None"


@dataclass(frozen=True)
class Field:
    """A comma-separated field: its column name, SQL formatting expression, validation regex and parsed type."""

    name: str
    printed: str
    pattern: str
    read_as: str


def _id_field(name: str) -> Field:
    return Field(
        name,
        f"coalesce(string({name}), '{NULL_ID}')",
        f"(?:-?[0-9]+|{NULL_ID})",
        "bigint",
    )


_START = _id_field("start_station_id")
_END = _id_field("end_station_id")
_COUNT = Field("ride_count", "string(ride_count)", "[0-9]+", "bigint")
# Only format_number applies half-even rounding to the binary value; round and format_string round its decimal
# representation. It is slow, so use it only when value * 100 is a tie or too large to check for one.
_TWO_DECIMALS = """if(
    abs({km} * 100 - rint({km} * 100)) < 0.5D AND {km} < 1e12,
    string(CAST(bigint(rint({km} * 100)) AS DECIMAL(15, 0)) * 0.01),
    format_number({km}, '0.00'))"""
_KM = Field(
    "total_distance_km",
    _TWO_DECIMALS.format(km="total_distance_km"),
    r"[0-9]+\.[0-9]{2}",
    "decimal(18,2)",
)


@dataclass(frozen=True)
class ReportLayout:
    """The ordered fields of a report. The format has no header, quotes or spaces."""

    fields: tuple[Field, ...]

    def line(self) -> Column:
        """Return an expression that formats the layout's columns as a report line."""
        return expr(" || ',' || ".join(field.printed for field in self.fields))

    def render(self, df: DataFrame) -> DataFrame:
        """Format each row as a report line in a single ``value`` column."""
        return df.select(self.line().alias("value"))

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse the lines in the ``value`` column into typed rows. A malformed line fails the job."""
        names = ",".join(field.name for field in self.fields)
        is_valid = col("value").rlike(
            r"\A" + ",".join(field.pattern for field in self.fields) + r"\z"
        )
        error_msg = concat(lit(f"Report line does not fit '{names}': "), "value")
        parts = lines.filter(assert_true(is_valid, error_msg).isNull()).select(
            split("value", ",").alias("parts")
        )
        return parts.selectExpr(
            *(
                f"CAST(nullif(parts[{position}], '{NULL_ID}') AS {field.read_as}) AS {field.name}"
                for position, field in enumerate(self.fields)
            )
        )


COUNTS = ReportLayout((_START, _END, _COUNT))
DISTANCES = ReportLayout((_START, _END, _KM))
SUMMARY = ReportLayout((_START, _END, _COUNT, _KM))
