"""Ingest the daily CSV extracts: valid lines are parsed and stored, and the rest are quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit, regexp_extract_all, when

from spokeflow.plans.lineage import materialize
from spokeflow.sources.locations import Location
from spokeflow.sources.tables import store

# Extract schema: field names and types, in column order.
EXTRACT_FIELDS = {
    "rental_id": "bigint",
    "duration": "bigint",
    "bike_id": "bigint",
    "end_date": "timestamp_ntz",
    "end_station_id": "bigint",
    "end_station_name": "string",
    "start_date": "timestamp_ntz",
    "start_station_id": "bigint",
    "start_station_name": "string",
}

# Matches one RFC 4180 field. Spark's CSV parser is not used because it silently repairs malformed quoting.
_FIELD = '"(?:[^"]++|"")*+"|[^",]*+'
# Matches a field and its trailing comma in a well-formed line, capturing the content without enclosing quotes.
_FIELD_CONTENT = '"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?,'

# SQL templates that parse {text} as each type or return null. The patterns reject input that a cast would accept.
_FIELD_PARSERS = {
    "string": """replace({text}, '""', '"')""",
    "bigint": r"if({text} RLIKE r'\A-?[0-9]+\z', try_cast({text} AS BIGINT), NULL)",
    "timestamp_ntz": r"""if(
        {text} RLIKE r'\A\d\d/\d\d/(?!0000)\d\d\d\d \d\d:\d\d\z',
        try_cast(substr({text}, 7, 4) || '-' || substr({text}, 4, 2) || '-' || left({text}, 2) || right({text}, 6)
            AS TIMESTAMP_NTZ),
        NULL)""",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding a ``status`` and typed fields that are null unless the status is 'ok'.

    A rejected line's status is the first that applies of 'blank', 'header', 'bad_shape', 'bad_number', 'bad_date'
    and 'no_rental_id'. Empty fields become null, and whitespace is not trimmed.
    """
    line = col("raw_line")
    is_well_formed = line.rlike(
        rf"\A(?:(?:{_FIELD}),){{{len(EXTRACT_FIELDS) - 1}}}(?:{_FIELD})\z"
    )
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT))
    raw_cols = {
        f"{name}_text": expr(f"nullif(get(fields, {i}), '')")
        for i, name in enumerate(EXTRACT_FIELDS)
    }
    typed_cols = {
        name: expr(_FIELD_PARSERS[dtype].format(text=f"{name}_text"))
        for name, dtype in EXTRACT_FIELDS.items()
    }
    status = f"""CASE
        WHEN coalesce(raw_line, '') = '' THEN 'blank'
        WHEN startswith(raw_line, 'rental_id,') THEN 'header'
        WHEN fields IS NULL THEN 'bad_shape'
        WHEN {_any_parse_failure_sql("bigint")} THEN 'bad_number'
        WHEN {_any_parse_failure_sql("timestamp_ntz")} THEN 'bad_date'
        WHEN rental_id IS NULL THEN 'no_rental_id'
        ELSE 'ok'
    END"""
    return (
        lines.withColumn("fields", when(is_well_formed, fields))
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn("status", expr(status))
        .selectExpr(
            *lines.columns,
            "status",
            *(f"if(status = 'ok', {name}, NULL) AS {name}" for name in typed_cols),
        )
    )


def ingest_lines(lines: DataFrame, output: Location) -> DataFrame:
    """Overwrite the ``rentals`` table, partitioned by start day, and the ``quarantine`` table in ``output``.

    Returns the union of both tables: every ``line_id`` with its status and typed fields.
    """
    rejected_text = expr("if(status = 'ok', NULL, raw_line)")
    parsed = materialize(parse_lines(lines).withColumn("raw_line", rejected_text))
    valid = parsed.filter("status = 'ok'").selectExpr(
        "line_id", *EXTRACT_FIELDS, "to_date(start_date) AS start_day"
    )
    rejected = parsed.filter("status != 'ok'").select(
        "line_id", "file_name", "raw_line", "status"
    )
    rentals = store(valid, output / "rentals", partition_by="start_day")
    quarantine = store(rejected, output / "quarantine")
    return rentals.selectExpr("line_id", "'ok' AS status", *EXTRACT_FIELDS).unionByName(
        quarantine.select("line_id", "status"), allowMissingColumns=True
    )


def _any_parse_failure_sql(dtype: str) -> str:
    names = [name for name in EXTRACT_FIELDS if EXTRACT_FIELDS[name] == dtype]
    return " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in names
    )
