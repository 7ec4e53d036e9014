"""Read corpus tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet``. No schema is enforced, so stages can pass through arbitrary columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
