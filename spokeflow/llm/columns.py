"""Column expressions shared by the corpus operators, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def row_key() -> Column:
    """Return a non-null join key that distinguishes documents even when their ids are null or duplicated."""
    doc_id = col("doc_id").cast("long")
    key = struct(coalesce(doc_id, lit(0)), xxhash64(doc_id, text_or_empty()))
    # Match the stored key's exact type so that joins need no cast and their partitioning can be reused.
    return key.cast("struct<id: bigint, content: bigint>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Array functions would otherwise re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]
