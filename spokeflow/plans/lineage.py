"""Lineage truncation that tolerates executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spokeflow.sources.locations import ScratchFolder, scratch_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()
_materialized_in_scope: ContextVar[list[DataFrame] | None] = ContextVar(
    "made_in_scope", default=None
)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write the result as Parquet to the shared scratch folder, and read it back.

    Unlike with ``checkpoint()``, later steps can prune columns, and Spark plans their joins from
    the table's actual size rather than from estimates that compound with every iteration.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark)
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(folder.path, mode="append")
    materialized = spark.read.schema(rows.schema).parquet(folder.path)
    _scratch_folders[materialized] = folder
    if (scope_tables := _materialized_in_scope.get()) is not None:
        scope_tables.append(materialized)
    return materialized


def materialize_and_measure(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, object]:
    """Return the materialized ``rows`` and the value of the aggregate ``metric``, observed in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


def release(*tables: DataFrame) -> None:
    """Free the storage of ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _scratch_folders.pop(table, None):
            folder.discard()


@contextmanager
def scratch_scope() -> Iterator[Callable[..., None]]:
    """Yield ``keep_only(*tables)``, which loops call to release all other tables materialized in this scope so far."""
    scope_tables = []
    parent_tables = _materialized_in_scope.get()

    def keep_only(*tables: DataFrame) -> None:
        release(*(table for table in scope_tables if table not in tables))
        scope_tables[:] = [table for table in scope_tables if table in tables]

    token = _materialized_in_scope.set(scope_tables)
    try:
        yield keep_only
    finally:
        _materialized_in_scope.reset(token)
        if parent_tables is not None:
            parent_tables += scope_tables


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after writes, unless the session already configures it.

    The files are not needed once the result is written, but would otherwise remain until a later garbage collection.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)
