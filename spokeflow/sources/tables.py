"""Parquet tables with atomic commits.

Spark's ``overwrite`` mode deletes before it writes, so a failure in between loses the table. Here each
write goes to a new folder under ``data/`` and becomes visible only once a versioned manifest in ``commits/``
references it. The manifest also lists the batches applied so far, which makes replays idempotent.

A table supports one writer at a time. Nothing is ever deleted, so concurrent readers are unaffected;
``unused_folders`` lists what a retention job may remove.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from spokeflow.plans.joins import lookup_join
from spokeflow.sources.locations import Location, unique_name

logger = logging.getLogger(__name__)


class StoredTable:
    """A table in ``location`` with a DDL ``schema``, optionally partitioned by one of its columns."""

    KEYED = False

    def __init__(
        self, location: Location, schema: str, partition_by: str | None = None
    ):
        self.location = location
        self.partition_by = partition_by
        self._fields = StructType.fromDDL(schema)
        self._data = location / "data"

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._read(self._manifest()["folders"])

    def exists(self) -> bool:
        return self._manifest()["version"] > 0

    def applied_batches(self) -> list[int]:
        return _ranges_to_ids(self._manifest()["batches"])

    def require_same_schema(self) -> None:
        """Raise if the stored schema differs from the declared one. A plain read would silently fill in nulls."""
        expected = self._fields.simpleString()
        if (stored := self._manifest().get("schema", expected)) != expected:
            raise TypeError(
                f"{self.location} holds {stored}, not {expected}; rebuild the output in a new folder"
            )

    def overwrite(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the whole table. Like every write, this is a no-op if the batch is already applied."""
        self._commit(rows, batch_id, keep=lambda old, new: [])

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self._commit(rows, batch_id, keep=lambda old, new: old)

    def overwrite_partitions(
        self, rows: DataFrame, batch_id: int | None = None
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""

        def get_unaffected_folders(old: list[str], new: list[str]) -> list[str]:
            affected_partitions = {folder.partition("/")[2] for folder in new}
            return [
                folder
                for folder in old
                if folder.partition("/")[2] not in affected_partitions
            ]

        self._commit(rows, batch_id, keep=get_unaffected_folders)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by superseded or incomplete writes. Do not call during a write."""
        referenced = set(self._manifest()["folders"])
        partition_roots = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        all_folders = (set(self._data.names()) - partition_roots).union(
            *map(self._partitions, partition_roots)
        )
        return [
            (self._data / folder).path for folder in sorted(all_folders - referenced)
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        spark = self.location.spark
        if not folders:
            return spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in self._fields)
            )
        reader = spark.read.schema(self._fields).option("basePath", self._data.path)
        return reader.parquet(
            *((self._data / folder).path for folder in folders)
        ).select(*self._fields.names)

    def _manifest(self) -> dict:
        return _read_latest_manifest(self.location)

    def _commit(
        self,
        rows: DataFrame,
        batch_id: int | None,
        keep: Callable[[list[str], list[str]], list[str]],
    ) -> None:
        manifest = self._manifest()
        applied_ids = _ranges_to_ids(manifest["batches"])
        if batch_id in applied_ids:
            return
        new_folders = self._write(rows.select(*self._fields.names))
        new_manifest = {
            "version": manifest["version"] + 1,
            "schema": self._fields.simpleString(),
            "keyed": self.KEYED,
            "folders": keep(manifest["folders"], new_folders) + new_folders,
            "batches": _ids_to_ranges(
                applied_ids if batch_id is None else [*applied_ids, batch_id]
            ),
        }
        temp_file = self.location / "commits" / unique_name("_draft")
        temp_file.write_text(json.dumps(new_manifest))
        logger.info(
            "Committing version %d of %s, with batch %s",
            new_manifest["version"],
            self.location,
            batch_id,
        )
        temp_file.move_to(_manifest_file(self.location, new_manifest["version"]))

    def _write(self, rows: DataFrame) -> list[str]:
        """Write ``rows`` to a new folder and return its leaf folders, relative to ``data/``."""
        if rows.schema.simpleString() != self._fields.simpleString():
            raise TypeError(
                f"{self.location} holds {self._fields.simpleString()}, not {rows.schema.simpleString()}"
            )
        name = unique_name("write=data")
        if self.partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            rows = rows.hint("rebalance", self.partition_by)
        rows.write.parquet((self._data / name).path, partitionBy=self.partition_by)
        return self._partitions(name) if self.partition_by else [name]

    def _partitions(self, name: str) -> list[str]:
        return [f"{name}/{partition}" for partition in (self._data / name).names()]


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, updated by upserting batches of changes.

    ``combine`` reduces rows of the table's schema to one per key, and must give the same result
    however the rows are split into batches. A batch is normally appended as a delta and merged at read
    time, so write cost scales with the batch rather than the table. Small deltas are compacted as they
    accumulate. The base data is rewritten only once the deltas reach half its size, which bounds
    write amplification. A read combines only the rows whose ``keys`` appear in the deltas.
    """

    KEYED = True
    MAX_PENDING_BATCHES = 64
    MAX_PENDING_SHARE = 0.5

    def __init__(
        self,
        location: Location,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(location, schema)
        self._combine, self._keys = combine, keys

    def read(self) -> DataFrame:
        folders = self._manifest()["folders"]
        if len(folders) <= 1:
            return self._read(folders)
        base = self._read(folders[:1])
        changes = self._read(folders[1:])
        changed_keys = changes.select(*self._keys).distinct()
        matched, unmatched = (
            lookup_join(base, changed_keys, self._keys, how) for how in ("semi", "anti")
        )
        return unmatched.unionByName(
            self._combine(matched.union(changes)).select(*self._fields.names)
        )

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert ``changes``, unless the batch is already applied."""
        folders = self._manifest()["folders"]
        delta_sizes = {folder: (self._data / folder).size() for folder in folders[1:]}
        changes = changes.select(*self._fields.names)
        if (
            not folders
            or sum(delta_sizes.values())
            >= self.MAX_PENDING_SHARE * (self._data / folders[0]).size()
        ):
            self.overwrite(self._combine(self._read(folders).union(changes)), batch_id)
        elif len(delta_sizes) < self.MAX_PENDING_BATCHES:
            self.append(changes, batch_id)
        else:
            # Compact the smallest deltas without combining them: without the base row, a delete would be lost.
            smallest = sorted(delta_sizes, key=delta_sizes.get)[
                : len(delta_sizes) // 2 + 1
            ]
            compacted = self._read(smallest).union(changes).hint("rebalance")
            self._commit(
                compacted,
                batch_id,
                keep=lambda old, new: [
                    folder for folder in old if folder not in smallest
                ],
            )


def store(
    rows: DataFrame, location: Location, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table in ``location`` with ``rows`` and return the committed snapshot."""
    table = StoredTable(location, rows.schema.simpleString(), partition_by)
    table.overwrite(rows)
    return table.read()


def open_table(location: Location) -> DataFrame:
    """Read an unkeyed table. A keyed table must be read through the function that supplies its ``combine``."""
    manifest = _read_latest_manifest(location)
    if not manifest["version"]:
        raise FileNotFoundError(f"There is no table in {location}")
    if manifest["keyed"]:
        raise ValueError(
            f"{location} holds a keyed table; read it through the function that defines it"
        )
    return StoredTable(location, manifest["schema"]).read()


def _read_latest_manifest(location: Location) -> dict:
    """Return the latest manifest, or an empty one if the table has no commits.

    Versions are contiguous, so a binary search avoids listing every commit of a long-running stream.
    """

    def is_missing(version: int) -> bool:
        return not _manifest_file(location, version).exists()

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 4
    version = bisect_left(range(1, upper_bound), True, key=is_missing)
    if not version:
        return {"version": 0, "folders": [], "batches": []}
    return json.loads(_manifest_file(location, version).read_text())


def _manifest_file(location: Location, version: int) -> Location:
    return location / "commits" / f"{version:012d}.json"


def _ids_to_ranges(ids: list[int]) -> list[list[int]]:
    """Compress IDs into inclusive [first, last] ranges to keep a stream's manifest small."""
    ranges = []
    for batch_id in sorted(ids):
        if ranges and ranges[-1][1] == batch_id - 1:
            ranges[-1][1] = batch_id
        else:
            ranges.append([batch_id, batch_id])
    return ranges


def _ranges_to_ids(ranges: list[list[int]]) -> list[int]:
    return [batch_id for first, last in ranges for batch_id in range(first, last + 1)]
