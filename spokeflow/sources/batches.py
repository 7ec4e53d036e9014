"""Exactly-once incremental ingestion of a growing table, in bounded batches ordered by arrival.

Like Spark's file source, the ingestion log tracks processed files, so new rows are detected regardless of arrival
time and ingested files are never reread. It also stores a hash of every row (the ``receipt`` column). When ingested
files are rewritten, compacted or moved, these hashes distinguish already ingested rows from new ones.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    input_file_name,
    isnull,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType, TimestampNTZType

from spokeflow.functions.times import epoch_micros
from spokeflow.plans.concurrency import run_concurrently
from spokeflow.plans.joins import lookup_join
from spokeflow.sources.locations import Location, ScratchFolder, unique_name

MIN_BATCHES = 3
BATCH_BYTES_SETTING = "spark.spokeflow.batchBytes"
_BATCH_BYTES_DEFAULT = 128 * 2**30


class InputRewrittenError(Exception):
    """Already ingested rows were modified or deleted, so the output must be rebuilt in a new folder."""


@dataclass(frozen=True)
class Batch:
    """Rows that are applied together. A table applies each ``id`` at most once."""

    id: int
    rows: DataFrame


@dataclass(frozen=True)
class Feed:
    """A Parquet source table read with ``schema``. ``arrival`` names a non-null timestamp or sequence number column."""

    table: Location
    schema: StructType
    arrival: str

    def select(self, *columns: str) -> Feed:
        return Feed(
            self.table,
            StructType([self.schema[name] for name in columns]),
            self.arrival,
        )

    def files(self) -> dict[str, list[int]]:
        """Return the size and modification time of each data file, keyed by URI."""
        spark = self.table.spark
        uris = spark.read.schema(self.schema).parquet(self.table.path).inputFiles()
        return {uri: Location(spark, unquote(uri)).stamp() for uri in uris}

    def read(self, files: Collection[str]) -> DataFrame:
        reader = self.table.spark.read.schema(self.schema)
        if self.table.is_folder():
            reader = reader.option("basePath", self.table.path)
        return reader.parquet(*map(unquote, files))

    def arrival_number(self) -> Column:
        is_timestamp = self.schema[self.arrival].dataType == TimestampNTZType()
        return epoch_micros(self.arrival) if is_timestamp else col(self.arrival)

    def receipt(self) -> Column:
        """Return a struct of the arrival value and row hash. ``xxhash64`` skips nulls, so null flags are hashed too."""
        row_hash = xxhash64(*self.schema.names, *map(isnull, self.schema.names))
        return struct(
            self.arrival_number().alias("arrival"), row_hash.alias("content")
        ).alias("receipt")

    def batch_count(self, files: dict[str, list[int]]) -> int:
        batch_bytes = int(
            self.table.spark.conf.get(BATCH_BYTES_SETTING, str(_BATCH_BYTES_DEFAULT))
        )
        return max(
            MIN_BATCHES,
            math.ceil(sum(size for size, _ in files.values()) / batch_bytes),
        )


@dataclass(frozen=True)
class _IngestionRecord:
    """Log entry for one ingestion run. ``replaces`` lists the run name and URI of each file that it supersedes."""

    name: str
    files: dict[str, list[int]]
    last_arrival: int | None
    staged: bool
    batches: list[int] = field(default_factory=list)
    replaces: list[list[str]] = field(default_factory=list)


class IngestionLog:
    """A log, stored in ``location``, of the files a job has ingested from a feed and its in-progress batches."""

    def __init__(self, location: Location, feed: Feed):
        self.location, self.feed = location, feed
        log_dir = location / "log"
        self._intakes = [
            _IngestionRecord(**json.loads((log_dir / name).read_text()))
            for name in log_dir.names()
        ]

    def batches(self, applied_ids: Collection[int]) -> Iterator[Batch]:
        """Stage new rows and yield, in order, every batch that is not in ``applied_ids``."""
        with self.staged() as folders:
            for batch_id in sorted(folders.keys() - set(applied_ids)):
                yield Batch(
                    batch_id,
                    self.location.spark.read.schema(self.feed.schema).parquet(
                        folders[batch_id].path
                    ),
                )

    @contextmanager
    def staged(self) -> Iterator[dict[int, Location]]:
        """Stage new rows and yield the staging folders of all batches so far, keyed and ordered by batch ID.

        This run's staged data is deleted if the block succeeds, and otherwise retained so the next run can resume.
        """
        run_dir = ScratchFolder(self.location / "batches", unique_name("intake"))
        self._stage_new_rows(run_dir)
        yield {
            batch_id: self.location
            / "batches"
            / run.name
            / "staged"
            / f"batch={batch_id}"
            for run in self._intakes
            for batch_id in run.batches
        }
        run_dir.discard()

    def suits_reading_in_place(self) -> bool:
        """Return whether the feed has enough files to batch without staging. Later runs follow the first run's mode."""
        return (
            not self._intakes[0].staged
            if self._intakes
            else len(self.feed.files()) >= MIN_BATCHES
        )

    def take_in_place(self) -> dict[str, list[int]]:
        """Record and return the new files, for a stream that reads them in place and so cannot skip ingested rows."""
        files = self.feed.files()
        if new_files := self._new(files):
            arrival = self.feed.arrival_number()
            min_arrival, max_arrival = (
                self.feed.read(new_files).agg(F.min(arrival), F.max(arrival)).first()
            )
            if candidates := self._possibly_replaced(files, min_arrival):
                raise InputRewrittenError(
                    f"{candidates[0][1]} was rewritten or replaced after it had been read"
                )
            self._record(
                _IngestionRecord(
                    unique_name("intake"), new_files, max_arrival, staged=False
                )
            )
        return new_files

    def _stage_new_rows(self, run_dir: ScratchFolder) -> None:
        feed, files = self.feed, self.feed.files()
        if not (new_files := self._new(files)):
            return
        df, num_batches = feed.read(new_files), feed.batch_count(new_files)
        row_hashes = df.select(
            lit(run_dir.name).alias("intake"),
            input_file_name().alias("file"),
            feed.receipt(),
        )
        hashes_dir = ScratchFolder(self.location / "receipts", run_dir.name)
        (min_arrival, max_arrival, bounds), _ = run_concurrently(
            df.sparkSession,
            lambda: _arrival_quantiles(df, feed.arrival_number(), num_batches),
            lambda: row_hashes.write.parquet(hashes_dir.path, mode="append"),
        )
        if replaced := self._replaced(
            self._possibly_replaced(files, min_arrival), files, run_dir.name
        ):
            df = _exclude_ingested_rows(df, self._receipts(replaced), feed.receipt())
            _, _, bounds = _arrival_quantiles(df, feed.arrival_number(), num_batches)
        staging_dir = run_dir / "staged"
        if bounds:
            first_id = 1 + max(
                (batch_id for run in self._intakes for batch_id in run.batches),
                default=0,
            )
            batch_id_col = _batch_id(feed.arrival_number(), bounds, first_id)
            df.withColumn("batch", batch_id_col).write.partitionBy("batch").parquet(
                staging_dir.path
            )
        if not new_files.items() <= feed.files().items():
            raise InputRewrittenError(
                f"{feed.table} changed while it was being read; nothing was taken, so run again"
            )
        run_dir.keep()
        hashes_dir.keep()
        batch_ids = sorted(
            int(name.removeprefix("batch=")) for name in staging_dir.names()
        )
        self._record(
            _IngestionRecord(
                run_dir.name, new_files, max_arrival, True, batch_ids, replaced
            )
        )

    def _taken(self) -> list[tuple[_IngestionRecord, str]]:
        replaced = {tuple(file) for run in self._intakes for file in run.replaces}
        return [
            (run, uri)
            for run in self._intakes
            for uri in run.files
            if (run.name, uri) not in replaced
        ]

    def _new(self, files: dict[str, list[int]]) -> dict[str, list[int]]:
        unchanged = {
            uri for run, uri in self._taken() if run.files[uri] == files.get(uri)
        }
        return {
            uri: metadata for uri, metadata in files.items() if uri not in unchanged
        }

    def _possibly_replaced(
        self, files: dict[str, list[int]], min_new_arrival: int | None
    ) -> list[list[str]]:
        """Return ingested files that were modified, or that are missing while new files have rows at least as old."""

        def is_candidate(run: _IngestionRecord, uri: str) -> bool:
            if uri in files:
                return files[uri] != run.files[uri]
            return (
                None not in (min_new_arrival, run.last_arrival)
                and min_new_arrival <= run.last_arrival
            )

        return [[run.name, uri] for run, uri in self._taken() if is_candidate(run, uri)]

    def _replaced(
        self, candidates: list[list[str]], files: Collection[str], new_run_name: str
    ) -> list[list[str]]:
        """Return the candidate files whose rows all reappear in the new files.

        A missing file with no rows in the new files is treated as archived rather than replaced.
        """
        if not candidates:
            return []
        old_hashes = self._receipts(candidates)
        new_hashes = self.location.spark.read.parquet(self._receipts_path(new_run_name))
        counts = old_hashes.groupBy("receipt").agg(count("*").alias("before"))
        counts = counts.join(
            new_hashes.groupBy("receipt").agg(count("*").alias("now")),
            "receipt",
            "left",
        ).fillna(0)
        by_file = lookup_join(old_hashes.distinct(), counts, ["receipt"]).groupBy(
            "intake", "file"
        )
        replaced = {(name, uri) for name, uri in candidates}
        for name, uri, all_found, any_found in by_file.agg(
            expr("every(now >= before)"), expr("any(now > 0)")
        ).collect():
            if not all_found and (any_found or uri in files):
                raise InputRewrittenError(
                    f"Rows of {uri} were changed or removed after they had been applied"
                )
            if not all_found:
                replaced.remove((name, uri))
        return sorted(map(list, replaced))

    def _receipts(self, files: list[list[str]]) -> DataFrame:
        spark = self.location.spark
        row_hashes = spark.read.parquet(
            *{self._receipts_path(name) for name, _ in files}
        )
        return lookup_join(
            row_hashes,
            spark.createDataFrame(files, ["intake", "file"]),
            ["intake", "file"],
            "inner",
        )

    def _receipts_path(self, run_name: str) -> str:
        return (self.location / "receipts" / run_name).path

    def _record(self, run: _IngestionRecord) -> None:
        temp_file = self.location / "log" / unique_name("_draft")
        temp_file.write_text(json.dumps(asdict(run)))
        temp_file.move_to(self.location / "log" / f"{len(self._intakes):012d}.json")
        self._intakes.append(run)


def _arrival_quantiles(
    df: DataFrame, arrival: Column, num_batches: int
) -> tuple[int | None, int | None, list[int] | None]:
    """Return the min and max arrival values and the approximate upper bounds of ``num_batches`` equal-sized batches."""
    percentiles = [(i + 1) / num_batches for i in range(num_batches)]
    return df.agg(
        F.min(arrival),
        F.max(arrival),
        percentile_approx(arrival, percentiles, 100 * num_batches),
    ).first()


def _batch_id(arrival: Column, bounds: Sequence[int], first_id: int) -> Column:
    """Assign batch IDs by binary search. Rows are distributed round-robin among batches with the same upper bound."""
    if bounds[0] == bounds[-1]:
        return first_id + monotonically_increasing_id() % len(bounds)
    pivot = bounds[len(bounds) // 2]
    split = bisect_left(bounds, pivot) or bisect_right(bounds, pivot)
    left = _batch_id(arrival, bounds[:split], first_id)
    right = _batch_id(arrival, bounds[split:], first_id + split)
    return when(arrival <= bounds[split - 1], left).otherwise(right)


def _exclude_ingested_rows(
    df: DataFrame, ingested_hashes: DataFrame, row_hash: Column
) -> DataFrame:
    """Drop one matching row per ingested hash, like ``EXCEPT ALL``. Duplicates are re-expanded in chunks of 1,000."""
    distinct_df = (
        df.groupBy(*df.columns).agg(count("*").alias("copies")).select("*", row_hash)
    )
    counts = lookup_join(
        distinct_df, ingested_hashes.groupBy("receipt").count(), ["receipt"]
    )
    return (
        counts.withColumn("copies", expr("copies - coalesce(count, 0)"))
        .filter("copies > 0")
        .withColumn("copies", expr("explode(sequence(copies, 1, -1000))"))
        .withColumn("copy", expr("explode(sequence(1, least(copies, 1000)))"))
        .select(*df.columns)
    )
